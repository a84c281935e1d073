SELECT * FROM org_documents
