"""Readers and writers: typed table scans, nested documents, stored tables and exports."""
