SELECT * FROM attendances WHERE presence
