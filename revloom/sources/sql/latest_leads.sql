SELECT DISTINCT * FROM leads
