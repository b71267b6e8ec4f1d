SELECT * FROM (${rides_clean}) WHERE duration <= 1500
