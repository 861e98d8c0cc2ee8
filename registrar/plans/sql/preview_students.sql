SELECT * FROM students ORDER BY idstudent COLLATE "binary" LIMIT 20
