SELECT idstudent, namestudent, phonenumber, address, idclass, CAST(NULL AS VARCHAR) AS email FROM students
