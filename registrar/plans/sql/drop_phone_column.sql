SELECT idstudent, namestudent, address, idclass FROM students
