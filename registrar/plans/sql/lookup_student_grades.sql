SELECT idstudent, idsubject, term, grade FROM grades
WHERE idstudent = (SELECT min(idstudent) FROM students)
