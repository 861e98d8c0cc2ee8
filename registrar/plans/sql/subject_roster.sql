SELECT idstudent, namestudent, idclass FROM students
WHERE idstudent IN (
  SELECT g.idstudent FROM grades g JOIN subjects s ON g.idsubject = s.idsubject
  WHERE s.namesubject = 'Kỹ năng học tập')
