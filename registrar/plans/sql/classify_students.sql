WITH rows AS (
  SELECT g.idsubject, s.namesubject, g.idstudent, st.namestudent, g.grade
  FROM grades g
  JOIN students st ON g.idstudent = st.idstudent
  JOIN subjects s ON g.idsubject = s.idsubject
  WHERE s.namesubject = 'Kỹ năng học tập'
)
SELECT idsubject, namesubject, idstudent, namestudent, grade,
       avg(grade) OVER (PARTITION BY idsubject) AS average_grade,
       CASE WHEN grade >= avg(grade) OVER (PARTITION BY idsubject) THEN 'Giỏi' ELSE 'Kém' END
         AS classification
FROM rows
