WITH ranked AS (
  SELECT g.idstudent, st.namestudent, g.idsubject, s.namesubject, g.grade,
         row_number() OVER (PARTITION BY g.idsubject
                            ORDER BY g.grade DESC NULLS LAST, g.idstudent) AS rn
  FROM grades g
  JOIN students st ON g.idstudent = st.idstudent
  JOIN subjects s ON g.idsubject = s.idsubject
  WHERE s.namesubject = 'Kỹ năng học tập'
)
SELECT idstudent, namestudent, idsubject, namesubject, grade FROM ranked WHERE rn <= 10
