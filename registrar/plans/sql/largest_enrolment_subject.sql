WITH c AS (
  SELECT g.idsubject, s.namesubject, CAST(count(DISTINCT g.idstudent) AS BIGINT) AS student_count
  FROM grades g JOIN subjects s ON g.idsubject = s.idsubject
  GROUP BY g.idsubject, s.namesubject
)
SELECT * FROM c WHERE student_count = (SELECT max(student_count) FROM c)
