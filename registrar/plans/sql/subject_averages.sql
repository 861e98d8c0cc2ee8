SELECT g.idsubject, s.namesubject, s.credit,
       sum(CAST(g.grade AS DOUBLE)) AS total_grade,
       CAST(count(*) AS BIGINT) AS student_count,
       sum(CAST(g.grade AS DOUBLE)) / count(*) AS average_grade
FROM grades g JOIN subjects s ON g.idsubject = s.idsubject
GROUP BY g.idsubject, s.namesubject, s.credit
