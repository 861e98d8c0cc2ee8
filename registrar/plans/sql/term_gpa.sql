SELECT g.idstudent, g.term, CAST(count(*) AS BIGINT) AS subjects,
       CAST(sum(s.credit) AS BIGINT) AS credits,
       CAST(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit) AS DOUBLE) / nullif(sum(s.credit), 0) AS gpa
FROM grades g LEFT JOIN subjects s ON g.idsubject = s.idsubject
GROUP BY g.idstudent, g.term
