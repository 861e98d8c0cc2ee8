SELECT substr(g.idstudent, 1, 2) AS cohort, g.term,
       CAST(count(DISTINCT g.idstudent) AS BIGINT) AS students,
       CAST(count(*) AS BIGINT) AS grade_rows,
       (count(*) FILTER (WHERE g.grade < 4))::DOUBLE / count(*) * 100 AS failure_rate,
       CAST(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit) AS DOUBLE) / nullif(sum(s.credit), 0) AS weighted_gpa
FROM grades g LEFT JOIN subjects s ON g.idsubject = s.idsubject
WHERE g.idstudent IN (SELECT idstudent FROM students)
GROUP BY substr(g.idstudent, 1, 2), g.term
