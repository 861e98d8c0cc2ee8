SELECT d.iddepartment, d.namedepartment, g.term,
       CAST(count(DISTINCT g.idstudent) AS BIGINT) AS students,
       CAST(count(*) AS BIGINT) AS grade_rows,
       avg(g.grade) AS mean_grade,
       (count(*) FILTER (WHERE g.grade < 4))::DOUBLE / count(*) * 100 AS failure_rate,
       CAST(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit) AS DOUBLE) / nullif(sum(s.credit), 0) AS weighted_gpa
FROM grades g
JOIN students st ON g.idstudent = st.idstudent
JOIN classes c ON st.idclass = c.idclass
JOIN departments d ON c.iddepartment = d.iddepartment
LEFT JOIN subjects s ON g.idsubject = s.idsubject
GROUP BY d.iddepartment, d.namedepartment, g.term
