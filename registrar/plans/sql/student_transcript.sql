SELECT g.idstudent, st.namestudent, g.term, g.idsubject, s.namesubject, s.credit, g.grade,
       CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END AS points,
       CAST(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit) OVER (PARTITION BY g.idstudent, g.term) AS DOUBLE)
         / nullif(sum(s.credit) OVER (PARTITION BY g.idstudent, g.term), 0) AS term_gpa
FROM grades g JOIN students st ON g.idstudent = st.idstudent
LEFT JOIN subjects s ON g.idsubject = s.idsubject
