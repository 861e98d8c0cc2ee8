SELECT g.term, avg(g.grade) AS gpa, avg(s.credit) AS avg_credits,
       CASE WHEN avg(s.credit) = 0 THEN NULL ELSE avg(g.grade) / avg(s.credit) END AS rate
FROM classes c
JOIN students st ON st.idclass = c.idclass
JOIN grades g ON g.idstudent = st.idstudent
JOIN subjects s ON g.idsubject = s.idsubject
GROUP BY g.term
ORDER BY g.term
