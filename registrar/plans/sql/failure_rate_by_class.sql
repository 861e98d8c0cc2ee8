SELECT d.namedepartment, c.nameclass, g.term,
       (count(*) FILTER (WHERE g.grade < 4))::DOUBLE / count(*) * 100 AS failure_rate
FROM students st
JOIN classes c ON st.idclass = c.idclass
JOIN departments d ON c.iddepartment = d.iddepartment
JOIN grades g ON g.idstudent = st.idstudent
WHERE c.nameclass = 'KTH21-00001'
GROUP BY d.namedepartment, c.nameclass, g.term
HAVING count(*) FILTER (WHERE g.grade < 4) > 0
ORDER BY g.term
