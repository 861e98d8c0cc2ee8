SELECT g.term AS x, d.namedepartment AS series,
       (count(*) FILTER (WHERE g.grade < 4))::DOUBLE / count(*) * 100 AS value
FROM students st
JOIN classes c ON st.idclass = c.idclass
JOIN departments d ON c.iddepartment = d.iddepartment
JOIN grades g ON g.idstudent = st.idstudent
GROUP BY d.namedepartment, g.term
HAVING count(*) FILTER (WHERE g.grade < 4) > 0
