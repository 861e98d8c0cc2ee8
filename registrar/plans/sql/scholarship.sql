WITH credits AS (
  SELECT g.idstudent, sum(s.credit) AS total_credit
  FROM grades g JOIN subjects s ON g.idsubject = s.idsubject
  WHERE g.term = 1 AND g.grade > 4
  GROUP BY g.idstudent
  HAVING sum(s.credit) >= 12
)
SELECT c.idstudent, st.namestudent, cl.nameclass, d.namedepartment,
       CAST(1 AS INTEGER) AS term, CAST(c.total_credit AS BIGINT) AS total_credit
FROM credits c
JOIN students st ON c.idstudent = st.idstudent
JOIN classes cl ON st.idclass = cl.idclass
JOIN departments d ON cl.iddepartment = d.iddepartment
WHERE d.namedepartment = 'Khoa Kinh tế'
