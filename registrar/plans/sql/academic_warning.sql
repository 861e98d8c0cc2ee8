WITH people AS (
  SELECT st.idstudent, st.namestudent, c.nameclass, d.namedepartment
  FROM students st
  JOIN classes c ON st.idclass = c.idclass
  JOIN departments d ON c.iddepartment = d.iddepartment
  WHERE d.namedepartment = 'Khoa Kinh tế'
), per_term AS (
  SELECT g.idstudent, g.term,
         sum(CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0
                  WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END * s.credit)
           / nullif(sum(s.credit), 0) AS gpa
  FROM grades g LEFT JOIN subjects s ON g.idsubject = s.idsubject
  WHERE g.term IS NOT NULL AND g.idstudent IN (SELECT idstudent FROM people)
  GROUP BY g.idstudent, g.term
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY idstudent ORDER BY term) AS pos FROM per_term
), flags AS (
  SELECT idstudent,
         max(gpa) FILTER (WHERE pos = 1) AS g1, max(gpa) FILTER (WHERE pos = 2) AS g2,
         max(gpa) FILTER (WHERE pos = 3) AS g3
  FROM kept WHERE pos <= 3 GROUP BY idstudent
)
SELECT p.idstudent, p.namestudent, p.nameclass, p.namedepartment, t.term,
       CAST(t.gpa AS DOUBLE) AS gpa_per_term, CAST(2 AS BIGINT) AS decreasing_terms
FROM flags f
JOIN per_term t ON t.idstudent = f.idstudent
JOIN people p ON p.idstudent = f.idstudent
WHERE f.g1 > f.g2 AND f.g2 > f.g3 AND f.g3 < 2.5
ORDER BY p.idstudent, t.term
