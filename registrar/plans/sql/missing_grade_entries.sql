-- Students without a grade in a subject that at least 80% of their class has been graded in.
WITH sizes AS (
    SELECT idclass, count(*) AS class_size FROM students WHERE idclass IS NOT NULL GROUP BY idclass
), per_term AS (
    SELECT s.idclass, g.idsubject, g.term, count(*) AS n
    FROM grades g JOIN students s USING (idstudent)
    WHERE s.idclass IS NOT NULL
    GROUP BY s.idclass, g.idsubject, g.term
), graded AS (
    SELECT idclass, idsubject, CAST(sum(n) AS BIGINT) AS graded_students,
           (SELECT t.term FROM per_term t
            WHERE t.idclass = p.idclass AND t.idsubject = p.idsubject AND t.term IS NOT NULL
            ORDER BY t.n DESC, t.term LIMIT 1) AS usual_term
    FROM per_term p
    GROUP BY idclass, idsubject
)
SELECT s.idclass, s.idstudent, g.idsubject, z.class_size, g.graded_students, g.usual_term
FROM graded g
JOIN sizes z USING (idclass)
JOIN students s USING (idclass)
WHERE 10 * g.graded_students >= 8 * z.class_size
  AND NOT EXISTS (SELECT 1 FROM grades o WHERE o.idstudent = s.idstudent AND o.idsubject = g.idsubject)
