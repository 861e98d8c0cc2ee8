WITH per_term AS (
  SELECT g.idstudent, g.term, coalesce(sum(s.credit), 0) AS credits,
         coalesce(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit), 0) AS points
  FROM grades g LEFT JOIN subjects s ON g.idsubject = s.idsubject
  WHERE g.term IS NOT NULL
  GROUP BY g.idstudent, g.term
)
SELECT idstudent, term,
       CAST(sum(credits) OVER w AS BIGINT) AS cumulative_credits,
       CAST(sum(points) OVER w AS DOUBLE) / nullif(sum(credits) OVER w, 0) AS cumulative_gpa
FROM per_term
WINDOW w AS (PARTITION BY idstudent ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
