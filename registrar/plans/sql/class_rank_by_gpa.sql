WITH gpa AS (
  SELECT g.idstudent, st.idclass,
         CAST(sum((CASE WHEN g.grade >= 8.5 THEN 4.0 WHEN g.grade >= 7 THEN 3.0 WHEN g.grade >= 5.5 THEN 2.0 WHEN g.grade >= 4 THEN 1.0 ELSE 0.0 END) * s.credit) AS DOUBLE) / nullif(sum(s.credit), 0) AS gpa
  FROM grades g JOIN students st ON g.idstudent = st.idstudent
  LEFT JOIN subjects s ON g.idsubject = s.idsubject
  GROUP BY g.idstudent, st.idclass
)
SELECT idclass, idstudent, gpa,
       CAST(rank() OVER (PARTITION BY idclass ORDER BY gpa DESC) AS INTEGER) AS class_rank,
       CAST(count(*) OVER (PARTITION BY idclass) AS BIGINT) AS class_size
FROM gpa WHERE idclass IS NOT NULL AND gpa IS NOT NULL
