WITH c AS (
  SELECT st.idclass, cl.nameclass, CAST(count(*) AS BIGINT) AS student_count
  FROM students st JOIN classes cl ON st.idclass = cl.idclass
  GROUP BY st.idclass, cl.nameclass
)
SELECT * FROM c WHERE student_count = (SELECT max(student_count) FROM c)
