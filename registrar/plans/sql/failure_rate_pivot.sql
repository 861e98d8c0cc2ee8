WITH rows AS (
  SELECT c.nameclass, g.term, g.grade
  FROM students st
  JOIN classes c ON st.idclass = c.idclass
  JOIN departments d ON c.iddepartment = d.iddepartment
  JOIN grades g ON g.idstudent = st.idstudent
  WHERE d.namedepartment = 'Khoa Kinh tế'
)
SELECT nameclass,
  (count(*) FILTER (WHERE term = 1 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 1), 0) * 100 AS term_1,
  (count(*) FILTER (WHERE term = 2 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 2), 0) * 100 AS term_2,
  (count(*) FILTER (WHERE term = 3 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 3), 0) * 100 AS term_3,
  (count(*) FILTER (WHERE term = 4 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 4), 0) * 100 AS term_4,
  (count(*) FILTER (WHERE term = 5 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 5), 0) * 100 AS term_5,
  (count(*) FILTER (WHERE term = 6 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 6), 0) * 100 AS term_6,
  (count(*) FILTER (WHERE term = 7 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 7), 0) * 100 AS term_7,
  (count(*) FILTER (WHERE term = 8 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 8), 0) * 100 AS term_8,
  (count(*) FILTER (WHERE term = 9 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 9), 0) * 100 AS term_9,
  (count(*) FILTER (WHERE term = 10 AND grade < 4))::DOUBLE / nullif(count(*) FILTER (WHERE term = 10), 0) * 100 AS term_10
FROM rows
GROUP BY nameclass
