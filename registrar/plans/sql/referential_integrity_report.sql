SELECT 'grades' AS table_name, 'idstudent' AS column_name,
       CAST(count(*) FILTER (WHERE g.idstudent IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE g.idstudent IS NOT NULL AND s.idstudent IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT g.idstudent) FILTER (WHERE g.idstudent IS NOT NULL AND s.idstudent IS NULL) AS BIGINT) AS orphan_values
FROM grades g LEFT JOIN students s ON g.idstudent = s.idstudent
UNION ALL
SELECT 'grades', 'idsubject',
       count(*) FILTER (WHERE g.idsubject IS NULL),
       count(*) FILTER (WHERE g.idsubject IS NOT NULL AND s.idsubject IS NULL),
       count(DISTINCT g.idsubject) FILTER (WHERE g.idsubject IS NOT NULL AND s.idsubject IS NULL)
FROM grades g LEFT JOIN subjects s ON g.idsubject = s.idsubject
UNION ALL
SELECT 'students', 'idclass',
       count(*) FILTER (WHERE st.idclass IS NULL),
       count(*) FILTER (WHERE st.idclass IS NOT NULL AND c.idclass IS NULL),
       count(DISTINCT st.idclass) FILTER (WHERE st.idclass IS NOT NULL AND c.idclass IS NULL)
FROM students st LEFT JOIN classes c ON st.idclass = c.idclass
UNION ALL
SELECT 'classes', 'iddepartment',
       count(*) FILTER (WHERE c.iddepartment IS NULL),
       count(*) FILTER (WHERE c.iddepartment IS NOT NULL AND d.iddepartment IS NULL),
       count(DISTINCT c.iddepartment) FILTER (WHERE c.iddepartment IS NOT NULL AND d.iddepartment IS NULL)
FROM classes c LEFT JOIN departments d ON c.iddepartment = d.iddepartment
