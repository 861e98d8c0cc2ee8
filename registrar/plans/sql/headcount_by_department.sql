SELECT d.iddepartment, d.namedepartment,
       CAST((SELECT count(*) FROM students st JOIN classes c ON st.idclass = c.idclass
             WHERE c.iddepartment = d.iddepartment) AS BIGINT) AS student_count
FROM departments d
