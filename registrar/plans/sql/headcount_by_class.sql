SELECT c.idclass, c.nameclass, c.iddepartment,
       CAST((SELECT count(*) FROM students st WHERE st.idclass = c.idclass) AS BIGINT) AS student_count
FROM classes c
