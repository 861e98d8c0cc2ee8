SELECT g.idstudent, st.namestudent, CAST(1 AS INTEGER) AS term,
       CAST(count(*) AS BIGINT) AS total_passed_subjects
FROM grades g JOIN students st ON g.idstudent = st.idstudent
WHERE g.term = 1 AND g.grade > 4
GROUP BY g.idstudent, st.namestudent
