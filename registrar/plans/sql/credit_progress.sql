SELECT g.idstudent, st.namestudent,
       CAST(coalesce(sum(s.credit), 0) AS BIGINT) AS attempted_credits,
       CAST(coalesce(sum(s.credit) FILTER (WHERE g.grade > 4), 0) AS BIGINT) AS passed_credits,
       CAST(count(*) FILTER (WHERE g.grade > 4) AS BIGINT) AS subjects_passed,
       max(g.term) AS last_term
FROM grades g JOIN students st ON g.idstudent = st.idstudent
LEFT JOIN subjects s ON g.idsubject = s.idsubject
GROUP BY g.idstudent, st.namestudent
