WITH best AS (SELECT idsubject, max(grade) AS grade FROM grades GROUP BY idsubject)
SELECT g.idstudent AS student_id, st.namestudent AS student_name, g.idsubject AS subject_id, g.grade
FROM grades g
JOIN best b ON g.idsubject = b.idsubject AND g.grade = b.grade
JOIN students st ON g.idstudent = st.idstudent
