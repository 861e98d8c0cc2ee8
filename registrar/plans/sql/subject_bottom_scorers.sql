WITH worst AS (SELECT idsubject, min(grade) AS grade FROM grades GROUP BY idsubject)
SELECT g.idstudent AS student_id, st.namestudent AS student_name, g.idsubject AS subject_id, g.grade
FROM grades g
JOIN worst w ON g.idsubject = w.idsubject AND g.grade = w.grade
JOIN students st ON g.idstudent = st.idstudent
