SELECT g.idstudent, st.namestudent, g.idsubject, s.namesubject, g.grade
FROM grades g
LEFT JOIN students st ON g.idstudent = st.idstudent
LEFT JOIN subjects s ON g.idsubject = s.idsubject
