SELECT d.namedepartment, s.namesubject, c.nameclass, g.term, g.idstudent, st.namestudent, g.grade
FROM grades g
JOIN students st ON g.idstudent = st.idstudent
JOIN classes c ON st.idclass = c.idclass
JOIN departments d ON c.iddepartment = d.iddepartment
JOIN subjects s ON g.idsubject = s.idsubject
WHERE d.namedepartment = 'Khoa Kinh tế' AND g.grade < 4
