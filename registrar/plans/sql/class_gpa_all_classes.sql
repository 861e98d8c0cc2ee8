SELECT c.idclass, c.nameclass, st.idstudent, st.namestudent, avg(g.grade) AS gpa
FROM classes c
JOIN students st ON st.idclass = c.idclass
JOIN grades g ON g.idstudent = st.idstudent
GROUP BY c.idclass, c.nameclass, st.idstudent, st.namestudent
