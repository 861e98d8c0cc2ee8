SELECT st.idstudent, st.namestudent, c.idclass, avg(g.grade) AS gpa
FROM classes c
JOIN students st ON st.idclass = c.idclass
JOIN grades g ON g.idstudent = st.idstudent
WHERE c.nameclass = 'KTH21-00001'
GROUP BY st.idstudent, st.namestudent, c.idclass
