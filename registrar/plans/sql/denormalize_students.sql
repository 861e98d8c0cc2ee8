SELECT st.idstudent, st.namestudent, st.phonenumber, st.address, st.idclass,
       c.nameclass, c.iddepartment, d.namedepartment
FROM students st
LEFT JOIN classes c ON st.idclass = c.idclass
LEFT JOIN departments d ON c.iddepartment = d.iddepartment
