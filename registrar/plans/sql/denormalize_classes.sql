SELECT c.idclass, c.nameclass, c.iddepartment, d.namedepartment
FROM classes c LEFT JOIN departments d ON c.iddepartment = d.iddepartment
