SELECT * FROM departments
WHERE contains(iddepartment, 'Kinh') OR contains(namedepartment, 'Kinh')
