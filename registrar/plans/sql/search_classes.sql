SELECT * FROM classes
WHERE contains(idclass, 'KTH21') OR contains(nameclass, 'KTH21') OR contains(iddepartment, 'KTH21')
