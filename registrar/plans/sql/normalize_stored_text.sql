-- Cells of names, phone numbers and addresses that change in Unicode form NFC with single, inner spaces.
WITH cells AS (
    SELECT 'departments' AS table_name, iddepartment AS id, 'namedepartment' AS column_name, namedepartment AS old_value FROM departments
    UNION ALL SELECT 'classes', idclass, 'nameclass', nameclass FROM classes
    UNION ALL SELECT 'subjects', idsubject, 'namesubject', namesubject FROM subjects
    UNION ALL SELECT 'students', idstudent, 'namestudent', namestudent FROM students
    UNION ALL SELECT 'students', idstudent, 'phonenumber', phonenumber FROM students
    UNION ALL SELECT 'students', idstudent, 'address', address FROM students
)
SELECT *, trim(regexp_replace(nfc_normalize(old_value), ' +', ' ', 'g'), ' ') AS new_value
FROM cells
WHERE old_value <> trim(regexp_replace(nfc_normalize(old_value), ' +', ' ', 'g'), ' ')
