SELECT idstudent, idsubject, term, grade FROM grades
UNION ALL
SELECT l.idstudent, l.idsubject, CAST(NULL AS INTEGER), l.grade FROM legacy_grades l
WHERE NOT EXISTS (SELECT 1 FROM grades g WHERE g.idstudent = l.idstudent AND g.idsubject = l.idsubject)
