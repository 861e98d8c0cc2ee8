SELECT * FROM grades
WHERE contains(idstudent, '3.9') OR contains(idsubject, '3.9')
   OR contains(CAST(term AS VARCHAR), '3.9') OR contains(CAST(grade AS VARCHAR), '3.9')
