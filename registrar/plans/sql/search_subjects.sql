SELECT * FROM subjects
WHERE contains(idsubject, 'thống kê') OR contains(namesubject, 'thống kê')
   OR contains(CAST(credit AS VARCHAR), 'thống kê')
