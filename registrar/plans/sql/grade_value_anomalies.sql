SELECT idstudent, idsubject, term, grade, 'null_grade' AS problem FROM grades WHERE grade IS NULL
UNION ALL
SELECT idstudent, idsubject, term, grade, 'out_of_range' FROM grades WHERE grade < 0 OR grade > 10
UNION ALL
SELECT idstudent, idsubject, term, grade, 'null_term' FROM grades WHERE term IS NULL
UNION ALL
SELECT idstudent, idsubject, term, grade, 'bad_term' FROM grades WHERE term < 1 OR term > 10
