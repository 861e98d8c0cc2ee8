-- Failed subjects that keep a student from later ones, over any chain of prerequisites.
WITH RECURSIVE direct AS (
    SELECT DISTINCT idsubject, idprerequisite FROM prerequisites
), needed AS (
    SELECT idsubject, idprerequisite FROM direct
    UNION
    SELECT n.idsubject, p.idprerequisite
    FROM needed n JOIN direct p ON p.idsubject = n.idprerequisite
)
SELECT f.idstudent, f.idsubject, f.term, f.grade,
       count(*) AS blocked_subjects,
       count(p.idsubject) AS directly_blocked
FROM grades f
JOIN needed n ON n.idprerequisite = f.idsubject AND n.idsubject <> f.idsubject
LEFT JOIN direct p ON p.idsubject = n.idsubject AND p.idprerequisite = f.idsubject
WHERE f.grade < 4
  AND NOT EXISTS (SELECT 1 FROM grades g
                  WHERE g.idstudent = f.idstudent AND g.idsubject = n.idsubject AND g.grade > 4)
GROUP BY f.idstudent, f.idsubject, f.term, f.grade
