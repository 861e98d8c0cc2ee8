SELECT g.* FROM grades g
WHERE NOT EXISTS (
  SELECT 1 FROM deletions d
  WHERE d.target_table = 'grades' AND d.first_key = g.idstudent
    AND (d.second_key IS NULL OR d.second_key = g.idsubject))
