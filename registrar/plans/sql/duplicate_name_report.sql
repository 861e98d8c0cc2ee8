WITH names AS (
  SELECT 'departments' AS table_name, iddepartment AS id, namedepartment AS name FROM departments
  UNION ALL SELECT 'classes', idclass, nameclass FROM classes
  UNION ALL SELECT 'subjects', idsubject, namesubject FROM subjects
), folded AS (
  SELECT table_name, id, name,
         trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g')) AS folded_name
  FROM names WHERE name IS NOT NULL
)
SELECT table_name, folded_name, CAST(count(DISTINCT id) AS BIGINT) AS id_count,
       CAST(count(DISTINCT name) AS BIGINT) AS exact_variants
FROM folded GROUP BY table_name, folded_name
HAVING count(DISTINCT id) >= 2
