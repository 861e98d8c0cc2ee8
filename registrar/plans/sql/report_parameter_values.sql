SELECT DISTINCT * FROM (
  SELECT 'department' AS kind, namedepartment AS value, CAST(NULL AS VARCHAR) AS parent
  FROM departments WHERE namedepartment IS NOT NULL
  UNION ALL
  SELECT 'class', c.nameclass, d.namedepartment
  FROM classes c JOIN departments d ON c.iddepartment = d.iddepartment WHERE c.nameclass IS NOT NULL
  UNION ALL
  SELECT 'subject', namesubject, NULL FROM subjects WHERE namesubject IS NOT NULL
  UNION ALL
  SELECT 'term', CAST(term AS VARCHAR), NULL FROM grades WHERE term IS NOT NULL
)
