WITH pairs AS (
  SELECT l.idstudent, l.idsubject, 'namestudent' AS field, l.namestudent AS legacy_value,
         st.namestudent AS current_value
  FROM legacy_grades l JOIN students st ON l.idstudent = st.idstudent
  UNION ALL
  SELECT l.idstudent, l.idsubject, 'namesubject', l.namesubject, s.namesubject
  FROM legacy_grades l JOIN subjects s ON l.idsubject = s.idsubject
)
SELECT idstudent, idsubject, field, legacy_value, current_value,
       trim(regexp_replace(lower(replace(replace(strip_accents(legacy_value), 'đ', 'd'), 'Đ', 'D')), ' +', ' ', 'g'))
         = trim(regexp_replace(lower(replace(replace(strip_accents(current_value), 'đ', 'd'), 'Đ', 'D')), ' +', ' ', 'g'))
         AS same_when_folded
FROM pairs
WHERE legacy_value IS NOT NULL AND current_value IS NOT NULL AND legacy_value <> current_value
