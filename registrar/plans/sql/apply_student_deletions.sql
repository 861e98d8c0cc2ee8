SELECT st.* FROM students st
WHERE NOT EXISTS (
  SELECT 1 FROM deletions d WHERE d.target_table = 'students' AND d.first_key = st.idstudent)
