SELECT idsubject, CAST(least(floor(grade), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS grade_count
FROM grades WHERE grade >= 0 AND grade <= 10
GROUP BY idsubject, CAST(least(floor(grade), 9) AS INTEGER)
