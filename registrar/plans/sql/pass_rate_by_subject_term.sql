SELECT idsubject, term, CAST(count(grade) AS BIGINT) AS graded,
       CAST(count(*) FILTER (WHERE grade > 4) AS BIGINT) AS passed,
       (count(*) FILTER (WHERE grade > 4))::DOUBLE / nullif(count(grade), 0) * 100 AS pass_rate
FROM grades GROUP BY idsubject, term
