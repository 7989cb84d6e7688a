SELECT (permille // 50)::INT AS band, count(*) AS total_loans,
       count(*) FILTER (defaulted) AS defaults, sum(permille) / 1000 AS expected_defaults,
       avg((permille / 1000 - defaulted::INT) ** 2) AS brier_score
FROM ($scorable_loans)
GROUP BY ALL
