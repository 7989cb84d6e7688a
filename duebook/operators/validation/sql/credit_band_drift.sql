WITH banded AS (
    SELECT strftime(disbursed_date, '%Y-%m') AS disbursed_month,
           least(greatest(credit_score // 50, 11), 16) AS band, count(*) AS loans
    FROM loans JOIN customers USING (customer_id)
    GROUP BY ALL
),
cells AS (
    SELECT disbursed_month, coalesce(loans, 0) AS new,
           sum(coalesce(loans, 0)) OVER (PARTITION BY band ORDER BY disbursed_month) - new AS old
    FROM (SELECT DISTINCT disbursed_month, unnest(range(11, 17)) AS band FROM banded)
    LEFT JOIN banded USING (disbursed_month, band)
),
shares AS (
    SELECT *, (new + 0.5) / (sum(new) OVER whole + 3) AS x,
           (old + 0.5) / (sum(old) OVER whole + 3) AS y
    FROM cells
    WINDOW whole AS (PARTITION BY disbursed_month)
)
SELECT disbursed_month, sum(new)::BIGINT AS total_loans, sum(old)::BIGINT AS earlier_loans,
       CASE WHEN earlier_loans > 0 THEN sum((x - y) * ln(x / y)) END AS stability_index
FROM shares
GROUP BY disbursed_month
