WITH aged AS (SELECT *, max(received_on) OVER (PARTITION BY product) - received_on AS days_back FROM typed_rows),
counted AS (
    SELECT product, reaction, count(*) FILTER (days_back <= 364) AS recent_rows,
        count(*) FILTER (days_back BETWEEN 365 AND 729) AS prior_rows, recent_rows - prior_rows AS increase
    FROM aged WHERE reaction IS NOT NULL GROUP BY product, reaction
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY increase DESC, reaction)::INTEGER AS ord,
    reaction, recent_rows, prior_rows, increase
FROM counted
WHERE increase > 0
QUALIFY ord <= 5
