SELECT product, quarter_start,
    row_number() OVER (PARTITION BY product, quarter_start ORDER BY count(*) DESC, reaction)::INTEGER AS ord,
    reaction, count(*) AS row_count
FROM (SELECT *, date_trunc('quarter', received_on)::DATE AS quarter_start FROM typed_rows)
WHERE quarter_start IS NOT NULL AND reaction IS NOT NULL
GROUP BY product, quarter_start, reaction
QUALIFY ord <= 5
