WITH items AS (SELECT DISTINCT product, safetyreportid, reaction FROM typed_rows WHERE reaction IS NOT NULL),
cases AS (SELECT DISTINCT product, safetyreportid FROM items),
cells AS (
    SELECT product, reaction, a, of_product - a AS b, with_reaction - a AS c,
        (SELECT count(*) FROM cases) - of_product - (with_reaction - a) AS d
    FROM (SELECT product, reaction, count(*) AS a FROM items GROUP BY ALL)
    JOIN (SELECT product, count(*) AS of_product FROM cases GROUP BY ALL) USING (product)
    JOIN (SELECT reaction, count(*) AS with_reaction FROM items GROUP BY ALL) USING (reaction)
    WHERE a >= 3
)
SELECT *,
    CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
    CASE WHEN least(b, c, d) > 0 THEN a::DOUBLE * d / (b::DOUBLE * c) END AS ror,
    CASE WHEN least(b, c, d) > 0 THEN ror * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) END AS ror_lower,
    coalesce(ror_lower > 1, false) AS is_signal
FROM cells
