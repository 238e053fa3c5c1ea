WITH RECURSIVE claimed AS (
    SELECT safetyreportid AS a, duplicate_of AS b FROM icsr_rows
    WHERE safetyreportid <> duplicate_of AND duplicate_of IN (SELECT safetyreportid FROM icsr_rows)
),
links AS (SELECT a, b FROM claimed UNION SELECT b, a FROM claimed),
reached (id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT id AS safetyreportid, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
