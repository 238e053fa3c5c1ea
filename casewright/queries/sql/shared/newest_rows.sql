-- Each case's newest follow-up.
SELECT *
FROM typed_rows
QUALIFY row_number() OVER (PARTITION BY product, safetyreportid ORDER BY version_date DESC NULLS LAST, row_seq DESC) = 1
