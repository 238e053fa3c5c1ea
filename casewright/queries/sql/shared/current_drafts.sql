-- The draft that counts for each section of each report.
SELECT * FROM draft_sections
QUALIFY row_number() OVER (PARTITION BY run_id, report_id, section_ord ORDER BY draft_id DESC) = 1
