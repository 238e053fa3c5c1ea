SELECT run_id, report_id, count(heading) AS sections, concat(
    '# ', title, E'\n',
    string_agg(E'\n## ' || heading || E'\n' || coalesce(generated_text, '') || E'\n', '' ORDER BY section_ord)
) AS markdown
FROM (
    SELECT *, CASE WHEN section_ord > 0 THEN sections[section_ord].title END AS heading
    FROM current_drafts JOIN report_specs USING (report_id)
)
GROUP BY run_id, report_id, title
