SELECT run_id, report_id, count(*) AS sections, count(*) FILTER (decision = 'approve') AS approved,
    count(*) FILTER (decision = 'reject') AS rejected, count(*) FILTER (decision IS NULL) AS undecided,
    CASE WHEN rejected > 0 THEN 'rejected' WHEN approved = sections THEN 'approved' ELSE 'pending' END AS status,
    make_timestamp(epoch_us(max(decided_at))) AS last_decided_at
FROM current_drafts
LEFT JOIN (
    SELECT * FROM review_decisions WHERE decision IN ('approve', 'reject')
    QUALIFY row_number() OVER (PARTITION BY draft_id ORDER BY decided_at DESC, review_id DESC) = 1
) USING (draft_id)
GROUP BY run_id, report_id
