SELECT call_id, draft_id, coalesce(
    '[Error generating content: ' || generation_error || ']',
    regexp_replace(reply_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
) AS generated_text, generation_error
FROM (
    SELECT DISTINCT *, CASE WHEN status_code = 200 AND reply_text IS NOT NULL THEN NULL
        ELSE coalesce(error_message, 'no reply') END AS generation_error
    FROM retry_calls
)
