SELECT request_id, CASE WHEN received_at IS NULL THEN 'NO_REPLY' WHEN http_status = 200 THEN 'BAD_BODY'
                        ELSE 'HTTP_ERROR' END AS finding, task
FROM calls WHERE result IS NULL
UNION SELECT request_id, 'NO_REQUEST', NULL FROM bulk_replies ANTI JOIN bulk_requests USING (request_id)
UNION SELECT request_id, 'COUNT_MISMATCH', task FROM calls WHERE result IS NOT NULL AND successes + failures != len(sent_list)
UNION SELECT request_id, 'LIST_MISMATCH', task FROM calls WHERE result IS NOT NULL AND successes != len(listed_list)
UNION SELECT request_id, 'STRAY_RECORD', task FROM listed ANTI JOIN sent USING (request_id, key)
