SELECT batch_id, task, kind, label, name, dst_label, dst_name, edge_label, ts, count(DISTINCT request_id)::INTEGER AS attempts,
       first(properties ORDER BY attempt DESC, pos) AS properties,
       first(CASE WHEN received_at IS NULL THEN 'NO_REPLY' WHEN usable THEN 'REFUSED' ELSE 'CALL_FAILED' END
             ORDER BY attempt DESC) AS cause
FROM sent WHERE task NOT LIKE 'Get%' GROUP BY ALL HAVING NOT bool_or(acknowledged)
