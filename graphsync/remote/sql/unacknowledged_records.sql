SELECT request_id, pos, task, attempt, kind, label, name, dst_label, dst_name, edge_label, properties, ts
FROM sent WHERE task NOT LIKE 'Get%' AND NOT acknowledged
