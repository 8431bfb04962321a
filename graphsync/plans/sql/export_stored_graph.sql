SELECT kind, label, name, dst_label, dst_name, edge_label, content AS properties, coalesce(ts, 0) AS ts
FROM (FROM stored WHERE kind = 'node' UNION ALL FROM attached)
