SELECT request_id, pos, task, kind, label, name, dst_label, dst_name, edge_label, record_id, src_id, dst_id, ts,
       if(task LIKE 'Get%', properties, NULL) AS properties
FROM listed
