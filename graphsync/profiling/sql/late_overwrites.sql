SELECT kind, label, name, dst_label, dst_name, edge_label, stored_id AS record_id, ts AS incoming_ts, stored_ts,
       content AS incoming_content, stored_content
FROM changes WHERE loadable AND action = 'U' AND stored_ts > ts
