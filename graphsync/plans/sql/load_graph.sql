SELECT kind, label, name, dst_label, dst_name, edge_label, action, properties, ts, record_id
FROM graph_after WHERE mode = 'exported'
