SELECT kind, label, name, dst_label, dst_name, edge_label, content,
       (len(entries) - len(content_entries))::INTEGER AS n_reserved
FROM stored
