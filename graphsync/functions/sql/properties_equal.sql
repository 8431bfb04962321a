SELECT kind, label, name, dst_label, dst_name, edge_label,
       properties = stored_properties AS same_entries, content = stored_content AS same_content
FROM changes WHERE action != 'C'
