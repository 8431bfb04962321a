SELECT kind, label, name, dst_label, dst_name, edge_label, ts, generate_subscripts(entries, 1)::INTEGER AS pos,
       unnest(entries).name AS property, unnest(entries).value AS value
FROM exported
