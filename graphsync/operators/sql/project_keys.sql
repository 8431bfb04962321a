SELECT kind, label, name, dst_label, dst_name, edge_label, ts FROM latest
