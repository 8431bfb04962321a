SELECT kind, label, name, dst_label, dst_name, edge_label, action, properties, ts FROM changes WHERE loadable
