SELECT kind, label, name, dst_label, dst_name, edge_label,
       if(kind = 'node', json_object('nodeLabel', label, 'nodeName', name),
          json_object('nodeLabelFrom', label, 'nodeNameFrom', name, 'nodeLabelTo', dst_label, 'nodeNameTo', dst_name,
                      'edgeLabelTo', edge_label))::VARCHAR AS wire_key,
       wire_key[:-2] || ',"properties":' || properties || ',"timestamp":' || ts || '}' AS wire_record
FROM latest
