SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, ts, outcome,
       if(outcome = 'VALID', properties, NULL) AS properties, if(outcome = 'VALID', content, NULL) AS content
FROM exported WHERE kind = 'edge'
