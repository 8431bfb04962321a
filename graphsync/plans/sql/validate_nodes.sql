SELECT label AS node_label, name AS node_name, ts, outcome,
       if(outcome = 'VALID', properties, NULL) AS properties, if(outcome = 'VALID', content, NULL) AS content
FROM exported WHERE kind = 'node'
