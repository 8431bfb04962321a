SELECT kind, count(outcome) AS n_read,
       count(outcome) FILTER (kind = 'node' OR (label IN (SELECT nodelabel FROM raw_nodes)
                                            AND dst_label IN (SELECT nodelabel FROM raw_nodes))) AS n_label_kept,
       count(*) FILTER (loadable) AS n_endpoint_kept,
       count(*) FILTER (loadable AND outcome = 'DROPPED') AS n_null_properties,
       count(*) FILTER (loadable AND outcome NOT IN ('DROPPED', 'VALID')) AS n_rejected,
       count(*) FILTER (loadable AND outcome = 'VALID')
           - count(DISTINCT key) FILTER (loadable AND outcome = 'VALID') AS n_superseded,
       count(DISTINCT key) FILTER (loadable AND outcome = 'VALID') AS n_records
FROM (VALUES ('node'), ('edge')) kinds(kind) LEFT JOIN exported USING (kind) GROUP BY kind
