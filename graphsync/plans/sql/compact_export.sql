SELECT l.kind, l.label, l.name, l.dst_label, l.dst_name, l.edge_label, l.properties, l.ts,
       count(*) AS n_rows, count(DISTINCT v.content) AS n_contents,
       count(DISTINCT v.content) FILTER (v.ts = l.ts) > 1 AS conflict
FROM latest l JOIN valid v USING (key) GROUP BY ALL
