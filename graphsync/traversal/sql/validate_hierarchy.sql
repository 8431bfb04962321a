WITH RECURSIVE parents AS MATERIALIZED (FROM latest WHERE edge_label = 'CHILD_OF'),
members AS (SELECT src AS key, label, name FROM parents UNION SELECT dst, dst_label, dst_name FROM parents),
above(node, ancestor) AS (SELECT src, dst FROM parents UNION SELECT node, dst FROM above JOIN parents ON src = ancestor),
on_cycle AS (SELECT node FROM above WHERE node = ancestor),
endless AS MATERIALIZED (SELECT DISTINCT node FROM above WHERE ancestor IN (FROM on_cycle)),
descent(key, depth) AS (
    SELECT key, 0 FROM members WHERE key NOT IN (SELECT src FROM parents)
    UNION
    SELECT src, depth + 1 FROM descent JOIN parents ON dst = descent.key WHERE src NOT IN (FROM endless)
)
SELECT label AS node_label, name AS node_name, (SELECT count(*) FROM parents WHERE src = m.key) AS n_parents,
       CASE WHEN key IN (FROM on_cycle) THEN 'ON_CYCLE' WHEN key IN (FROM endless) THEN 'BELOW_CYCLE' ELSE 'OK' END AS status,
       (SELECT max(depth) FROM descent WHERE descent.key = m.key) AS depth
FROM members m
