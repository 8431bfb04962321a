WITH RECURSIVE parents AS MATERIALIZED (
    SELECT src, dst FROM attached WHERE edge_label IN ('CHILD_OF', 'IN_CATEGORY')
),
gone(key, round_no) USING KEY (key) AS (
    SELECT key, 0 FROM nodes SEMI JOIN deletions USING (key)
    UNION ALL
    SELECT src, max(g.round_no) + 1
    FROM parents LEFT JOIN recurring.gone g ON g.key = dst
    WHERE src NOT IN (SELECT key FROM recurring.gone)
    GROUP BY src HAVING count(g.key) = count(*)
)
SELECT node_label, node_name, node_id, round_no FROM gone JOIN nodes USING (key)
