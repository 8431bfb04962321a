WITH RECURSIVE parents AS MATERIALIZED (SELECT src, dst FROM attached WHERE edge_label = 'CHILD_OF'),
above(node, ancestor, hops) USING KEY (node, ancestor) AS (
    SELECT src, dst, 1 FROM parents
    UNION ALL
    SELECT DISTINCT a.node, dst, a.hops + 1 FROM above a JOIN parents ON src = a.ancestor
    ANTI JOIN recurring.above known ON known.node = a.node AND known.ancestor = dst
)
SELECT n.node_label, n.node_name, a.node_label AS ancestor_label, a.node_name AS ancestor_name, hops,
       ancestor NOT IN (SELECT src FROM parents) AS is_root
FROM above JOIN nodes n ON n.key = node JOIN nodes a ON a.key = ancestor
