WITH described AS (
    SELECT *, count(*) OVER (PARTITION BY src, edge_label, dst_label) AS n_out,
           count(*) OVER (PARTITION BY label, edge_label, dst) AS n_in,
           EXISTS (FROM stored r WHERE r.src = e.dst AND r.dst = e.src AND r.edge_label = e.edge_label) AS has_reverse
    FROM stored e WHERE kind = 'edge'
)
SELECT label AS src_label, edge_label, dst_label, count(*) AS n_edges, count(DISTINCT name) AS n_sources,
       count(DISTINCT dst_name) AS n_targets, count(*) FILTER (src = dst) AS n_self_loops, max(n_out) AS max_out,
       max(n_in) AS max_in, count(*) FILTER (has_reverse AND src != dst) AS n_mutual
FROM described GROUP BY ALL
