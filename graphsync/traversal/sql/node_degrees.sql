WITH ends AS (SELECT unnest([src, dst]) AS key, unnest([dst, src]) AS other, unnest([true, false]) AS outgoing FROM attached)
SELECT node_label, node_name, count(*) FILTER (outgoing) AS out_degree, count(*) FILTER (NOT outgoing) AS in_degree,
       count(DISTINCT other) FILTER (other != key) AS n_neighbours
FROM nodes LEFT JOIN ends USING (key) GROUP BY ALL
