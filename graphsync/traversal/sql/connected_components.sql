WITH RECURSIVE links AS MATERIALIZED (SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM attached),
smallest(key, id) USING KEY (key) AS (
    SELECT key, node_id FROM nodes
    UNION ALL
    SELECT b, min(offer.id) FROM smallest offer JOIN links ON a = offer.key JOIN recurring.smallest held ON held.key = b
    WHERE offer.id < held.id GROUP BY b
)
SELECT node_label, node_name, id AS component_id, count(*) OVER (PARTITION BY id) AS component_size
FROM nodes JOIN smallest USING (key)
