WITH products AS (
    SELECT name AS node_name,
           list_min([e.value FOR e IN entries IF e.name = 'title']) AS title,
           list_min([e.value FOR e IN entries IF e.name = 'brand']) AS brand,
           list_min([e.value FOR e IN entries IF e.name = 'price']) AS price,
           list_min([e.value FOR e IN entries IF e.name = 'weight_g']) AS weight_g,
           list_sort(list_distinct([e.value FOR e IN entries IF e.name = 'tag'])) AS tags,
           len([e FOR e IN content_entries IF e.name NOT IN ('title', 'brand', 'price', 'weight_g', 'tag')]) AS n_other
    FROM stored WHERE kind = 'node' AND label = 'product'
)
SELECT node_name, title, brand,
       if(regexp_full_match(price, '[0-9]{1,10}(\.[0-9]{1,2})?'), price, NULL)::DECIMAL(12, 2) AS price,
       if(regexp_full_match(weight_g, '[0-9]{1,18}'), weight_g, NULL)::BIGINT AS weight_g,
       if(len(tags) > 0, array_to_string(tags, ','), NULL) AS tags, n_other::INTEGER AS n_other
FROM products
