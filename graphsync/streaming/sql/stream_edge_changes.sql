WITH winners AS (
    FROM (FROM stored
          UNION ALL BY NAME FROM valid WHERE attachable
          UNION ALL BY NAME FROM deletions WHERE key IS NOT NULL AND ts IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC NULLS LAST, origin = 'deletion' DESC, content_order DESC) = 1
)
SELECT label AS src_label, name AS src_name, dst_label, dst_name, edge_label, content, ts
FROM winners WHERE kind = 'edge' AND origin != 'deletion'
