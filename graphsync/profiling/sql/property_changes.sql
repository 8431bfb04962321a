WITH named AS (
    SELECT *, unnest(list_distinct([e.name FOR e IN content_entries || stored_entries])) AS property
    FROM changes WHERE action = 'U'
),
compared AS (
    SELECT *, to_json([e FOR e IN stored_entries IF e.name = property])::VARCHAR AS old_entries,
           to_json([e FOR e IN content_entries IF e.name = property])::VARCHAR AS new_entries
    FROM named
)
SELECT kind, label, name, dst_label, dst_name, edge_label, property,
       CASE WHEN old_entries = '[]' THEN 'ADDED' WHEN new_entries = '[]' THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       old_entries, new_entries
FROM compared WHERE old_entries != new_entries
