-- Definitions shared by the statements of expected results (DuckDB).
-- Nodes and edges are held together. "key" is one text for a complete key and null otherwise;
-- "src" and "dst" are the keys of an edge's endpoints.
WITH RECURSIVE
tasks(task, kind, field) AS (VALUES
    ('InsertNodes', 'node', 'createNodeBulk'), ('UpdateNodes', 'node', 'updateNodeBulk'),
    ('DeleteNodes', 'node', 'deleteNodeBulk'), ('InsertEdges', 'edge', 'createEdgeBulk'),
    ('UpdateEdges', 'edge', 'updateEdgeBulk'), ('DeleteEdges', 'edge', 'deleteEdgeBulk'),
    ('GetNodes', 'node', 'getNodesBulk'), ('GetEdges', 'edge', 'getEdgesBulk')
),
-- "result" is null unless the reply is usable.
paired AS (
    SELECT q.*, kind, p.received_at, p.http_status, TRY_CAST(payload AS JSON) AS variables,
           CASE WHEN http_status = 200 AND NOT json_exists(p.document, '$.errors')
                 AND json_type(p.document, '$.data.' || field) = 'OBJECT'
                THEN json_extract(p.document, '$.data.' || field) END AS result
    FROM bulk_requests q JOIN tasks USING (task)
    LEFT JOIN (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM bulk_replies) p USING (request_id)
),
calls AS (
    SELECT *, coalesce(json_extract(variables, '$.var[*]'), []) AS sent_list,
           coalesce(if(kind = 'node', json_extract(result, '$.nodes[*]'), json_extract(result, '$.edges[*]')), [])
               AS listed_list,
           coalesce((result ->> 'successCount')::BIGINT, 0) AS successes,
           coalesce((result ->> 'failureCount')::BIGINT, 0) AS failures
    FROM paired
),
wire AS (
    SELECT 'sent' AS origin, request_id, kind, generate_subscripts(sent_list, 1) AS pos, unnest(sent_list) AS r FROM calls
    UNION ALL
    SELECT 'listed', request_id, kind, generate_subscripts(listed_list, 1), unnest(listed_list) FROM calls
),
gathered AS (
    SELECT 'export' AS origin, 'node' AS kind, nodelabel AS label, nodename AS name, properties AS text, "timestamp" AS ts
    FROM raw_nodes
    UNION ALL BY NAME
    SELECT 'export' AS origin, 'edge' AS kind, nodelabelfrom AS label, nodenamefrom AS name, nodelabelto AS dst_label,
           nodenameto AS dst_name, edgelabelto AS edge_label, properties AS text, "timestamp" AS ts
    FROM raw_edges
    UNION ALL BY NAME
    SELECT 'node' AS kind, * RENAME (node_label AS label, node_name AS name, node_id AS record_id) FROM (
        SELECT 'store' AS origin, * EXCLUDE (properties), to_json(properties)::VARCHAR AS text FROM stored_nodes
        UNION ALL BY NAME SELECT 'later' AS origin, * EXCLUDE (properties), to_json(properties)::VARCHAR AS text FROM later_nodes
        UNION ALL BY NAME SELECT 'lookup' AS origin, * FROM node_keys
        UNION ALL BY NAME SELECT 'deletion' AS origin, * FROM node_deletes)
    UNION ALL BY NAME
    SELECT 'edge' AS kind, * RENAME (src_label AS label, src_name AS name, edge_id AS record_id) FROM (
        SELECT 'store' AS origin, * EXCLUDE (properties), to_json(properties)::VARCHAR AS text FROM stored_edges
        UNION ALL BY NAME SELECT 'later' AS origin, * EXCLUDE (properties), to_json(properties)::VARCHAR AS text FROM later_edges
        UNION ALL BY NAME SELECT 'lookup' AS origin, * FROM edge_keys
        UNION ALL BY NAME SELECT 'deletion' AS origin, * FROM edge_deletes)
    UNION ALL BY NAME
    SELECT origin, request_id, pos::INTEGER AS pos, kind,
           if(kind = 'node', r ->> 'nodeLabel', r ->> 'nodeLabelFrom') AS label,
           if(kind = 'node', r ->> 'nodeName', r ->> 'nodeNameFrom') AS name,
           if(kind = 'node', NULL, r ->> 'nodeLabelTo') AS dst_label,
           if(kind = 'node', NULL, r ->> 'nodeNameTo') AS dst_name,
           if(kind = 'node', NULL, r ->> 'edgeLabelTo') AS edge_label,
           if(kind = 'node', r ->> 'nodeId', r ->> 'edgeId') AS record_id,
           if(kind = 'node', NULL, r ->> 'nodeIdFrom') AS src_id,
           if(kind = 'node', NULL, r ->> 'nodeIdTo') AS dst_id,
           r ->> 'properties' AS text, r ->> 'timestamp' AS echoed,
           if(regexp_full_match(echoed, '-?[0-9]+'), TRY_CAST(echoed AS BIGINT), NULL) AS ts
    FROM wire
),
-- Every well-formed property text. "present" makes a null value sort first.
parsed AS (
    SELECT text,
           list_sort([{'name': e ->> 'name', 'present': (e ->> 'value') IS NOT NULL, 'value': coalesce(e ->> 'value', '')}
                      FOR e IN elements]) AS list_order
    FROM (SELECT DISTINCT text, json_extract(TRY_CAST(text AS JSON), '$[*]') AS elements
          FROM gathered WHERE json_type(TRY_CAST(text AS JSON)) = 'ARRAY')
    WHERE len([e FOR e IN elements IF json_type(e, '$.name') = 'VARCHAR']) = len(elements)
),
lists AS (
    SELECT *, [{'name': e.name, 'value': if(e.present, e.value, NULL)} FOR e IN list_order] AS entries,
           [{'name': e.name, 'value': if(e.present, e.value, NULL)} FOR e IN content_order] AS content_entries
    FROM (SELECT *, [e FOR e IN list_order IF e.name NOT IN (
              'source', 'nodeId', 'edgeId', 'nodeFromId', 'nodeToId', 'edgeLabel', 'last_updated_timestamp'
          )] AS content_order FROM parsed)
),
items AS MATERIALIZED (
    SELECT *, to_json(entries)::VARCHAR AS properties, to_json(content_entries)::VARCHAR AS content,
           if(kind = 'node', label, edge_label) AS own_label,
           len(label) || ':' || label || len(name) || ':' || name AS src,
           len(dst_label) || ':' || dst_label || len(dst_name) || ':' || dst_name AS dst,
           if(kind = 'node', src, src || dst || edge_label) AS key
    FROM gathered LEFT JOIN lists USING (text)
),
stored AS (FROM items WHERE origin = 'store'),
later AS (FROM items WHERE origin = 'later'),
wanted AS (FROM items WHERE origin = 'lookup'),
deletions AS (FROM items WHERE origin = 'deletion'),
exported_keys AS (SELECT DISTINCT key FROM items WHERE origin = 'export' AND key IS NOT NULL),
exported AS (
    SELECT *, CASE WHEN text IS NULL THEN 'DROPPED' WHEN key IS NULL THEN 'NULL_KEY'
                   WHEN properties IS NULL THEN 'BAD_PROPERTIES' WHEN ts IS NULL THEN 'BAD_TIMESTAMP'
                   ELSE 'VALID' END AS outcome,
           kind = 'node' OR (src IN (FROM exported_keys) AND dst IN (FROM exported_keys)) IS TRUE AS loadable,
           kind = 'node' OR (src IN (SELECT key FROM stored) AND dst IN (SELECT key FROM stored)) IS TRUE AS attachable
    FROM items WHERE origin = 'export'
),
valid AS (FROM exported WHERE outcome = 'VALID'),
latest AS (FROM valid QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, list_order DESC) = 1),
changes AS (
    SELECT l.*, CASE WHEN s.key IS NULL THEN 'C' WHEN s.content = l.content THEN 'S' ELSE 'U' END AS action,
           s.record_id AS stored_id, s.src_id AS stored_src_id, s.dst_id AS stored_dst_id, s.ts AS stored_ts,
           s.properties AS stored_properties, s.content AS stored_content, s.content_entries AS stored_entries,
           to_json([{'name': e.name, 'value': if(e.present, e.value, NULL)} FOR e IN list_sort(l.list_order || [
               r FOR r IN s.list_order
               IF NOT list_contains(s.content_order, r) AND NOT list_contains([n.name FOR n IN l.entries], r.name)
           ])])::VARCHAR AS updated_properties
    FROM latest l LEFT JOIN stored s USING (key)
),
-- The ids that new records get in the first change to a store.
new_ids AS (
    SELECT key, left(sha256(to_json([x FOR x IN ['1', label, name, dst_label, dst_name, edge_label] IF x IS NOT NULL])), 32)
                AS new_id
    FROM latest
),
-- Incoming records after a sync. The mode says where endpoints must be: in the export, in the store
-- after the node step, or in the store as it is when edges are synced alone.
synced AS (
    SELECT mode, key, kind, label, name, dst_label, dst_name, edge_label, src, dst, action,
           CASE action WHEN 'C' THEN properties WHEN 'U' THEN updated_properties ELSE stored_properties END AS properties,
           if(action = 'S', stored_ts, ts) AS ts, coalesce(stored_id, new_id) AS record_id,
           stored_src_id AS src_id, stored_dst_id AS dst_id
    FROM (
        SELECT *, unnest([
            if(loadable AND (action != 'C' OR attached_after), 'exported', NULL),
            if(attached_after, 'stored', NULL),
            if(attachable, 'alone', NULL)]) AS mode
        FROM (SELECT *, kind = 'node' OR (src IN (SELECT key FROM stored UNION SELECT key FROM valid)
                                      AND dst IN (SELECT key FROM stored UNION SELECT key FROM valid)) AS attached_after
              FROM changes JOIN new_ids USING (key)))
),
graph_after AS (
    FROM synced
    UNION ALL BY NAME
    SELECT mode, key, kind, label, name, dst_label, dst_name, edge_label, src, dst, 'K' AS action,
           properties, ts, record_id, src_id, dst_id
    FROM (SELECT *, unnest(['exported', 'stored', 'alone']) AS mode FROM stored) ANTI JOIN synced USING (mode, key)
),
nodes AS (SELECT key, label AS node_label, name AS node_name, record_id AS node_id FROM stored WHERE kind = 'node'),
attached AS (FROM stored WHERE kind = 'edge' AND src IN (SELECT key FROM nodes) AND dst IN (SELECT key FROM nodes)),
listed AS (SELECT i.*, task FROM items i JOIN calls USING (request_id) WHERE origin = 'listed'),
sent AS (
    SELECT i.*, task, batch_id, attempt, sent_at, received_at, result IS NOT NULL AS usable,
           EXISTS (FROM listed l WHERE l.request_id = i.request_id AND l.key = i.key AND l.ts = i.ts) AS acknowledged
    FROM items i JOIN calls USING (request_id) WHERE origin = 'sent'
)
