WITH records AS (
    SELECT origin, kind, own_label, key, content_entries,
           count(*) FILTER (origin = 'export') OVER (PARTITION BY kind, own_label) AS all_export,
           count(*) FILTER (origin = 'store') OVER (PARTITION BY kind, own_label) AS all_stored
    FROM (FROM latest UNION ALL BY NAME FROM stored)
)
SELECT kind, own_label AS label, entry.name AS property,
       count(DISTINCT key) FILTER (origin = 'export') AS n_export, count(DISTINCT key) FILTER (origin = 'store') AS n_stored,
       n_export / nullif(max(all_export), 0) AS export_share, n_stored / nullif(max(all_stored), 0) AS stored_share,
       count(DISTINCT entry.value) FILTER (origin = 'export') AS export_values,
       count(DISTINCT entry.value) FILTER (origin = 'store') AS stored_values,
       CASE WHEN n_stored = 0 THEN 'NEW' WHEN n_export = 0 THEN 'GONE' ELSE 'BOTH' END AS drift
FROM (SELECT *, unnest(content_entries) AS entry FROM records) GROUP BY kind, own_label, entry.name
