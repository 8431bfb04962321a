SELECT kind, own_label AS label, count(*) FILTER (action = 'C') AS n_create, count(*) FILTER (action = 'U') AS n_update,
       count(*) FILTER (action = 'S') AS n_skip, count(stored_id) AS n_found
FROM changes WHERE loadable GROUP BY kind, own_label
