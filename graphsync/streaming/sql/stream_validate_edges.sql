SELECT (ts - (ts % 3600 + 3600) % 3600) // 3600 AS epoch_hour,
       count(*) FILTER (outcome = 'DROPPED') AS n_dropped, count(*) FILTER (outcome = 'NULL_KEY') AS n_null_key,
       count(*) FILTER (outcome = 'BAD_PROPERTIES') AS n_bad_properties,
       count(*) FILTER (outcome = 'BAD_TIMESTAMP') AS n_bad_timestamp, count(*) FILTER (outcome = 'VALID') AS n_valid,
       count(DISTINCT (key, ts, properties)) FILTER (outcome = 'VALID') AS n_distinct
FROM exported WHERE kind = 'edge' GROUP BY ALL
