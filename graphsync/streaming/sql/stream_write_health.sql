WITH acknowledgements AS (SELECT request_id, count(*) AS n FROM sent WHERE acknowledged GROUP BY request_id),
periods AS (
    SELECT *, unnest([floor(epoch(sent_at) / 900)::BIGINT * 900 - back FOR back IN [0, 900, 1800, 2700]]) AS period_start
    FROM calls LEFT JOIN acknowledgements USING (request_id) WHERE task NOT LIKE 'Get%'
)
SELECT period_start, task, count(*) AS n_requests, sum(len(sent_list))::BIGINT AS n_sent,
       coalesce(sum(n), 0)::BIGINT AS n_acknowledged, (n_sent - n_acknowledged) / nullif(n_sent, 0) AS failure_rate
FROM periods GROUP BY period_start, task
