SELECT task, attempt, if(result IS NULL, 'CALL_FAILED', result ->> 'status') AS status, count(*) AS n_requests,
       sum(len(sent_list))::BIGINT AS n_sent, sum(successes)::BIGINT AS success_count,
       sum(if(result IS NULL, len(sent_list), failures))::BIGINT AS failure_count
FROM calls WHERE task NOT LIKE 'Get%' GROUP BY ALL
