SELECT request_id, task, epoch_us(received_at) - epoch_us(sent_at) AS wait_us,
       CASE WHEN wait_us IS NULL THEN 'NO_REPLY' WHEN wait_us <= 60000000 THEN 'ON_TIME' ELSE 'LATE' END AS status
FROM calls
