-- Posts received more than 10 s after creation, with the delay in whole milliseconds.
SELECT status_id, created_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000) AS BIGINT) AS delay_ms
FROM posts WHERE epoch_us(received_at) - epoch_us(created_at) > 10000000
