-- Responses overtaken by a later poll of the same ticker that landed first.
WITH o AS (
    SELECT r.response_id, count(*) AS overtaken
    FROM responses r JOIN responses s
      ON s.ticker = r.ticker AND s.batch_ts > r.batch_ts AND s.landed_ts < r.landed_ts
    GROUP BY r.response_id
)
SELECT r.response_id, r.ticker, r.batch_ts, r.landed_ts, CAST(o.overtaken AS BIGINT) AS overtaken,
       CAST(floor(epoch_us(r.landed_ts - r.batch_ts) / 1000000) AS BIGINT) AS delay
FROM responses r JOIN o USING (response_id)
