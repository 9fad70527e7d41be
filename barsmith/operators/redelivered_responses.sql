-- Responses landed more than once with identical ticker, stamp, status and body.
SELECT ticker, batch_ts, CAST(count(*) AS BIGINT) AS copies,
       arg_min(response_id, (landed_ts, response_id)) AS first_response_id,
       min(landed_ts) AS first_landed_ts,
       max(landed_ts) AS last_landed_ts
FROM responses
GROUP BY ticker, batch_ts, status, body
HAVING count(*) > 1
