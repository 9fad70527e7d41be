-- Previous stored close and simple return per bar.
WITH p AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
    FROM bars
)
SELECT ticker, date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return
FROM p
