-- Per date, the ten bars with the largest absolute daily return.
WITH p AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM bars
), r AS (
    SELECT ticker, date, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return FROM p
), ranked AS (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(daily_return) DESC, ticker) AS INTEGER) AS rank,
           ticker, daily_return
    FROM r WHERE daily_return IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
