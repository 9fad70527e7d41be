-- The newest metrics row of each ticker.
WITH m AS (
WITH priced AS (
    SELECT *,
           lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           (open + high + low + close) / 4 AS avg_daily_price
    FROM bars
), returns AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return
    FROM priced
)
SELECT curr_timestamp, date, ticker, avg_daily_price, daily_return,
       avg(daily_return) OVER w7 AS avg_return_7d,
       avg(daily_return) OVER w10 AS avg_return_10d,
       stddev_samp(avg_daily_price) OVER w7 AS price_volatility_7d,
       stddev_samp(daily_return) OVER w7 AS return_volatility_7d,
       stddev_samp(daily_return) OVER w10 AS return_volatility_10d
FROM returns
WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
