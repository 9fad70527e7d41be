-- Per trading date: bars, advancers, decliners, mean return and total volume.
WITH p AS (
    SELECT ticker, date, close, volume, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM bars
), r AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return FROM p
)
SELECT date,
       CAST(count(*) AS BIGINT) AS tickers,
       CAST(count(*) FILTER (WHERE daily_return > 0) AS BIGINT) AS advancing,
       CAST(count(*) FILTER (WHERE daily_return < 0) AS BIGINT) AS declining,
       avg(daily_return) AS mean_return,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM r GROUP BY date
