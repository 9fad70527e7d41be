-- Exponentially weighted volatility: v starts at the first return squared,
-- then v = 0.94 v + 0.06 r^2 for each later return; NULL returns keep v.
WITH RECURSIVE p AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM bars
), r AS (
    SELECT ticker, date, n, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS ret FROM p
), v AS (
    SELECT ticker, date, n, CASE WHEN ret IS NOT NULL THEN ret * ret END AS var FROM r WHERE n = 1
    UNION ALL
    SELECT r.ticker, r.date, r.n,
           CASE WHEN r.ret IS NULL THEN v.var
                WHEN v.var IS NULL THEN r.ret * r.ret
                ELSE 0.94 * v.var + 0.06 * r.ret * r.ret END
    FROM v JOIN r ON r.ticker = v.ticker AND r.n = v.n + 1
)
SELECT ticker, date, sqrt(var) AS ewm_volatility FROM v
