WITH closes AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS before FROM bars),
returns AS (SELECT ticker, date, (close - before) / before AS r FROM closes WHERE before <> 0)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_dates,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING count(*) >= 2
