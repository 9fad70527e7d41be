WITH closes AS (
    SELECT ticker, date, close, lag(close) OVER w AS before, max(close) OVER w AS peak
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
returns AS (
    SELECT *, CASE WHEN before <> 0 THEN (close - before) / before END AS r,
           CASE WHEN peak = 0 THEN 0 ELSE close / peak - 1 END AS drawdown
    FROM closes
),
market AS (SELECT date, avg(r) AS m FROM returns GROUP BY date),
troughs AS (
    SELECT ticker, date AS trough_date, drawdown, peak FROM returns
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
),
betas AS (
    SELECT ticker, count(r) AS n_returns,
           CASE WHEN first(close ORDER BY date) <> 0 THEN last(close ORDER BY date) / first(close ORDER BY date) - 1 END AS total_return,
           CASE WHEN min(m) FILTER (WHERE r IS NOT NULL) < max(m) FILTER (WHERE r IS NOT NULL)
                THEN covar_samp(r, m) / var_samp(m) FILTER (WHERE r IS NOT NULL) END AS beta
    FROM returns JOIN market USING (date) GROUP BY ticker
)
SELECT ticker, n_returns, total_return, drawdown AS max_drawdown,
       (SELECT min(b.date) FROM bars b WHERE b.ticker = t.ticker AND b.close = t.peak) AS peak_date,
       trough_date, beta
FROM betas JOIN troughs t USING (ticker)
