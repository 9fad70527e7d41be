-- Per stored ticker: span, bar count, largest gap, and whether it is requested.
WITH g AS (
    SELECT ticker, date, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM bars
)
SELECT g.ticker, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_bars,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       g.ticker IN (SELECT ticker FROM watchlist WHERE active) AS requested
FROM g GROUP BY g.ticker
