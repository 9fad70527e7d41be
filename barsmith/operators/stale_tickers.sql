-- Requested tickers with no bars or whose last bar trails the newest stored date by over 7 days.
WITH last AS (SELECT ticker, max(date) AS last_date FROM bars GROUP BY ticker),
     behind AS (
    SELECT w.ticker, l.last_date, CAST((SELECT max(date) FROM bars) - l.last_date AS INTEGER) AS days_behind
    FROM watchlist w LEFT JOIN last l ON l.ticker = w.ticker
    WHERE w.active
)
SELECT * FROM behind WHERE last_date IS NULL OR days_behind > 7
