-- Consecutive stored rows of a ticker more than 4 calendar days apart.
WITH g AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date FROM bars
)
SELECT ticker, prev_date, date, CAST(date - prev_date AS INTEGER) AS gap_days
FROM g WHERE date - prev_date > 4
