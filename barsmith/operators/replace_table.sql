-- The batch in its own column case, indexed by ticker ascending then date descending.
SELECT CAST(row_number() OVER (ORDER BY ticker, date DESC) - 1 AS BIGINT) AS "index",
       date AS "Date", ticker AS "Ticker", open AS "Open", high AS "High", low AS "Low",
       close AS "Close", volume AS "Volume", curr_timestamp
FROM bars
