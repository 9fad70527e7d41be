-- Stored bars that break price logic, one row per issue.
SELECT date, ticker, 'high_below_low' AS issue FROM bars WHERE high < low
UNION ALL SELECT date, ticker, 'open_outside' FROM bars WHERE high >= low AND (open < low OR open > high)
UNION ALL SELECT date, ticker, 'close_outside' FROM bars WHERE high >= low AND (close < low OR close > high)
UNION ALL SELECT date, ticker, 'zero_price' FROM bars WHERE open = 0 OR high = 0 OR low = 0 OR close = 0
UNION ALL SELECT date, ticker, 'zero_volume' FROM bars WHERE volume = 0
