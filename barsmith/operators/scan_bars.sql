-- The whole stored history.
SELECT date, ticker, open, high, low, close, volume, curr_timestamp FROM bars
