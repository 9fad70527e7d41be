-- First load of the whole stored history: the table equals the batch.
SELECT date, ticker, open, high, low, close, volume, curr_timestamp FROM bars
