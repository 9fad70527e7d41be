-- Landed responses of requested symbols, every copy included.
SELECT response_id, ticker, batch_ts, landed_ts, status, body
FROM responses WHERE ticker IN (SELECT ticker FROM watchlist WHERE active)
