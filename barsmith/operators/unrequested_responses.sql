-- Responses for symbols that are not active on the watchlist.
SELECT r.response_id, r.ticker, r.batch_ts,
       CASE WHEN w.ticker IS NOT NULL THEN 'inactive' ELSE 'unknown' END AS reason
FROM responses r LEFT JOIN watchlist w ON w.ticker = r.ticker
WHERE w.active IS NULL OR NOT w.active
