SELECT snapshot_ts, count(*) AS "rows", snapshot_ts = newest AS kept,
       CASE WHEN snapshot_ts = newest THEN count(*) ELSE 0 END AS rows_left
FROM metrics_snapshots, (SELECT max(snapshot_ts) AS newest FROM metrics_snapshots)
WHERE snapshot_ts IS NOT NULL
GROUP BY snapshot_ts, newest
