"""Reference SQL (DuckDB dialect) for the response and poll jobs.

Each upper-case constant is the statement for the job of the same name in
lower case.  They share one chain of CTEs that states the parsing rules
independently of the Spark code: classification, the later entry of a
repeated date, strict field typing, and each poll's batch with identical
re-deliveries counted once.  The first poll is the earliest ``batch_ts``
among responses of requested symbols, as in the jobs.
"""

# Classification, series entries (later entry wins) and typed fields.
PARSED = r"""
WITH requested AS (SELECT ticker FROM watchlist WHERE active),
valid AS (
    SELECT r.*, CASE WHEN json_valid(body) THEN body END AS doc FROM responses r
),
series AS (
    SELECT *, json_extract(doc, '$."Time Series (Daily)"') AS ts FROM valid
),
classified AS (
    SELECT response_id, ticker, batch_ts, landed_ts, status, body,
           CASE
               WHEN status IS NOT NULL AND (status < 200 OR status > 299) THEN 'http_error'
               WHEN body IS NULL OR body = '' OR doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
               WHEN coalesce(json_type(ts), '') <> 'OBJECT' OR len(json_keys(ts)) = 0 THEN 'no_series'
               ELSE 'ok'
           END AS class,
           ts
    FROM series
),
occurrences AS (
    SELECT c.response_id, c.ticker, c.batch_ts, c.landed_ts, c.status, c.body,
           e.key AS date_key, e.value AS entry, e.id AS pos
    FROM classified c, json_each(CASE WHEN c.class = 'ok' THEN c.ts END) e
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY response_id, date_key) AS occurrences
    FROM occurrences
    QUALIFY row_number() OVER (PARTITION BY response_id, date_key ORDER BY pos DESC) = 1
),
texts AS (
    SELECT *,
           json_extract_string(entry, '$."1. open"') AS open_text,
           json_extract_string(entry, '$."2. high"') AS high_text,
           json_extract_string(entry, '$."3. low"') AS low_text,
           json_extract_string(entry, '$."4. close"') AS close_text,
           json_extract_string(entry, '$."5. volume"') AS volume_text
    FROM entries
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_key AS DATE) END AS Date,
           CASE WHEN regexp_full_match(open_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open_text AS DOUBLE) END AS Open,
           CASE WHEN regexp_full_match(high_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_text AS DOUBLE) END AS High,
           CASE WHEN regexp_full_match(low_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_text AS DOUBLE) END AS Low,
           CASE WHEN regexp_full_match(close_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close_text AS DOUBLE) END AS Close,
           CASE WHEN regexp_full_match(volume_text, '[+-]?[0-9]+') THEN TRY_CAST(volume_text AS BIGINT) END AS Volume
    FROM texts
)"""

# Each poll's batch: one row per (poll, ticker, date key) with distinct sources.
BATCHES = (
    PARSED
    + r""",
batch AS (
    SELECT batch_ts, ticker, date_key,
           count(DISTINCT {'s': status, 'b': body}) AS sources,
           any_value(Date) AS Date, any_value(Open) AS Open, any_value(High) AS High,
           any_value(Low) AS Low, any_value(Close) AS Close, any_value(Volume) AS Volume,
           bool_or(Date IS NULL OR Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL OR Volume IS NULL
                   OR isnan(Open) OR isnan(High) OR isnan(Low) OR isnan(Close)) AS missing,
           bool_or(Open < 0) AS neg_open, bool_or(High < 0) AS neg_high, bool_or(Low < 0) AS neg_low,
           bool_or(Close < 0) AS neg_close, bool_or(Volume < 0) AS neg_volume
    FROM typed WHERE ticker IN (SELECT ticker FROM requested)
    GROUP BY batch_ts, ticker, date_key
),
polls AS (
    SELECT DISTINCT batch_ts FROM responses WHERE ticker IN (SELECT ticker FROM requested)
),
per_poll AS (
    SELECT p.batch_ts,
           CAST(coalesce(sum(b.sources), 0) AS BIGINT) AS bars,
           coalesce(bool_or(b.missing), false) AS missing,
           coalesce(bool_or(b.neg_open), false) AS neg_open,
           coalesce(bool_or(b.neg_high), false) AS neg_high,
           coalesce(bool_or(b.neg_low), false) AS neg_low,
           coalesce(bool_or(b.neg_close), false) AS neg_close,
           coalesce(bool_or(b.neg_volume), false) AS neg_volume,
           CAST(count(*) FILTER (WHERE b.sources > 1 AND b.Date IS NOT NULL) AS BIGINT) AS repeated
    FROM polls p LEFT JOIN batch b USING (batch_ts)
    GROUP BY p.batch_ts
),
verdicts AS (
    SELECT *,
           bars > 0 AND NOT (missing OR neg_open OR neg_high OR neg_low OR neg_close OR neg_volume OR repeated > 0) AS accepted
    FROM per_poll
),
accepted AS (
    SELECT b.batch_ts, b.Date AS date, b.ticker, b.Open AS open, b.High AS high, b.Low AS low,
           b.Close AS close, b.Volume AS volume, b.batch_ts AS curr_timestamp
    FROM batch b JOIN verdicts v USING (batch_ts) WHERE v.accepted
),
first_poll AS (SELECT min(batch_ts) AS p FROM polls)"""
)

# Every accepted poll applied to the stored bars in stamp order.
FOLD = (
    BATCHES
    + r""",
steps AS (
    SELECT date, ticker, open, high, low, close, volume, curr_timestamp, NULL::TIMESTAMP AS batch_ts, true AS is_stored FROM bars
    UNION ALL
    SELECT date, ticker, open, high, low, close, volume, curr_timestamp, batch_ts, false FROM accepted
),
ordered AS (
    SELECT *,
           lag(open) OVER w AS old_open, lag(high) OVER w AS old_high, lag(low) OVER w AS old_low,
           lag(close) OVER w AS old_close, lag(volume) OVER w AS old_volume,
           lag(is_stored) OVER w IS NOT NULL AS has_prev,
           lead(is_stored) OVER w IS NULL AS is_last
    FROM steps
    WINDOW w AS (PARTITION BY date, ticker ORDER BY is_stored DESC, batch_ts)
),
actions AS (
    SELECT *,
           CASE WHEN is_stored THEN NULL
                WHEN NOT has_prev THEN 'insert'
                WHEN open <> old_open OR high <> old_high OR low <> old_low OR close <> old_close OR volume <> old_volume THEN 'update'
                ELSE 'unchanged' END AS action
    FROM ordered
),
stamped AS (
    SELECT *,
           last_value(CASE WHEN is_stored OR action IN ('insert', 'update') THEN curr_timestamp END IGNORE NULLS)
               OVER (PARTITION BY date, ticker ORDER BY is_stored DESC, batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stamp
    FROM actions
)"""
)

# The first poll's accepted batch, in stored names.
FIRST_BATCH = (
    BATCHES
    + r""",
first_batch AS (
    SELECT date, ticker, open, high, low, close, volume, curr_timestamp
    FROM accepted WHERE batch_ts = (SELECT p FROM first_poll)
)"""
)

CLASSIFY_RESPONSES = (
    PARSED
    + r"""
SELECT c.response_id, c.ticker, c.batch_ts, c.class,
       CAST(CASE WHEN c.class = 'ok' THEN len(list_distinct(json_keys(c.ts))) ELSE 0 END AS INTEGER) AS n_dates
FROM classified c
"""
)

FILTER_USABLE_RESPONSES = (
    PARSED
    + r"""
SELECT response_id, ticker, batch_ts, body FROM classified WHERE class = 'ok'
"""
)

EXPLODE_DAILY_SERIES = (
    PARSED
    + r"""
SELECT response_id, ticker, date_key, open_text, high_text, low_text, close_text, volume_text FROM texts
"""
)

CAST_BAR_FIELDS = (
    PARSED
    + r"""
SELECT response_id, date_key, Date, ticker AS Ticker, Open, High, Low, Close, Volume FROM typed
"""
)

POLL_STATUS_SUMMARY = (
    PARSED
    + r"""
SELECT batch_ts,
       CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE class = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE class = 'http_error') AS BIGINT) AS http_error,
       CAST(count(*) FILTER (WHERE class = 'bad_json') AS BIGINT) AS bad_json,
       CAST(count(*) FILTER (WHERE class = 'no_series') AS BIGINT) AS no_series,
       CAST(sum(CASE WHEN class = 'ok' THEN len(list_distinct(json_keys(ts))) ELSE 0 END) AS BIGINT) AS entries
FROM classified GROUP BY batch_ts
"""
)

REPEATED_DATES_IN_RESPONSES = (
    PARSED
    + r"""
SELECT response_id, ticker, date_key, CAST(occurrences AS INTEGER) AS occurrences, close_text AS kept_close
FROM texts WHERE occurrences > 1
"""
)

RESPONSE_QUARANTINE = (
    PARSED
    + r"""
SELECT response_id, ticker, batch_ts, date_key,
       CASE WHEN Date IS NULL THEN 'bad_date'
            WHEN open_text IS NULL OR high_text IS NULL OR low_text IS NULL OR close_text IS NULL OR volume_text IS NULL THEN 'missing_field'
            WHEN Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL OR Volume IS NULL THEN 'bad_number'
            ELSE 'negative' END AS reason
FROM typed
WHERE Date IS NULL OR Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL OR Volume IS NULL
   OR Open < 0 OR High < 0 OR Low < 0 OR Close < 0 OR Volume < 0
"""
)

WATCHLIST_POLL_COVERAGE = (
    PARSED
    + r"""
, per_poll AS (
    SELECT ticker, batch_ts, bool_or(class = 'ok') AS usable FROM classified GROUP BY ticker, batch_ts
)
SELECT q.ticker,
       CAST(count(p.batch_ts) AS BIGINT) AS polls,
       CAST(count(p.batch_ts) FILTER (WHERE p.usable) AS BIGINT) AS usable_polls,
       max(p.batch_ts) FILTER (WHERE p.usable) AS last_usable
FROM requested q LEFT JOIN per_poll p USING (ticker)
GROUP BY q.ticker
"""
)

COUNT_BATCH_ROWS = (
    BATCHES
    + r"""
SELECT batch_ts, bars AS rows FROM verdicts
"""
)

CHECK_UNIQUE_KEY = (
    BATCHES
    + r"""
SELECT batch_ts, Date AS date, ticker, CAST(sources AS BIGINT) AS occurrences
FROM batch WHERE sources > 1 AND Date IS NOT NULL
"""
)

POLL_VALIDATION_REPORT = (
    BATCHES
    + r"""
, messages AS (
    SELECT batch_ts, 1 AS k, 'Data contains missing values.' AS message FROM verdicts WHERE missing
    UNION ALL SELECT batch_ts, 2, 'Column ''Open'' contains negative values.' FROM verdicts WHERE neg_open
    UNION ALL SELECT batch_ts, 3, 'Column ''High'' contains negative values.' FROM verdicts WHERE neg_high
    UNION ALL SELECT batch_ts, 4, 'Column ''Low'' contains negative values.' FROM verdicts WHERE neg_low
    UNION ALL SELECT batch_ts, 5, 'Column ''Close'' contains negative values.' FROM verdicts WHERE neg_close
    UNION ALL SELECT batch_ts, 6, 'Column ''Volume'' contains negative values.' FROM verdicts WHERE neg_volume
    UNION ALL SELECT batch_ts, 7, 'Repeated key (date, ticker): ' || repeated FROM verdicts WHERE repeated > 0
)
SELECT batch_ts, CAST(row_number() OVER (PARTITION BY batch_ts ORDER BY k) AS INTEGER) AS seq, message FROM messages
"""
)

UNION_TICKER_BATCHES = (
    PARSED
    + r"""
SELECT Date, ticker AS Ticker, Open, High, Low, Close, Volume, batch_ts AS curr_timestamp
FROM typed
WHERE batch_ts = (SELECT min(batch_ts) FROM responses WHERE ticker IN (SELECT ticker FROM requested))
"""
)

INSERT_NEW_BARS = (
    FIRST_BATCH
    + r"""
SELECT f.* FROM first_batch f
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = f.date AND b.ticker = f.ticker)
"""
)

DETECT_CHANGED_BARS = (
    FIRST_BATCH
    + r"""
SELECT b.date, b.ticker,
       list_filter([CASE WHEN b.open <> f.open THEN 'open' END, CASE WHEN b.high <> f.high THEN 'high' END,
                    CASE WHEN b.low <> f.low THEN 'low' END, CASE WHEN b.close <> f.close THEN 'close' END,
                    CASE WHEN b.volume <> f.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS changed
FROM bars b JOIN first_batch f USING (date, ticker)
WHERE b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume
"""
)

_CHANGED = "(b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume)"

UPDATE_CHANGED_BARS = (
    FIRST_BATCH
    + rf"""
SELECT b.date, b.ticker,
       CASE WHEN {_CHANGED} THEN f.open ELSE b.open END AS open,
       CASE WHEN {_CHANGED} THEN f.high ELSE b.high END AS high,
       CASE WHEN {_CHANGED} THEN f.low ELSE b.low END AS low,
       CASE WHEN {_CHANGED} THEN f.close ELSE b.close END AS close,
       CASE WHEN {_CHANGED} THEN f.volume ELSE b.volume END AS volume,
       CASE WHEN {_CHANGED} THEN f.curr_timestamp ELSE b.curr_timestamp END AS curr_timestamp
FROM bars b JOIN first_batch f USING (date, ticker)
"""
)

UPSERT_BARS = (
    FIRST_BATCH
    + rf"""
SELECT b.date, b.ticker,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.open ELSE b.open END AS open,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.high ELSE b.high END AS high,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.low ELSE b.low END AS low,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.close ELSE b.close END AS close,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.volume ELSE b.volume END AS volume,
       CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.curr_timestamp ELSE b.curr_timestamp END AS curr_timestamp
FROM bars b LEFT JOIN first_batch f USING (date, ticker)
UNION ALL
SELECT f.* FROM first_batch f
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = f.date AND b.ticker = f.ticker)
"""
)

INGEST_API_BATCH = UPSERT_BARS

INITIAL_LOAD_FROM_POLL = (
    FIRST_BATCH
    + r"""
SELECT * FROM first_batch
"""
)

BAR_CHANGE_LOG = (
    FOLD
    + r"""
SELECT batch_ts, date, ticker, action, old_close, old_volume, close AS new_close, volume AS new_volume
FROM actions WHERE action IN ('insert', 'update')
"""
)

CATCH_UP_POLLS = (
    FOLD
    + r"""
SELECT date, ticker, open, high, low, close, volume, stamp AS curr_timestamp FROM stamped WHERE is_last
"""
)

MERGE_OUTCOME_COUNTS = (
    FOLD
    + r"""
, per_poll_steps AS (
    SELECT v.batch_ts,
           CAST(count(*) FILTER (WHERE a.action = 'insert') AS BIGINT) AS inserted,
           CAST(count(*) FILTER (WHERE a.action = 'update') AS BIGINT) AS updated,
           CAST(count(*) FILTER (WHERE a.action = 'unchanged') AS BIGINT) AS unchanged
    FROM verdicts v LEFT JOIN actions a ON a.batch_ts = v.batch_ts AND NOT a.is_stored
    WHERE v.accepted
    GROUP BY v.batch_ts
)
SELECT batch_ts, inserted, updated, unchanged,
       CAST((SELECT count(*) FROM bars)
            + coalesce(sum(inserted) OVER (ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - updated - unchanged AS BIGINT) AS retained
FROM per_poll_steps
"""
)

# Shared tail: the metrics formulas over a CTE named ``merged`` of stored columns.
METRICS_OVER_MERGED = r"""
, priced AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           (open + high + low + close) / 4 AS avg_daily_price
    FROM merged
), returns AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return FROM priced
)
SELECT curr_timestamp, date, ticker, avg_daily_price, daily_return,
       avg(daily_return) OVER w7 AS avg_return_7d,
       avg(daily_return) OVER w10 AS avg_return_10d,
       stddev_samp(avg_daily_price) OVER w7 AS price_volatility_7d,
       stddev_samp(daily_return) OVER w7 AS return_volatility_7d,
       stddev_samp(daily_return) OVER w10 AS return_volatility_10d
FROM returns
WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

FINAL_STATE = r""",
merged AS (
    SELECT date, ticker, open, high, low, close, volume, stamp AS curr_timestamp FROM stamped WHERE is_last
)"""

INCREMENTAL_METRICS_REFRESH = (
    FIRST_BATCH
    + rf""",
merged AS (
    SELECT b.date, b.ticker,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.open ELSE b.open END AS open,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.high ELSE b.high END AS high,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.low ELSE b.low END AS low,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.close ELSE b.close END AS close,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.volume ELSE b.volume END AS volume,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.curr_timestamp ELSE b.curr_timestamp END AS curr_timestamp
    FROM bars b LEFT JOIN first_batch f USING (date, ticker)
    UNION ALL
    SELECT f.* FROM first_batch f
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = f.date AND b.ticker = f.ticker)
)"""
    + METRICS_OVER_MERGED
)

RECONCILE_STORE_WITH_LATEST_SNAPSHOT = (
    PARSED
    + r""",
newest AS (
    SELECT ticker, arg_max(response_id, (batch_ts, landed_ts, response_id)) AS response_id
    FROM classified WHERE class = 'ok' GROUP BY ticker
),
snap AS (
    SELECT t.response_id, t.ticker, t.Date AS date, t.Close AS close, t.Volume AS volume
    FROM typed t JOIN newest n USING (response_id)
    WHERE t.Date IS NOT NULL AND t.Open IS NOT NULL AND t.High IS NOT NULL AND t.Low IS NOT NULL
      AND t.Close IS NOT NULL AND t.Volume IS NOT NULL
)
SELECT b.date, b.ticker, s.response_id, b.close AS stored_close, s.close AS snapshot_close,
       b.volume AS stored_volume, s.volume AS snapshot_volume
FROM bars b JOIN snap s ON s.date = b.date AND s.ticker = b.ticker
WHERE b.close <> s.close OR b.volume <> s.volume
"""
)

SNAPSHOT_CORRECTIONS = (
    PARSED
    + r""",
usable AS (
    SELECT response_id, ticker, batch_ts, landed_ts, status, body FROM classified WHERE class = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ticker, batch_ts, status, body ORDER BY landed_ts, response_id) = 1
),
links AS (
    SELECT response_id, lag(response_id) OVER (PARTITION BY ticker ORDER BY batch_ts, landed_ts, response_id) AS prev_response_id
    FROM usable
),
complete AS (
    SELECT response_id, ticker, Date AS date, Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM typed
    WHERE Date IS NOT NULL AND Open IS NOT NULL AND High IS NOT NULL AND Low IS NOT NULL
      AND Close IS NOT NULL AND Volume IS NOT NULL
)
SELECT c.ticker, c.date, l.prev_response_id, c.response_id, p.close AS prev_close, c.close,
       p.volume AS prev_volume, c.volume
FROM complete c
JOIN links l ON l.response_id = c.response_id
JOIN complete p ON p.response_id = l.prev_response_id AND p.date = c.date
WHERE c.open <> p.open OR c.high <> p.high OR c.low <> p.low OR c.close <> p.close OR c.volume <> p.volume
"""
)


def _metrics_cte(name: str, source: str) -> str:
    """A CTE ``name`` with the per-bar metrics of the stored rows in ``source``."""
    return rf""",
{name}_p AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
           (open + high + low + close) / 4 AS avg_daily_price
    FROM {source}
),
{name}_r AS (
    SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS daily_return FROM {name}_p
),
{name} AS (
    SELECT ticker, date, avg_daily_price, daily_return,
           avg(daily_return) OVER w7 AS avg_return_7d,
           avg(daily_return) OVER w10 AS avg_return_10d,
           stddev_samp(avg_daily_price) OVER w7 AS price_volatility_7d,
           stddev_samp(daily_return) OVER w7 AS return_volatility_7d,
           stddev_samp(daily_return) OVER w10 AS return_volatility_10d
    FROM {name}_r
    WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)"""


def _moved(c: str) -> str:
    return (
        f"(a.{c} IS NULL) <> (b.{c} IS NULL) OR "
        f"abs(a.{c} - b.{c}) > 1e-12 * greatest(abs(a.{c}), abs(b.{c}), 1e-300)"
    )


POLL_METRIC_IMPACT = (
    FIRST_BATCH
    + rf""",
merged AS (
    SELECT b.date, b.ticker,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.open ELSE b.open END AS open,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.high ELSE b.high END AS high,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.low ELSE b.low END AS low,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.close ELSE b.close END AS close,
           CASE WHEN f.date IS NOT NULL AND {_CHANGED} THEN f.volume ELSE b.volume END AS volume
    FROM bars b LEFT JOIN first_batch f USING (date, ticker)
    UNION ALL
    SELECT f.date, f.ticker, f.open, f.high, f.low, f.close, f.volume FROM first_batch f
    WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = f.date AND b.ticker = f.ticker)
)"""
    + _metrics_cte("before_m", "bars")
    + _metrics_cte("after_m", "merged")
    + rf"""
SELECT a.ticker, a.date, CASE WHEN b.ticker IS NULL THEN 'inserted' ELSE 'recomputed' END AS change,
       b.daily_return AS old_daily_return, a.daily_return AS new_daily_return,
       b.return_volatility_10d AS old_return_volatility_10d, a.return_volatility_10d AS new_return_volatility_10d
FROM after_m a LEFT JOIN before_m b USING (ticker, date)
WHERE b.ticker IS NULL
   OR {_moved("avg_daily_price")} OR {_moved("daily_return")} OR {_moved("avg_return_7d")}
   OR {_moved("avg_return_10d")} OR {_moved("price_volatility_7d")} OR {_moved("return_volatility_7d")}
   OR {_moved("return_volatility_10d")}
"""
)
