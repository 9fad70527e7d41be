"""Reference SQL (DuckDB dialect) for the CSV replay file rules.

Each upper-case constant is the statement for the job of the same name in
lower case.  ``FILE_RULES`` unpivots every data line into one row per
required column and derives, per file and column, the narrowest type that
fits every non-empty field and the count of negative numbers.
"""

from barsmith.sources.csv_reference import CSV_PARSED

FILE_RULES = (
    CSV_PARSED
    + r""",
required AS (
    SELECT * FROM (VALUES (1, 'Date', 'date'), (2, 'Ticker', NULL), (3, 'Open', 'double'), (4, 'High', 'double'),
                          (5, 'Low', 'double'), (6, 'Close', 'double'), (7, 'Volume', 'bigint'),
                          (8, 'curr_timestamp', 'timestamp')) AS t(k, col, expected)
),
cells AS (
    SELECT r.file_name, r.line_no, c.k, c.v
    FROM raw r,
         UNNEST([{'k': 1, 'v': raw_date}, {'k': 2, 'v': raw_ticker}, {'k': 3, 'v': raw_open}, {'k': 4, 'v': raw_high},
                 {'k': 5, 'v': raw_low}, {'k': 6, 'v': raw_close}, {'k': 7, 'v': raw_volume}, {'k': 8, 'v': raw_stamp}]) AS u(c)
),
shapes AS (
    SELECT file_name, k,
           count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS not_int,
           count(*) FILTER (WHERE v <> '' AND NOT regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS not_num,
           count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL)) AS not_date,
           count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                                                   AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL)) AS not_ts,
           count(*) FILTER (WHERE v <> '' AND regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                 AND TRY_CAST(v AS DOUBLE) < 0) AS neg,
           count(*) FILTER (WHERE v <> '') AS n_values
    FROM cells GROUP BY file_name, k
),
columns AS (
    SELECT p.file_name, q.k, q.col, q.expected,
           list_position(p.header, q.col) IS NOT NULL AS present,
           coalesce(s.not_int, 0) AS not_int, coalesce(s.not_num, 0) AS not_num, coalesce(s.not_date, 0) AS not_date,
           coalesce(s.not_ts, 0) AS not_ts, coalesce(s.neg, 0) AS neg, coalesce(s.n_values, 0) AS n_values
    FROM headers p CROSS JOIN required q LEFT JOIN shapes s ON s.file_name = p.file_name AND s.k = q.k
),
typed_columns AS (
    SELECT *,
           CASE WHEN not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double' WHEN not_date = 0 THEN 'date'
                WHEN not_ts = 0 THEN 'timestamp' ELSE 'string' END AS found
    FROM columns
),
checks AS (
    SELECT *,
           present AND expected IS NOT NULL AND n_values > 0
               AND NOT (found = expected OR (expected = 'double' AND found = 'bigint')) AS type_fails,
           present AND k BETWEEN 3 AND 7 AND not_num = 0 AND neg > 0 AS negative
    FROM typed_columns
),
file_lines AS (
    SELECT h.file_name, count(r.line_no) AS data_rows, coalesce(sum(r.missing), 0) AS missing
    FROM headers h LEFT JOIN raw r USING (file_name) GROUP BY h.file_name
),
pairs AS (
    SELECT file_name, count(*) AS repeated
    FROM (SELECT file_name, raw_date, raw_ticker FROM raw WHERE has_all
          GROUP BY file_name, raw_date, raw_ticker HAVING count(*) > 1)
    GROUP BY file_name
),
messages AS (
    SELECT file_name, 0 AS o, 'Missing required columns: ' || string_agg(col, ', ' ORDER BY k) AS message
    FROM checks WHERE NOT present GROUP BY file_name
    UNION ALL
    SELECT file_name, 1, 'Data contains missing values.' FROM file_lines WHERE missing > 0
    UNION ALL
    SELECT file_name, 10 + k, 'Column ''' || col || ''' contains negative values.' FROM checks WHERE negative
    UNION ALL
    SELECT file_name, 20 + k, 'Column ''' || col || ''' has incorrect data type. Expected: ' || expected || ', Found: ' || found
    FROM checks WHERE type_fails
)"""
)

CHECK_REQUIRED_COLUMNS = (
    FILE_RULES
    + r"""
SELECT file_name, message FROM messages WHERE o = 0
"""
)

CHECK_MISSING_VALUES = (
    FILE_RULES
    + r"""
SELECT file_name, CAST(missing AS BIGINT) AS missing, 'Data contains missing values.' AS message
FROM file_lines WHERE missing > 0
"""
)

CHECK_NON_NEGATIVE = (
    FILE_RULES
    + r"""
SELECT file_name, col AS "column", CAST(neg AS BIGINT) AS negatives,
       'Column ''' || col || ''' contains negative values.' AS message
FROM checks WHERE negative
"""
)

CHECK_COLUMN_TYPES = (
    FILE_RULES
    + r"""
SELECT file_name, col AS "column", expected, found,
       'Column ''' || col || ''' has incorrect data type. Expected: ' || expected || ', Found: ' || found AS message
FROM checks WHERE type_fails
"""
)

VALIDATE_BATCH = (
    FILE_RULES
    + r"""
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY o) AS INTEGER) AS seq, message FROM messages
"""
)

CSV_FILE_VALIDATION_REPORT = (
    FILE_RULES
    + r""",
counted AS (
    SELECT f.file_name, f.data_rows,
           (SELECT count(*) FROM messages m WHERE m.file_name = f.file_name)
               + CASE WHEN coalesce(p.repeated, 0) > 0 THEN 1 ELSE 0 END AS errors
    FROM file_lines f LEFT JOIN pairs p USING (file_name)
)
SELECT file_name, CAST(data_rows AS BIGINT) AS data_rows, CAST(errors AS BIGINT) AS errors,
       CASE WHEN data_rows = 0 THEN 'empty' WHEN errors > 0 THEN 'rejected' ELSE 'accepted' END AS verdict
FROM counted
"""
)

CSV_LINE_QUARANTINE = (
    CSV_PARSED
    + r""",
paired AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, raw_date, raw_ticker) AS pair_n FROM typed
)
SELECT file_name, line_no,
       CASE WHEN NOT has_all THEN 'missing_column'
            WHEN missing > 0 THEN 'empty_field'
            WHEN date IS NULL THEN 'bad_date'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'bad_number'
            WHEN volume IS NULL THEN 'bad_volume'
            WHEN stamp IS NULL THEN 'bad_timestamp'
            WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 THEN 'negative'
            WHEN pair_n > 1 THEN 'repeated_key' END AS reason
FROM paired
WHERE NOT has_all OR missing > 0 OR date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
   OR volume IS NULL OR stamp IS NULL OR open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 OR pair_n > 1
"""
)

INGEST_CSV_REPLAY = (
    FILE_RULES
    + r""",
counted AS (
    SELECT f.file_name, f.data_rows,
           (SELECT count(*) FROM messages m WHERE m.file_name = f.file_name)
               + CASE WHEN coalesce(p.repeated, 0) > 0 THEN 1 ELSE 0 END AS errors
    FROM file_lines f LEFT JOIN pairs p USING (file_name)
),
chosen AS (
    SELECT c.file_name FROM counted c
    WHERE c.file_name = (SELECT min(file_name) FROM replay_lines) AND c.data_rows > 0 AND c.errors = 0
),
f AS (
    SELECT date, ticker, open, high, low, close, volume, stamp AS curr_timestamp
    FROM typed WHERE file_name IN (SELECT file_name FROM chosen)
)
SELECT b.date, b.ticker,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.open ELSE b.open END AS open,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.high ELSE b.high END AS high,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.low ELSE b.low END AS low,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.close ELSE b.close END AS close,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.volume ELSE b.volume END AS volume,
       CASE WHEN f.date IS NOT NULL AND (b.open <> f.open OR b.high <> f.high OR b.low <> f.low OR b.close <> f.close OR b.volume <> f.volume) THEN f.curr_timestamp ELSE b.curr_timestamp END AS curr_timestamp
FROM bars b LEFT JOIN f USING (date, ticker)
UNION ALL
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = f.date AND b.ticker = f.ticker)
"""
)
