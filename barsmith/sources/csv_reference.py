"""Reference SQL (DuckDB dialect) for reading CSV replay lines.

Each upper-case constant is the statement for the job of the same name in
lower case.  ``CSV_PARSED`` states the reading rules on its own: copies of a
(file, line) count once, line 1 is the header (byte-order mark and trailing
carriage returns dropped), fields split on commas and are taken by exact
header name, and text is typed strictly.
"""

CSV_PARSED = r"""
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(any_value(line), '\r+$', ''), '^\x{FEFF}', '')
                ELSE regexp_replace(any_value(line), '\r+$', '') END AS line
    FROM replay_lines GROUP BY file_name, line_no
),
headers AS (
    SELECT file_name, string_split(line, ',') AS header FROM lines WHERE line_no = 1
),
positions AS (
    SELECT file_name, header,
           coalesce(list_position(header, 'Date'), 0) AS at_date,
           coalesce(list_position(header, 'Ticker'), 0) AS at_ticker,
           coalesce(list_position(header, 'Open'), 0) AS at_open,
           coalesce(list_position(header, 'High'), 0) AS at_high,
           coalesce(list_position(header, 'Low'), 0) AS at_low,
           coalesce(list_position(header, 'Close'), 0) AS at_close,
           coalesce(list_position(header, 'Volume'), 0) AS at_volume,
           coalesce(list_position(header, 'curr_timestamp'), 0) AS at_stamp
    FROM headers
),
data AS (
    SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, p.*
    FROM lines l JOIN positions p USING (file_name) WHERE l.line_no > 1
),
raw AS (
    SELECT file_name, line_no, header,
           at_date > 0 AND at_ticker > 0 AND at_open > 0 AND at_high > 0 AND at_low > 0 AND at_close > 0
               AND at_volume > 0 AND at_stamp > 0 AS has_all,
           len(list_filter(range(1, len(header) + 1), lambda i: coalesce(f[i], '') = '')) AS missing,
           CASE WHEN at_date > 0 THEN f[at_date] END AS raw_date,
           CASE WHEN at_ticker > 0 THEN f[at_ticker] END AS raw_ticker,
           CASE WHEN at_open > 0 THEN f[at_open] END AS raw_open,
           CASE WHEN at_high > 0 THEN f[at_high] END AS raw_high,
           CASE WHEN at_low > 0 THEN f[at_low] END AS raw_low,
           CASE WHEN at_close > 0 THEN f[at_close] END AS raw_close,
           CASE WHEN at_volume > 0 THEN f[at_volume] END AS raw_volume,
           CASE WHEN at_stamp > 0 THEN f[at_stamp] END AS raw_stamp,
           at_date, at_stamp
    FROM data
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(raw_date AS DATE) END AS date,
           raw_ticker AS ticker,
           CASE WHEN regexp_full_match(raw_open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(raw_open AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(raw_high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(raw_high AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(raw_low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(raw_low AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(raw_close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(raw_close AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(raw_volume, '[+-]?[0-9]+') THEN TRY_CAST(raw_volume AS BIGINT) END AS volume,
           CASE WHEN regexp_full_match(raw_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(raw_stamp AS TIMESTAMP) END AS stamp
    FROM raw
)"""

SCAN_CSV = (
    CSV_PARSED
    + r"""
SELECT file_name, line_no, date, ticker, open, high, low, close, volume, stamp AS curr_timestamp
FROM typed WHERE has_all
"""
)

PARSE_DATES = (
    CSV_PARSED
    + r"""
SELECT file_name, line_no, raw_date AS date_text, raw_stamp AS stamp_text, date, stamp AS curr_timestamp
FROM typed WHERE at_date > 0 AND at_stamp > 0
"""
)
