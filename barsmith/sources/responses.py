"""Landed API responses: read, classify, explode and type their daily series.

A landed response is one row: the requested ``ticker``, the poll stamp
``batch_ts``, when it ``landed_ts``, the HTTP ``status`` (NULL when not
recorded) and the raw ``body``.  A usable body is a JSON object whose
``"Time Series (Daily)"`` member maps ``yyyy-MM-dd`` keys to objects of five
text fields.

Everything here is a narrow transformation: JSON is parsed by Spark's own
expressions inside each task, so responses never leave their partition until
a later operator groups them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import parse_date, parse_double, parse_long
from barsmith.schema import RESPONSES_SCHEMA, WATCHLIST_SCHEMA

SERIES_MEMBER = "Time Series (Daily)"

# Field names inside one daily entry, in open/high/low/close/volume order.
FIELD_NAMES = ["1. open", "2. high", "3. low", "4. close", "5. volume"]

# Response classes, in the order they are tested.
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
NO_SERIES = "no_series"
OK = "ok"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCHLIST_SCHEMA).parquet(path)


def requested_symbols(watchlist: DataFrame) -> DataFrame:
    """Symbols to request: watchlist rows with ``active = true``."""
    return watchlist.where(F.col("active")).select("ticker")


def scan_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Responses whose ticker exactly equals a requested symbol.

    A semi join: the watchlist side is one row per symbol, and Spark's
    size-checked broadcast (or AQE at runtime) ships it to the scan tasks
    when it is small, falling back to a shuffle join when it is not.
    """
    return responses.join(requested_symbols(watchlist), "ticker", "left_semi").select(
        "response_id", "ticker", "batch_ts", "landed_ts", "status", "body"
    )


# One parse of the body, as the first of two elements of an array.  The second has
# the body's hash, so text after the object spoils the array or changes its end.
_DOCUMENT = f"array<struct<`{SERIES_MEMBER}`: map<string, string>, closing: string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``class`` (ok, http_error, bad_json, no_series) and the raw entries.

    http_error: a recorded status outside 200-299.  bad_json: the body is
    NULL, empty, not JSON or not a JSON object.  no_series: the series member
    is absent, not an object or empty.  Otherwise ok.  ``_entries`` holds the
    series entries of ok responses, in text order with repeats kept, each
    value the raw JSON text of one entry (an entry that is not an object
    spoils only itself).

    The body is parsed once, and must be one JSON object from its first to its
    last character.
    """
    status = F.col("status")
    body = F.col("body")
    closing = F.xxhash64(body).cast("string")
    doc = F.from_json(F.concat(F.lit("["), body, F.lit(',{"closing":"'), closing, F.lit('"}]')), _DOCUMENT, _STRICT)
    is_object = (F.size("_doc") == 2) & F.get("_doc", F.lit(0)).isNotNull() & (F.get("_doc", F.lit(1))["closing"] == closing)
    entries = F.map_entries(F.get("_doc", F.lit(0))[SERIES_MEMBER])
    cls = (
        F.when(status.isNotNull() & ((status < 200) | (status > 299)), F.lit(HTTP_ERROR))
        .when(body.isNull() | (body == "") | ~F.coalesce(is_object, F.lit(False)), F.lit(BAD_JSON))
        .when(F.coalesce(F.size(F.col("_entries")), F.lit(0)) <= 0, F.lit(NO_SERIES))
        .otherwise(F.lit(OK))
    )
    return (
        responses.withColumn("_doc", doc)
        .withColumn("_entries", entries)
        .withColumn("class", cls)
        .withColumn("_entries", F.when(F.col("class") == OK, F.col("_entries")))
        .drop("_doc")
    )


def usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("class") == OK)


def _last_occurrences(classified: DataFrame) -> DataFrame:
    """Add ``_last``: one struct (key, value, occurrences) per distinct series key.

    The entries are sorted by (key, position) once per response; the last
    element of each run of equal keys is the later entry in the text, which
    is the one a JSON object parse keeps.  ``occurrences`` is the run length.
    Everything stays inside the response's row, so no shuffle is needed and
    exploded rows never carry the whole series.
    """
    indexed = F.transform(
        F.col("_entries"), lambda e, i: F.struct(e["key"].alias("key"), i.alias("pos"), e["value"].alias("value"))
    )
    with_sorted = classified.withColumn("_sorted", F.array_sort(indexed))
    n = F.size(F.col("_sorted"))
    ends = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda j: (j == n - 1) | (F.get(F.col("_sorted"), j)["key"] != F.get(F.col("_sorted"), j + 1)["key"]),
    )
    with_ends = with_sorted.withColumn("_ends", F.when(n > 0, ends))
    last = F.transform(
        F.col("_ends"),
        lambda j, k: F.struct(
            F.get(F.col("_sorted"), j)["key"].alias("key"),
            F.get(F.col("_sorted"), j)["value"].alias("value"),
            (j - F.coalesce(F.get(F.col("_ends"), k - 1), F.lit(-1))).cast("int").alias("occurrences"),
        ),
    )
    return with_ends.withColumn("_last", last).drop("_sorted", "_ends")


def explode_series(classified: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """One row per distinct series key of each ok response, fields still as text.

    A key given twice in one body keeps its later entry, as a JSON object
    parse would; ``_keys`` is how many rows its response gives.  With
    ``keep_repeats`` each row also carries ``occurrences``, how often its key
    was written.
    """
    context = [c for c in classified.columns if c not in ("_entries", "body")]
    ok = _last_occurrences(classified).select(*context, body_fingerprint().alias("_source"), F.size("_last").alias("_keys"), "_last")
    # Only ok responses have entries, so no filter on the class is needed.
    # A filter there would be pushed below the parse and parse every body
    # twice; plain explode would add an inferred size() > 0 filter with the
    # same effect.  explode_outer plus a filter on the generated column keeps
    # one parse per body.
    exploded = ok.select(*context, "_source", "_keys", F.explode_outer("_last").alias("_entry")).where(
        F.col("_entry").isNotNull()
    )
    fields = F.from_json(F.col("_entry")["value"], "map<string,string>")
    exploded = exploded.withColumn("_fields", fields)
    # The body itself never travels with its entries; its fingerprint does.
    return exploded.select(
        *context,
        F.col("_source"),
        F.col("_keys"),
        F.col("_entry")["key"].alias("date_key"),
        *[F.element_at(F.col("_fields"), F.lit(name)).alias(alias) for name, alias in zip(FIELD_NAMES, TEXT_COLUMNS)],
        *([F.col("_entry")["occurrences"].alias("occurrences")] if keep_repeats else []),
    )


TEXT_COLUMNS = ["open_text", "high_text", "low_text", "close_text", "volume_text"]


def explode_daily_series(responses: DataFrame) -> DataFrame:
    """Entries of every ok response as text: response_id, ticker, date_key, five fields."""
    return explode_series(classify_responses(responses)).select("response_id", "ticker", "date_key", *TEXT_COLUMNS)


def cast_fields(entries: DataFrame) -> DataFrame:
    """Type exploded entries in batch case: Date, Ticker, Open..Close, Volume.

    Unreadable or absent values become NULL rather than errors, so one bad
    field marks its batch for rejection instead of failing the job.  The text
    columns stay alongside for reports that quote them.
    """
    return entries.select(
        *[c for c in entries.columns if c != "ticker"],
        F.col("ticker").alias("Ticker"),
        parse_date("date_key").alias("Date"),
        parse_double("open_text").alias("Open"),
        parse_double("high_text").alias("High"),
        parse_double("low_text").alias("Low"),
        parse_double("close_text").alias("Close"),
        parse_long("volume_text").alias("Volume"),
    )


def cast_bar_fields(responses: DataFrame) -> DataFrame:
    """Typed entries of every ok response, tagged with the requested ticker."""
    typed = cast_fields(explode_series(classify_responses(responses)))
    return typed.select("response_id", "date_key", "Date", "Ticker", "Open", "High", "Low", "Close", "Volume")


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Responses of class ok; every other class is dropped without failing."""
    return usable(classify_responses(responses)).select("response_id", "ticker", "batch_ts", "body")


def classify_with_counts(responses: DataFrame) -> DataFrame:
    """Class of every response and its number of distinct series keys."""
    c = classify_responses(responses)
    n_dates = F.when(
        F.col("class") == OK, F.size(F.array_distinct(F.transform("_entries", lambda e: e["key"])))
    ).otherwise(0)
    return c.select("response_id", "ticker", "batch_ts", "class", n_dates.cast("int").alias("n_dates"))


def poll_status_summary(responses: DataFrame) -> DataFrame:
    """Per poll: responses per class and bar entries carried by ok ones."""
    c = classify_with_counts(responses)
    cls = F.col("class")
    return c.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(cls == OK).alias("ok"),
        F.count_if(cls == HTTP_ERROR).alias("http_error"),
        F.count_if(cls == BAD_JSON).alias("bad_json"),
        F.count_if(cls == NO_SERIES).alias("no_series"),
        F.sum("n_dates").cast("bigint").alias("entries"),
    )


def repeated_dates_in_responses(responses: DataFrame) -> DataFrame:
    """Keys written more than once in one series, with the close text kept."""
    e = explode_series(classify_responses(responses), keep_repeats=True)
    return e.where(F.col("occurrences") > 1).select(
        "response_id", "ticker", "date_key", "occurrences", F.col("close_text").alias("kept_close")
    )


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Entries of ok responses that would fail their batch, with the first reason.

    Reasons in order: bad_date, missing_field, bad_number, negative.
    """
    typed = cast_fields(explode_series(classify_responses(responses)))
    values = ("Open", "High", "Low", "Close", "Volume")
    any_of = lambda conditions: reduce(lambda x, y: x | y, conditions)
    reason = (
        F.when(F.col("Date").isNull(), F.lit("bad_date"))
        .when(any_of([F.col(c).isNull() for c in TEXT_COLUMNS]), F.lit("missing_field"))
        .when(any_of([F.col(c).isNull() for c in values]), F.lit("bad_number"))
        .when(any_of([F.col(c) < 0 for c in values]), F.lit("negative"))
    )
    # A filter on a plain column would be pushed below the typing and read every
    # field again for each of its uses; one on a generated column stays above it.
    return (
        typed.select("response_id", F.col("Ticker").alias("ticker"), "batch_ts", "date_key", F.explode_outer(F.array(reason)).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def body_fingerprint(status: str = "status", body: str = "body") -> Column:
    """Identity of a response's content: equal for identical re-deliveries.

    A 64-bit hash and the length stand in for the body, so grouping by
    content never shuffles whole bodies.
    """
    return F.struct(
        F.col(status).alias("s"),
        F.xxhash64(F.col(body)).alias("h"),
        F.length(F.col(body)).alias("n"),
    )
