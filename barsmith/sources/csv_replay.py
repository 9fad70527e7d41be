"""CSV replay files landed as one row per physical line.

A replay table has ``file_name``, 1-based ``line_no`` and the raw ``line``.
Line 1 of each file is its header; columns are matched by exact name in any
order, extra columns are allowed.  Lines that repeat a (file_name, line_no)
are copies and count once.

Each data line is joined to its file's header (one small row per file), then
fields are picked by position with array functions.  A file is never gathered
into one task, so a very large file parses as fast as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import parse_date, parse_double, parse_long, parse_timestamp
from barsmith.schema import REPLAY_LINES_SCHEMA, REQUIRED_COLUMNS

BYTE_ORDER_MARK = "\ufeff"


def raw(column: str) -> str:
    """Name of the text column holding a required column's raw field."""
    return f"raw_{column}"


def read_replay_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPLAY_LINES_SCHEMA).parquet(path)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Distinct (file_name, line_no) with the line's ``fields``.

    Lines that come with ``fields`` were split before, by rules of their own.
    Others lose trailing carriage returns and a byte-order mark before the
    header, and are split on commas.
    """
    if "fields" in lines.columns:
        return lines.select("file_name", "line_no", "fields")
    text = F.regexp_replace("line", r"\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return lines.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", split_fields(text).alias("fields"))


def split_fields(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def headers(clean: DataFrame) -> DataFrame:
    """One row per file: ``header`` (array of names) and the position of each
    required column (0 when absent)."""
    h = clean.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))
    return h.select(
        "file_name",
        "header",
        *[F.array_position("header", F.lit(c)).cast("int").alias(f"_at_{c}") for c in REQUIRED_COLUMNS],
    )


def files(clean: DataFrame) -> DataFrame:
    return clean.select("file_name").distinct()


def data_lines(clean: DataFrame) -> DataFrame:
    """Every line after the header, with its file's header and split fields.

    ``has_all`` tells whether the header names every required column;
    ``missing`` counts empty fields and fields absent because the line is
    shorter than the header.  One text column ``raw_<name>`` per required
    column holds its field (NULL when the column is absent).
    """
    h = headers(clean)
    lines = clean.where(F.col("line_no") > 1).join(h, "file_name", "inner")
    width = F.size("header")
    missing = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
            lambda i: (i <= width) & (F.coalesce(F.try_element_at(F.col("fields"), i), F.lit("")) == ""),
        )
    )
    has_all = F.least(*[F.col(f"_at_{c}") for c in REQUIRED_COLUMNS]) > 0
    return lines.select(
        "file_name",
        "line_no",
        has_all.alias("has_all"),
        missing.cast("bigint").alias("missing"),
        *[F.col(f"_at_{c}").alias(f"_at_{c}") for c in REQUIRED_COLUMNS],
        *[
            F.when(F.col(f"_at_{c}") > 0, F.try_element_at(F.col("fields"), F.col(f"_at_{c}"))).alias(raw(c))
            for c in REQUIRED_COLUMNS
        ],
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse the required fields by their rules; unparseable text gives NULL."""
    return lines.select(
        "*",
        parse_date(raw("Date")).alias("date"),
        F.col(raw("Ticker")).alias("ticker"),
        parse_double(raw("Open")).alias("open"),
        parse_double(raw("High")).alias("high"),
        parse_double(raw("Low")).alias("low"),
        parse_double(raw("Close")).alias("close"),
        parse_long(raw("Volume")).alias("volume"),
        parse_timestamp(raw("curr_timestamp")).alias("stamp"),
    )


def scan_csv(lines: DataFrame) -> DataFrame:
    """Typed bar rows of files whose header names all required columns."""
    typed = typed_lines(data_lines(clean_lines(lines)).where(F.col("has_all")))
    return typed.select(
        "file_name",
        "line_no",
        "date",
        "ticker",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("stamp").alias("curr_timestamp"),
    )


def parse_dates(lines: DataFrame) -> DataFrame:
    """Raw and parsed Date and curr_timestamp of files that have both columns."""
    d = data_lines(clean_lines(lines)).where((F.col("_at_Date") > 0) & (F.col("_at_curr_timestamp") > 0))
    return d.select(
        "file_name",
        "line_no",
        F.col(raw("Date")).alias("date_text"),
        F.col(raw("curr_timestamp")).alias("stamp_text"),
        parse_date(raw("Date")).alias("date"),
        parse_timestamp(raw("curr_timestamp")).alias("curr_timestamp"),
    )
