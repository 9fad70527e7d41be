"""Column names and schemas shared by every operator."""

from pyspark.sql import types as T

# Key of the stored bar table: one row per trading day and symbol.
KEY = ["date", "ticker"]

# The five values a merge compares, in the order change reports list them.
VALUES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

# Stored bar columns, in storage order.
BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "curr_timestamp"]

# A batch as it arrives, before names are lower-cased for storage.
BATCH_COLUMNS = ["Date", "Ticker", "Open", "High", "Low", "Close", "Volume", "curr_timestamp"]

# Columns a batch must carry, in the order validation reports them.
REQUIRED_COLUMNS = BATCH_COLUMNS

# Columns the non-negative rule checks, in report order.
NUMERIC_BATCH_COLUMNS = ["Open", "High", "Low", "Close", "Volume"]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("curr_timestamp", T.TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("batch_ts", T.TimestampNTZType()),
        T.StructField("landed_ts", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

REPLAY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

METRIC_COLUMNS = [
    "curr_timestamp",
    "date",
    "ticker",
    "avg_daily_price",
    "daily_return",
    "avg_return_7d",
    "avg_return_10d",
    "price_volatility_7d",
    "return_volatility_7d",
    "return_volatility_10d",
]
