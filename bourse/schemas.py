"""Declared schemas of the input tables and of the quotes table.

Every reader passes one of these; nothing is inferred.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("sent_at", T.TimestampType()),
])

QUOTE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SHARE_LINE_BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# The price CSV as delivered by the vendor: the feed columns without the
# message envelope.
PRICES_CSV = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

# The quotes table both reports read.
QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

# A parsed line of a merged quote file: the line's identity, then the ten
# fields of the file with the leading row index as row_id.
PARSED_QUOTE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("row_id", T.LongType()),
] + QUOTES.fields)
