"""CSV sources and sinks: vendor listing and price files, and the merged
quotes file the reports read.

Readers take every column as text by header name, so column order in the
file does not matter, then type the values themselves: an unreadable
number becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions.columns import to_number
from bourse.functions.text import plain_decimal
from bourse.sources.quote_lines import DATE_TEXT

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Company listings: five text columns by header name; empty fields are
    NULL, spaces and quotes inside values are kept."""
    raw = _read_text_columns(spark, path)
    return raw.select(*[F.col(f.name).alias(f.name) for f in schemas.LISTINGS.fields])


def to_date(text: str) -> F.Column:
    """A year-month-day date with one- or two-digit month and day; NULL for
    anything else, including impossible dates."""
    c = F.col(text)
    return F.when(c.rlike(DATE_TEXT), F.expr(f"try_to_date(`{text}`, 'yyyy-M-d')"))


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily prices: numbers as doubles (NULL when unreadable), dates as
    dates (NULL when empty or impossible)."""
    raw = _read_text_columns(spark, path)
    numbers = [f.name for f in schemas.PRICES_CSV.fields if f.name not in ("ticker", "date")]
    return raw.select("ticker", *[to_number(c).alias(c) for c in numbers],
                      to_date("date").alias("date"))


def csv_writer(df: DataFrame):
    """Writer settings for files other tools read back: quotes doubled inside
    quoted fields, empty strings and NULLs as empty fields, spaces kept."""
    return (df.write.option("quote", '"').option("escape", '"').option("emptyValue", "")
            .option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def quote_file_cells(quotes: DataFrame) -> DataFrame:
    """The quotes as the text cells of a merged quote file: a leading
    unnamed row index, labels as written, numbers as plain decimals, dates
    as yyyy-mm-dd."""
    return quotes.select(
        F.monotonically_increasing_id().cast("string").alias(""),
        "ticker", "name", "sector", "industry",
        *[plain_decimal(c).alias(c) for c in ("close", "low", "high", "volume")],
        F.date_format("date", "yyyy-MM-dd").alias("date"))


def write_quotes_csv(quotes: DataFrame, path: str) -> None:
    """Write the quotes table in the merged quote file form, one header per
    part file, failing if ``path`` exists."""
    csv_writer(quote_file_cells(quotes)).mode("errorifexists").option("header", True).csv(path)
