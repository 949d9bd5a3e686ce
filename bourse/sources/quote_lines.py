"""Reading merged quote files delivered as raw text lines.

Each file is a CSV export whose header starts with an empty cell
(``,ticker,name,sector,industry,close,low,high,volume,date``).  A data line
has ten fields: a row index, ticker, name, sector, industry, close, low,
high, volume and date.  Fields holding a comma or a double quote are
double-quoted with inner quotes doubled.

Lines are classified with JVM regular expressions, so the whole parse stays
inside generated code: no Python runs per line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import NUMBER, to_number
from bourse.schemas import QUOTE_LINES

# One CSV field: quoted (inner quotes doubled), unquoted, or empty.
# The possessive repeats keep the matcher's stack flat for any field length.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*|)'
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*+$"
EACH_FIELD = rf"(?:^|,)({FIELD})"
INTEGER = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TRIMMED = r"^[ \t\r]+|[ \t\r]+$"

QUOTE_FIELDS = ["row_id", "ticker", "name", "sector", "industry",
                "close", "low", "high", "volume", "date"]


def unquote(field: Column) -> Column:
    """The value of a CSV field: outer quotes removed, doubled quotes undone."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(F.startswith(field, F.lit('"')), inner).otherwise(field)


def classify_quote_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its outcome: ``blank``, ``header`` (an empty first field),
    ``accepted``, or the reason it is rejected: ``field_count`` (not exactly
    ten fields), ``bad_row_id`` (field 1 not an integer) or ``bad_date``
    (field 10 not a real year-month-day date).

    Accepted lines carry the typed quote columns and the raw text of low,
    high and volume; all lines carry the columns in ``keep``.
    """
    text = F.regexp_replace("line", TRIMMED, "")
    df = lines.select("line_id", "file_name", "line_no", *keep, text.alias("_text"))
    first = unquote(F.regexp_extract("_text", rf"^({FIELD})", 1))
    raw = F.regexp_extract_all("_text", F.lit(EACH_FIELD), 1)
    # Exploding an array of one element keeps one row per line and has each line
    # taken apart once: a filter on the outcome would otherwise be moved below
    # and repeat the split for every field that it looks at.
    df = df.select("line_id", "file_name", "line_no", *keep, (F.col("_text") == "").alias("_blank"),
                   (first == "").alias("_header"),
                   F.explode(F.array(F.when(F.col("_text").rlike(WELL_FORMED), raw))).alias("_fields"))
    # get() yields NULL past the end of a short line instead of failing.
    f = [unquote(F.get("_fields", i)) for i in range(10)]
    row_id = F.when(f[0].rlike(INTEGER), f[0].try_cast("bigint"))
    date = F.when(f[9].rlike(DATE_TEXT), F.try_to_date(f[9], "yyyy-M-d"))
    outcome = (F.when(F.col("_blank"), F.lit("blank")).when(F.col("_header"), F.lit("header"))
               .when(F.col("_fields").isNull() | (F.size("_fields") != 10), F.lit("field_count"))
               .when(row_id.isNull(), F.lit("bad_row_id"))
               .when(date.isNull(), F.lit("bad_date"))
               .otherwise(F.lit("accepted")))
    return df.select(
        "line_id", "file_name", "line_no", *keep, outcome.alias("outcome"),
        row_id.alias("row_id"), f[1].alias("ticker"), f[2].alias("name"),
        f[3].alias("sector"), f[4].alias("industry"),
        *[to_number(f[i]).alias(c) for i, c in zip(range(5, 9), QUOTE_FIELDS[5:9])],
        date.alias("date"),
        f[6].alias("low_text"), f[7].alias("high_text"), f[8].alias("volume_text"),
    )


PARSED_COLUMNS = ["line_id", "file_name", "line_no"] + QUOTE_FIELDS
REJECT_COLUMNS = ["line_id", "file_name", "line_no", "reason"]
#: Reasons to reject a line.
REASONS = ["field_count", "bad_row_id", "bad_date"]


def parse_quote_lines(lines: DataFrame) -> DataFrame:
    """Typed quote rows of the accepted lines; repeated lines are kept."""
    return (classify_quote_lines(lines).where(F.col("outcome") == "accepted")
            .select(*PARSED_COLUMNS))


def quote_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, with the reason."""
    return (classify_quote_lines(lines).where(F.col("outcome").isin(REASONS))
            .select("line_id", "file_name", "line_no", F.col("outcome").alias("reason")))


def ingest_quote_lines(lines: DataFrame, path: str) -> None:
    """Write one pass of classified lines, partitioned by outcome.

    ``outcome=accepted`` holds the parsed rows and the outcomes that are
    ``REASONS`` are the quarantine, beside it.  One scan and one write
    serve both tables; readers select their outcomes by partition.
    """
    (classify_quote_lines(lines)
     .write.mode("overwrite").partitionBy("outcome").parquet(path))


def read_ingested(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """The parsed rows and the quarantined lines written by ``ingest_quote_lines``."""
    # The schema is stated, so a run with no lines at all still reads back.
    schema = classify_quote_lines(spark.createDataFrame([], QUOTE_LINES)).schema
    written = spark.read.schema(schema).parquet(path)
    parsed = written.where(F.col("outcome") == "accepted")
    rejects = written.where(F.col("outcome").isin(REASONS)).select(
        "line_id", "file_name", "line_no", F.col("outcome").alias("reason"))
    return parsed, rejects


def lines_from_text_files(spark, path: str) -> DataFrame:
    """Raw lines of all text files below a folder (or of one file) in the shape
    of the quote_lines table, with ``block``, where the part of the file begins
    that the line was read with.

    ``file_name`` is the path within the folder.  The text reader does not know
    line numbers, so ``line_no`` is NULL; ``number_lines`` finds them for lines
    that are stored.  Every line gets a distinct ``line_id``.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    one_slash = F.regexp_replace("_metadata.file_path", "^([a-z0-9]+:)//+", "$1/")
    full = F.url_decode(F.replace(one_slash, F.lit("+"), F.lit("%2B")))
    inside = full.substr(F.lit(len(re.sub("^([a-z0-9]+:)//+", r"\1/", root.toString())) + 2), F.length(full))
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.when(inside == "", F.col("_metadata.file_name")).otherwise(inside).alias("file_name"),
                    F.lit(None).cast("int").alias("line_no"),
                    F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("block")))


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """``some`` of the stored ``lines`` of text files with their ``line_no``.

    A line's number follows from its place in its part of the file and the
    number of lines in earlier parts: one small row per part.
    """
    parts = lines.groupBy("file_name", "block").agg(F.min("line_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("line_id") - F.col("_first") + 1
    return some.join(parts, ["file_name", "block"]).withColumn("line_no", number.cast("int")).select(*some.columns)


# DuckDB statements stating what the quote-line parser returns.
_UNQUOTE = """CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END"""

_FIELD, _WELL_FORMED, _EACH_FIELD = (p.replace("*+", "*") for p in (FIELD, WELL_FORMED, EACH_FIELD))


def _number(i: int) -> str:
    return f"CASE WHEN regexp_matches(f[{i}], '{NUMBER}') THEN TRY_CAST(f[{i}] AS DOUBLE) END"


CLASSIFIED_LINES_CTE = f"""ql0 AS (
    SELECT line_id, file_name, line_no,
           regexp_replace(line, '{TRIMMED}', '', 'g') AS s
    FROM quote_lines),
ql1 AS (
    SELECT *, list_transform(regexp_extract_all(s, '{_EACH_FIELD}', 1), lambda x: {_UNQUOTE}) AS f,
           regexp_full_match(s, '{_WELL_FORMED[1:-1]}') AS well_formed,
           (SELECT {_UNQUOTE} FROM (SELECT regexp_extract(s, '^({_FIELD})', 1) AS x)) = '' AS skip
    FROM ql0),
classified AS (
    SELECT line_id, file_name, line_no, f,
           CASE WHEN s = '' THEN 'blank' WHEN skip THEN 'header'
                WHEN NOT well_formed OR len(f) <> 10 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '{INTEGER[1:-1]}') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                    THEN 'bad_row_id'
                WHEN NOT regexp_full_match(f[10], '{DATE_TEXT[1:-1]}') OR TRY_CAST(f[10] AS DATE) IS NULL
                    THEN 'bad_date'
                ELSE 'accepted' END AS outcome
    FROM ql1),
parsed AS (
    SELECT line_id, file_name, line_no, CAST(f[1] AS BIGINT) AS row_id, f[2] AS ticker,
           f[3] AS name, f[4] AS sector, f[5] AS industry, {_number(6)} AS close,
           {_number(7)} AS low, {_number(8)} AS high,
           {_number(9)} AS volume, CAST(f[10] AS DATE) AS date,
           f[7] AS low_text, f[8] AS high_text, f[9] AS volume_text
    FROM classified WHERE outcome = 'accepted')"""

PARSE_QUOTE_LINES_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT {', '.join(PARSED_COLUMNS)} FROM parsed"""

QUOTE_LINE_REJECTS_SQL = f"""WITH {CLASSIFIED_LINES_CTE}
SELECT line_id, file_name, line_no, outcome AS reason FROM classified
WHERE outcome NOT IN ('accepted', 'blank', 'header')"""
