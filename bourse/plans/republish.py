"""Keeping a published industry report current as messages arrive.

The report lies below one folder.  Each run writes the years that it changes
into a new folder of their own, then publishes a list that names the folder of
every year.  Creating the list is a single step: readers see the report as it
was before or as it is after, never something between.  A run that fails before
that step leaves the report as it was and is simply started again.

Only the stock-years that new messages touch are computed from the feed, and
only their industries are summed up again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bourse.functions.columns import trade_year
from bourse.operators import stats
from bourse.operators.quotes import prepare_quotes
from bourse.sources.sinks import write_and_read, write_table

TABLES = ("ticker_years", "industry_years")
#: What a line of the report shows.
SHOWN = ["sum_close", "gainer_ticker", "gainer_pct", "volume_ticker", "volume_peak"]


def _files(spark: SparkSession, path: str):
    """A path and its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_lists(spark: SparkSession, report_dir: str) -> list[str]:
    """Paths of the published lists, oldest first."""
    lists, files = _files(spark, f"{report_dir}/published")
    if not files.exists(lists):
        return []
    return sorted(f.getPath().toString() for f in files.listStatus(lists) if f.getPath().getName().isdigit())


def published_years(spark: SparkSession, report_dir: str) -> dict[str, str]:
    """The folder that holds each published year."""
    lists = published_lists(spark, report_dir)
    return json.loads(spark.read.text(lists[-1], wholetext=True).first().value) if lists else {}


def publish(spark: SparkSession, report_dir: str, years: dict[str, str]) -> None:
    """Switch the report to ``years``.  Fails if another run was faster."""
    number = len(published_lists(spark, report_dir))
    draft, files = _files(spark, f"{report_dir}/drafts/{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(json.dumps(years).encode())
    out.close()
    target, _ = _files(spark, f"{report_dir}/published/{number:09d}")
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"the report in {report_dir} was published by another run")


def _schema(spark: SparkSession, table: str) -> StructType:
    from bourse import schemas
    ty = stats.ticker_year_stats(spark.createDataFrame([], schemas.QUOTES))
    return (ty if table == "ticker_years" else stats.industry_year_stats(ty)).schema


def read_published(spark: SparkSession, report_dir: str, table: str = "industry_years",
                   years: list[int] | None = None) -> DataFrame:
    """A table of the published report, or only some ``years`` of it."""
    paths = [f"{folder}/{table}/of={year}" for year, folder in published_years(spark, report_dir).items()
             if years is None or int(year) in years]
    schema = _schema(spark, table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _equal(a: Column, b: Column, number: bool) -> Column:
    close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False)) if number else a.eqNullSafe(b)


def changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines of the report that were ``added``, ``changed`` or ``removed``, with
    their old and new content.  Numbers within a relative 1e-9 are equal."""
    keys = stats.INDUSTRY_KEYS
    kinds = dict(old.dtypes)

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, F.lit(True).alias(f"_{prefix}"), *[F.col(c).alias(f"{prefix}_{c}") for c in SHOWN])

    both = side(old, "old").join(side(new, "new"), keys, "full")
    same = F.lit(True)
    for c in SHOWN:
        same &= _equal(F.col(f"old_{c}"), F.col(f"new_{c}"), kinds[c] == "double")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~same, "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change", *[f"{side}_{c}" for c in SHOWN for side in ("old", "new")])


def republish(spark: SparkSession, report_dir: str, listings: DataFrame, prices: DataFrame,
              arrived: DataFrame) -> DataFrame:
    """Bring the report up to date with the messages ``arrived`` and return the
    lines that changed.

    ``prices`` holds all messages, the arrived ones too.  Afterwards the report
    equals a full rebuild, as long as ``listings`` are those of earlier runs.
    Messages that were taken in before change nothing.  Published folders are
    never written again, so readers of an earlier list are not disturbed.
    """
    version = f"{report_dir}/versions/{uuid.uuid4().hex}"
    touched = write_and_read(spark, arrived.where("date IS NOT NULL").select(
        "ticker", trade_year("date").alias("year")).distinct(), f"{version}/touched")
    # At most one row for each year of the calendar.
    years = sorted(r.year for r in touched.select("year").distinct().collect())
    if not years:
        empty = _schema(spark, "industry_years")
        return changed_lines(spark.createDataFrame([], empty), spark.createDataFrame([], empty))
    in_years = F.col("date").between(F.make_date(F.lit(years[0]), F.lit(1), F.lit(1)),
                                     F.make_date(F.lit(years[-1]), F.lit(12), F.lit(31)))
    needed = prices.where(in_years).withColumn("year", trade_year("date")).join(touched, ["ticker", "year"], "left_semi")
    fresh = write_and_read(spark, stats.ticker_year_stats(prepare_quotes(listings, needed)), f"{version}/fresh")
    before = read_published(spark, report_dir, "ticker_years", years)
    stocks = before.join(touched, ["ticker", "year"], "left_anti").select(fresh.columns).union(fresh)

    def split(df: DataFrame, table: str) -> DataFrame:
        write_table(df.withColumn("of", F.col("year")), f"{version}/{table}", partition_by=["of"])
        return spark.read.schema(df.schema).parquet(*[f"{version}/{table}/of={y}" for y in years])

    stocks = split(stocks, "ticker_years")
    # A stock may have left an industry since, so its old one counts as well.
    keys = stats.INDUSTRY_KEYS
    groups = write_and_read(spark, fresh.select(*keys).union(
        before.join(touched, ["ticker", "year"], "left_semi").select(*keys)).distinct(), f"{version}/groups")
    old = read_published(spark, report_dir, "industry_years", years)
    summed = stats.industry_year_stats(stocks.join(groups, keys, "left_semi"))
    new = split(old.join(groups, keys, "left_anti").select(summed.columns).union(summed), "industry_years")
    changes = write_and_read(spark, changed_lines(old, new), f"{version}/changes")
    publish(spark, report_dir, published_years(spark, report_dir) | {str(y): version for y in years})
    return changes


def _changes_sql(until: str) -> str:
    """Statement of the lines that the messages sent after ``until`` change."""
    new = stats.INDUSTRY_YEAR_STATS_SQL
    old = new.replace("FROM daily_prices", f"FROM (SELECT * FROM daily_prices WHERE sent_at <= TIMESTAMPTZ '{until}')")
    shown = ", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in SHOWN)
    differs = " OR ".join(
        f"(o.{c} IS DISTINCT FROM n.{c} AND NOT coalesce(abs(o.{c} - n.{c}) <= 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false))"
        if c in ("sum_close", "gainer_pct", "volume_peak") else f"o.{c} IS DISTINCT FROM n.{c}" for c in SHOWN)
    return f"""SELECT n.sector, n.industry, n.year, CASE WHEN o.year IS NULL THEN 'added' ELSE 'changed' END AS change,
       {shown}
FROM ({new}) n LEFT JOIN ({old}) o
     ON n.sector = o.sector AND n.industry = o.industry AND n.year = o.year
WHERE o.year IS NULL OR {differs}"""


#: The messages up to this moment are published before the others arrive.
PUBLISHED_UNTIL = "2016-01-01 00:00:00+00"

CHANGES_SINCE_2016_SQL = _changes_sql(PUBLISHED_UNTIL)
