"""One scheduled run that publishes every yearly report from the feed.

Each stage is written once and the next stage reads the written copy, so
the raw feed is scanned and collapsed once, the ticker-year table is
aggregated once, and every report and rendering derives from those tables
instead of recomputing them.  Writing each stage also cuts the lineage, so
a lost executor only recomputes the stage it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import quotes as quote_ops, stats
from bourse.plans import render, reports
from bourse.session import new_output_dir
from bourse.sources import tables
from bourse.sources.sinks import write_and_read


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the quotes table, the ticker-year and industry-year tables, the
    sector ranking, both nested reports and their text renderings under
    ``out_dir`` (a folder new to this run).  Returns one row per output
    with its path and row count, read from the written files."""
    quotes = write_and_read(spark, quote_ops.prepare_quotes(
        tables.read_listings(spark, data_dir), tables.read_daily_prices(spark, data_dir)),
        f"{out_dir}/quotes")
    ty = write_and_read(spark, stats.ticker_year_stats(quotes), f"{out_dir}/ticker_years")
    iy = write_and_read(spark, stats.industry_year_stats(ty), f"{out_dir}/industry_years")
    ranking = write_and_read(spark, stats.sector_ranking(iy), f"{out_dir}/sector_ranking")
    ticker_report = write_and_read(spark, reports.nest_ticker_years(ty),
                                   f"{out_dir}/ticker_report")
    sector_report = write_and_read(spark, reports.nest_sector_industries(iy, ranking),
                                   f"{out_dir}/sector_report")
    ticker_lines = write_and_read(spark, render.ticker_report_lines(ticker_report),
                                  f"{out_dir}/ticker_report_lines")
    sector_lines = write_and_read(spark, render.sector_report_lines(sector_report),
                                  f"{out_dir}/sector_report_lines")
    render.write_lines(ticker_lines, f"{out_dir}/ticker_report_text")
    render.write_lines(sector_lines, f"{out_dir}/sector_report_text")
    outputs = {
        "quotes": quotes, "ticker_years": ty, "industry_years": iy,
        "sector_ranking": ranking, "ticker_report": ticker_report,
        "sector_report": sector_report, "ticker_report_lines": ticker_lines,
        "sector_report_lines": sector_lines,
    }
    manifest = None
    for name, df in outputs.items():
        part = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(f"{out_dir}/{name}").alias("path"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``publish_reports`` into a new folder under the shared folder."""
    return publish_reports(spark, data_dir, new_output_dir(spark, "published_reports"))
