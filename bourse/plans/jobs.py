"""End-to-end jobs: each reads the input tables of a data folder and returns
its result as a DataFrame.

A data folder holds ``listings.parquet``, ``daily_prices.parquet`` and
``quote_lines.parquet``.  Jobs whose result is a table of record (the quotes
table, the current bars, the quarantines, the reports) also write it into a
new folder under the shared folder named by ``spark.checkpoint.dir`` and
return the written copy, which also cuts the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import (approx, comovement, feed, history, listings as listing_ops, models, quality,
                              quotes as quote_ops, rankings, series, stats, variants)
from bourse.plans import file_reports, publish, render, reports
from bourse.session import new_output_dir
from bourse.sources import csv_files, quote_blocks, quote_lines as quote_files, tables
from bourse.sources.sinks import write_and_read


# ---------------------------------------------------------------- inputs

def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's current bar per ticker and trade date (latest message wins)."""
    return feed.current_bars(tables.read_daily_prices(spark, data_dir))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes table, as a lazy plan over the raw inputs."""
    return quote_ops.prepare_quotes(tables.read_listings(spark, data_dir),
                                    tables.read_daily_prices(spark, data_dir))


def ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-year statistics of the quotes table, as a lazy plan."""
    return stats.ticker_year_stats(quotes(spark, data_dir))


def stored_ticker_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker-years written once, for jobs that use them several times: the
    feed is read a single time."""
    return write_and_read(spark, ticker_years(spark, data_dir), new_output_dir(spark, "ticker_years"))


def industry_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-year statistics of the quotes table."""
    return stats.industry_year_stats(stored_ticker_years(spark, data_dir))


def file_industry_years(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Industry-year statistics of parsed quote files, written once."""
    ty = write_and_read(spark, reports.file_industry_members(parsed),
                        new_output_dir(spark, "ticker_years"))
    return write_and_read(spark, stats.industry_year_stats(ty), new_output_dir(spark, "industry_years"))


# ---------------------------------------------------------------- preparation

def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned listing per ticker: missing-value words blanked, commas removed from names
    and industries."""
    return listing_ops.clean_listings(tables.read_listings(spark, data_dir))


def resolve_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bar per ticker and trade date, written as a table."""
    bars = feed.resolve_price_revisions(tables.read_daily_prices(spark, data_dir))
    return write_and_read(spark, bars, new_output_dir(spark, "current_bars"))


def listing_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full merge of cleaned listings and current bars, keeping unlisted bars and unpriced
    listings."""
    return quote_ops.listing_price_merge(tables.read_listings(spark, data_dir),
                                         tables.read_daily_prices(spark, data_dir))


def prepare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the quotes table and writes it as a new table under the shared
    folder; later jobs read that written copy."""
    return write_and_read(spark, quotes(spark, data_dir), new_output_dir(spark, "quotes"))


# ---------------------------------------------------------------- statistics

def ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: first and last close, change, range, mean and peak volume, sums and
    days."""
    return ticker_years(spark, data_dir)


def industry_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, industry and year: totals, industry change, top gainer and volume leader."""
    return industry_years(spark, data_dir)


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors scored by their industries' closing totals in each industry's latest year, and
    ranked."""
    return stats.sector_ranking(industry_years(spark, data_dir))


def industry_best_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and industry: the best yearly industry change and its year."""
    return stats.industry_best_year_change(industry_years(spark, data_dir))


# ---------------------------------------------------------------- merged quote files

def ingested_quote_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the raw quote lines once, writing the parsed rows and the
    quarantine of rejected lines side by side; returns both tables."""
    out = new_output_dir(spark, "quote_files")
    quote_files.ingest_quote_lines(tables.read_quote_lines(spark, data_dir), out)
    return quote_files.read_ingested(spark, out)


def parse_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quote rows of the merged quote files; rejected lines go to the quarantine beside
    them."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    return parsed.select(*quote_files.PARSED_COLUMNS)


def quote_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged quote lines that cannot be read as a dated ten-field quote, with the reason."""
    _, rejects = ingested_quote_files(spark, data_dir)
    return rejects


def ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stock yearly report from the quote files; also written as text."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    report = write_and_read(spark, reports.ticker_report(parsed),
                            new_output_dir(spark, "ticker_report"))
    render.write_lines(render.ticker_report_lines(report), new_output_dir(spark, "ticker_report_text"))
    return report


def ticker_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-stock report as numbered text lines; also written as a text file."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    lines = write_and_read(spark, render.ticker_report_lines(reports.ticker_report(parsed)),
                           new_output_dir(spark, "ticker_report_lines"))
    render.write_lines(lines, new_output_dir(spark, "ticker_report_text"))
    return lines


def sector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked sector report from the quote files; also written as text."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    report = write_and_read(spark, reports.feed_sector_report(file_industry_years(spark, parsed)),
                            new_output_dir(spark, "sector_report"))
    render.write_lines(render.sector_report_lines(report), new_output_dir(spark, "sector_report_text"))
    return report


def sector_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked sector report as numbered text lines; also written as a text file."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    lines = write_and_read(spark, render.sector_report_lines(reports.feed_sector_report(file_industry_years(spark, parsed))),
                           new_output_dir(spark, "sector_report_lines"))
    render.write_lines(lines, new_output_dir(spark, "sector_report_text"))
    return lines


def ticker_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-stock report as headerless CSV cells; also written, refusing to overwrite."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    cells = write_and_read(spark, render.ticker_report_cells(reports.ticker_report(parsed)),
                           new_output_dir(spark, "ticker_report_cells"))
    render.write_headerless_csv(cells.orderBy("ticker", "name"), new_output_dir(spark, "ticker_report_csv"))
    return cells


def industry_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry report (volume totals and labelled leaders) as headerless CSV cells; also
    written."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    cells = write_and_read(spark, render.industry_report_cells(reports.industry_report(parsed)),
                           new_output_dir(spark, "industry_report_cells"))
    render.write_headerless_csv(cells.orderBy("sector"), new_output_dir(spark, "industry_report_csv"))
    return cells


# ---------------------------------------------------------------- reports from a folder of files

def report_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports over the quote files in the folder ``data_dir``, and an account of every line of
    every file."""
    return file_reports.report_quote_files(spark, data_dir, new_output_dir(spark, "quote_file_reports"))


def report_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the vendor's company and price CSV files in the folder ``data_dir`` to quotes, merged quote
    file and both reports."""
    return file_reports.report_vendor_files(
        spark, f"{data_dir}/{file_reports.COMPANIES_FILE}", f"{data_dir}/{file_reports.PRICES_FILE}",
        new_output_dir(spark, "vendor_reports"))


# ---------------------------------------------------------------- reports from the feed

def feed_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-stock yearly report built from the feed and listings; written as a table."""
    report = reports.feed_ticker_report(ticker_years(spark, data_dir))
    return write_and_read(spark, report, new_output_dir(spark, "feed_ticker_report"))


def feed_sector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked sector report built from the feed and listings; written as a table."""
    report = reports.feed_sector_report(write_and_read(
        spark, industry_years(spark, data_dir), new_output_dir(spark, "industry_years")))
    return write_and_read(spark, report, new_output_dir(spark, "feed_sector_report"))


# ---------------------------------------------------------------- feed quality

def _prices(spark, data_dir):
    """The raw feed table of a data folder."""
    return tables.read_daily_prices(spark, data_dir)


def _listings(spark, data_dir):
    """The listings table of a data folder."""
    return tables.read_listings(spark, data_dir)


def validate_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes failing messages to a quarantine table and the others, unchanged,
    to the main table; returns the quarantine."""
    prices = _prices(spark, data_dir)
    out = new_output_dir(spark, "validated_prices")
    write_and_read(spark, feed.passing_messages(prices), f"{out}/passed")
    return write_and_read(spark, feed.validate_daily_prices(prices), f"{out}/quarantine")


def duplicate_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages delivered more than once, with the number of copies."""
    return feed.duplicate_price_messages(_prices(spark, data_dir))


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days published more than once: first and current message and whether the close
    changed."""
    return feed.price_corrections(_prices(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar with its period of validity, written as a table."""
    return write_and_read(spark, feed.bar_version_history(_prices(spark, data_dir)),
                          new_output_dir(spark, "bar_versions"))


def late_price_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than three days after their trade date began, with the delay in
    hours."""
    return feed.late_price_messages(_prices(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-years whose change differs between first-published and current bars."""
    return quality.restatement_impact(_prices(spark, data_dir))


def prices_without_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded tickers with no listing line, with bar count and date range."""
    return quality.prices_without_listing(_listings(spark, data_dir), _prices(spark, data_dir))


def listings_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers with no dated bar in the feed."""
    return quality.listings_without_prices(_listings(spark, data_dir), _prices(spark, data_dir))


def listing_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and industry labels that differ only in case or surrounding spaces."""
    return listing_ops.listing_label_variants(_listings(spark, data_dir))


# ---------------------------------------------------------------- resized quote tables

def replicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quotes repeated 2 and 5 times; returns the rows of both copies
    with their ``k``."""
    base = prepare_quotes(spark, data_dir)
    out = new_output_dir(spark, "replicated_quotes")
    copies = [write_and_read(spark, quote_ops.replicate_quotes(base, k), f"{out}/x{k}")
              .select(F.lit(k).alias("k"), "*") for k in (2, 5)]
    return copies[0].union(copies[1])


def quote_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the first fifth and the first half of the quotes in (ticker,
    date) order; returns the rows of both cuts with their ``divisor``."""
    base = prepare_quotes(spark, data_dir)
    out = new_output_dir(spark, "quote_prefix")
    cuts = [write_and_read(spark, quote_ops.quote_prefix(base, d), f"{out}/{name}")
            .select(F.lit(d).alias("divisor"), "*") for d, name in ((5, "fifth"), (2, "half"))]
    return cuts[0].union(cuts[1])


def quotes_for_two_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the quotes in blocks that suit a filter on the stock and one on the date; lists the blocks."""
    out = new_output_dir(spark, "quote_blocks")
    quote_blocks.write_quote_blocks(prepare_quotes(spark, data_dir), out)
    return quote_blocks.read_blocks(spark.read.parquet(out))


# ---------------------------------------------------------------- variants

def ticker_year_market_anchored_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, the change between the whole market's first and last trading day."""
    return variants.ticker_year_market_anchored_change(prepare_quotes(spark, data_dir))


def market_boundary_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes on the market's first or last trading day of their year."""
    return variants.market_boundary_quotes(prepare_quotes(spark, data_dir))


def ticker_boundary_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes on each stock's own first or last trading day of the year."""
    return variants.ticker_boundary_quotes(prepare_quotes(spark, data_dir))


def daily_quotes_with_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with its stock-year's percent change."""
    return variants.daily_quotes_with_year_change(prepare_quotes(spark, data_dir))


def top_gainer_rows_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-years with the greatest change per industry label and year, sector ignored, ties
    kept."""
    return variants.top_gainer_rows_by_industry(stored_ticker_years(spark, data_dir))


def top_volume_rows_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with the greatest daily volume per industry label and year, sector ignored, ties
    kept."""
    return variants.top_volume_rows_by_industry(prepare_quotes(spark, data_dir))


def industry_leaders_across_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-years whose label-wide leaders both fall in one sector, with their labels."""
    q = prepare_quotes(spark, data_dir)
    return variants.industry_leaders_across_sectors(
        variants.top_gainer_rows_by_industry(stats.ticker_year_stats(q)),
        variants.top_volume_rows_by_industry(q))


def industry_leaders_greatest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry leaders with ties resolved to the greatest ticker."""
    return variants.industry_leaders_greatest_ticker(stored_ticker_years(spark, data_dir))


def ticker_year_high_at_max_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, the high of the day with the greatest low."""
    return variants.ticker_year_high_at_max_low(quotes(spark, data_dir))


def ticker_year_text_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year of the quote files, extremes compared as the text written in the file."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    return variants.ticker_year_text_extremes(parsed)


def top_volume_text_rows_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-file rows leading their industry-year by volume compared as text."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    return variants.top_volume_text_rows_by_industry(parsed)


# ---------------------------------------------------------------- time series

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote, the previous close of the same stock and the percent change from it."""
    return series.daily_returns(quotes(spark, data_dir))


def monthly_ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per stock and calendar month."""
    return series.monthly_ticker_bars(quotes(spark, data_dir))


def rolling_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote, the mean close over it and up to nineteen preceding quotes."""
    return series.rolling_average_close(quotes(spark, data_dir))


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with at least five times the mean volume of the twenty before them."""
    return series.volume_spike_days(quotes(spark, data_dir))


def volume_spike_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stocks move against the market from ten quotes before a volume spike to twenty after it."""
    q = prepare_quotes(spark, data_dir)
    return series.event_study(series.daily_returns(q), series.volume_spike_days(q))


def ticker_year_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, the sample standard deviation of daily returns."""
    return series.ticker_year_volatility(series.daily_returns(quotes(spark, data_dir)))


def ticker_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, correlation and beta of daily returns against the market return."""
    return series.ticker_market_beta(series.daily_returns(quotes(spark, data_dir)))


def ticker_year_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, the largest fall from an earlier peak and when it was reached."""
    return series.ticker_year_drawdown(quotes(spark, data_dir))


def rising_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock-year, the longest run of rising closes and where it ended."""
    return series.rising_streaks(quotes(spark, data_dir))


def ticker_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, its whole history: first and last close, total change, years and quotes."""
    return series.ticker_lifetime_summary(quotes(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaks of more than a week between a stock's consecutive quotes."""
    return series.trading_gaps(quotes(spark, data_dir))


def sector_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight daily price index per sector, chained from 100."""
    return series.sector_daily_index(quotes(spark, data_dir))


def stock_report_as_of_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly figures per stock as they were known at the start of every month, written as a table."""
    return write_and_read(spark, history.year_history(_prices(spark, data_dir)), new_output_dir(spark, "year_history"))


# ---------------------------------------------------------------- share lines

def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, groups of share lines whose daily returns move together."""
    return comovement.comovement_groups(tables.read_share_line_bars(spark, data_dir))


def suspect_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes first-published closes that are probably wrong to a quarantine table and the others to the
    main table; returns the quarantine."""
    out = new_output_dir(spark, "share_line_closes")
    judged = write_and_read(spark, quality.judge_closes(tables.read_share_line_bars(spark, data_dir)), f"{out}/judged",
                            partition_by=["suspect"])
    write_and_read(spark, judged.where("NOT suspect").select("bar_id", "ticker", "date", "close"), f"{out}/passed")
    return write_and_read(spark, judged.where("suspect").drop("suspect"), f"{out}/quarantine")


# ---------------------------------------------------------------- rankings and summaries

def top_k_gainers_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five greatest yearly changes per sector and year."""
    return rankings.top_k_gainers_per_sector_year(ticker_years(spark, data_dir))


def ticker_rank_in_industry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's rank by yearly change within its industry-year."""
    return rankings.ticker_rank_in_industry_year(stored_ticker_years(spark, data_dir))


def sector_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: stocks, volume, mean and median change, advancers, decliners."""
    return rankings.sector_year_summary(stored_ticker_years(spark, data_dir))


def yearly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year across the market: stocks, quotes, volume, mean change, advancers, decliners."""
    return rankings.yearly_market_summary(ticker_years(spark, data_dir))


def sector_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's rank per year by industry close totals, and its move since the year before."""
    return rankings.sector_rank_changes(industry_years(spark, data_dir))


def ticker_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stock's yearly change beat its industry's, ranked within the sector."""
    ty = stored_ticker_years(spark, data_dir)
    return rankings.ticker_relative_strength(ty, stats.industry_year_stats(ty))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of stocks grouped into tenths by their change in the year before."""
    return rankings.momentum_deciles(ticker_years(spark, data_dir))


# ---------------------------------------------------------------- approximate

def approx_distinct_tickers_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stocks per sector and year (HyperLogLog)."""
    return approx.approx_distinct_tickers_sector_year(quotes(spark, data_dir))


def approx_volume_quantiles_industry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per industry-year."""
    return approx.approx_volume_quantiles_industry_year(quotes(spark, data_dir))


def approx_return_quantiles_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of daily returns per year."""
    return approx.approx_return_quantiles_year(series.daily_returns(quotes(spark, data_dir)))


def approx_feed_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, tickers holding at least one percent of the feed's messages."""
    return approx.feed_heavy_tickers(_prices(spark, data_dir))


# ---------------------------------------------------------------- quote file export

def export_quotes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quotes table as a merged quote file (header with an empty
    first cell, row index first) and returns the file read back through the
    quote-line parser."""
    out = new_output_dir(spark, "quotes_csv")
    csv_files.write_quotes_csv(quotes(spark, data_dir), out)
    lines = quote_files.lines_from_text_files(spark, out)
    return quote_files.parse_quote_lines(lines).select(*quote_files.QUOTE_FIELDS)


# ---------------------------------------------------------------- models

def impute_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on labelled listings and writes the predictions beside them."""
    predicted = models.impute_missing_sectors(clean_listings(spark, data_dir))
    return write_and_read(spark, predicted, new_output_dir(spark, "imputed_sectors"))


def ticker_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of stocks by their monthly return profile."""
    return models.ticker_return_clusters(prepare_quotes(spark, data_dir))


def next_year_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of next-year direction, scored on held-out years."""
    return models.next_year_direction_model(prepare_quotes(spark, data_dir))


def file_ticker_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat per ticker-year statistics of the merged quote files: the table
    the per-stock report nests, with repeated lines counted each time."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    return reports.file_ticker_years(parsed).select(*FILE_TICKER_YEAR_COLUMNS)


FILE_TICKER_YEAR_COLUMNS = ["ticker", "name", "year", "first_date", "last_date", "first_close",
                            "last_close", "pct_change", "min_low", "max_high", "avg_volume",
                            "peak_volume", "sum_close", "sum_volume"]


def industry_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, its industries and years with volume totals and both
    leaders, from the merged quote files: the typed table behind the
    industry CSV report."""
    parsed, _ = ingested_quote_files(spark, data_dir)
    return reports.industry_report(parsed)


# ---------------------------------------------------------------- scheduled run

def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every feed-built report in one run that computes each stage
    once; returns the manifest of written outputs."""
    return publish.publish_reports_job(spark, data_dir)
