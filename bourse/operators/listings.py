"""Operators over the company listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import MISSING_LABEL_WORDS, blank_missing, strip_commas


def clean_listings(listings: DataFrame) -> DataFrame:
    """One cleaned line per ticker.

    Repeated lines of a ticker are exact copies, so any one stands.  Missing
    labels (NULL or a missing-value word) become empty strings, then commas
    are deleted from name and industry, because the quote files are
    comma-separated.  Sector keeps its commas.  The ticker is never treated
    as missing, so ``NA`` stays a ticker.
    """
    # Repeated lines are exact copies, so a plain distinct folds them; it
    # groups on the columns themselves and stays a hash aggregation.
    return (listings.distinct()
            .select("ticker", "exchange",
                    strip_commas(blank_missing("name")).alias("name"),
                    blank_missing("sector").alias("sector"),
                    strip_commas(blank_missing("industry")).alias("industry")))


def listing_label_variants(listings: DataFrame) -> DataFrame:
    """Sector and industry labels that differ only in case or surrounding
    white space.  Such spellings split one report group into several."""
    labels = listings.select(
        "ticker",
        F.explode(F.array(
            F.struct(F.lit("sector").alias("column"), F.col("sector").alias("raw")),
            F.struct(F.lit("industry").alias("column"), F.col("industry").alias("raw")),
        )).alias("label"),
    ).select("ticker", "label.column", "label.raw").where(F.col("raw").isNotNull())
    normal = F.upper(F.regexp_replace("raw", r"^\s+|\s+$", ""))
    return (labels.withColumn("normal_form", normal)
            .groupBy("column", "normal_form")
            .agg(F.sort_array(F.collect_set("raw")).alias("spellings"),
                 F.count_distinct("ticker").alias("tickers"))
            .where(F.size("spellings") >= 2))


def _missing(column: str) -> str:
    words = ", ".join("'" + w + "'" for w in MISSING_LABEL_WORDS)
    return f"CASE WHEN {column} IS NULL OR {column} IN ({words}) THEN '' ELSE {column} END"


# DuckDB statements stating what the listing operators return.
CLEAN_LISTINGS_CTE = f"""clean_listings AS (
    SELECT DISTINCT ticker, exchange,
           replace({_missing('name')}, ',', '') AS name,
           {_missing('sector')} AS sector,
           replace({_missing('industry')}, ',', '') AS industry
    FROM listings)"""

CLEAN_LISTINGS_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT ticker, exchange, name, sector, industry FROM clean_listings"""

LISTING_LABEL_VARIANTS_SQL = """WITH labels AS (
    SELECT ticker, 'sector' AS "column", sector AS raw FROM listings WHERE sector IS NOT NULL
    UNION ALL
    SELECT ticker, 'industry', industry FROM listings WHERE industry IS NOT NULL)
SELECT "column", upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT raw)) AS spellings, count(DISTINCT ticker) AS tickers
FROM labels GROUP BY ALL HAVING count(DISTINCT raw) >= 2"""
