"""The quotes stored so that one stock and one trade date are both found fast.

Readers skip a block of a Parquet file if what they look for lies outside its
least and greatest values.  A table sorted by ticker has good blocks for one
stock and useless ones for one date.  Here the quotes are first divided by
ticker into as many slabs as a slab has blocks, then each slab by date.  Either
filter then reads about the square root of all blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.grouped import offsets_within_groups
from bourse.operators.quotes import with_offsets

BLOCK_ROWS = 10_000
#: Blocks in a file, at most.
FILE_BLOCKS = 64


def write_quote_blocks(quotes: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> None:
    """Write ``quotes`` (one row per ticker and date) as a table of blocks of
    ``block_rows``, replacing what is at ``path``.  Only the last block of a slab
    holds fewer."""
    total = quotes.count()
    slabs = max(1, math.isqrt(total // block_rows))
    per_slab = -(-total // slabs)
    per_file = block_rows * FILE_BLOCKS
    files = max(1, -(-per_slab // per_file))
    placed = with_offsets(quotes, ["ticker", "date"], name="_place").withColumn(
        "_slab", F.floor(F.col("_place") / max(per_slab, 1)))
    placed = offsets_within_groups(placed, ["_slab"], [F.col("date"), F.col("ticker")], name="_in_slab")
    file = F.col("_slab") * files + F.floor(F.col("_in_slab") / per_file)
    (placed.repartitionById(slabs * files, file.cast("int")).sortWithinPartitions("date", "ticker")
     .select(*quotes.columns).write.mode("overwrite").option("parquet.block.row.count.limit", block_rows)
     .option("parquet.page.size.row.check.min", min(100, block_rows)).parquet(path))


def read_blocks(quotes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of a stored table: its ``file``, number in the file, rows,
    and least and greatest ticker and date."""
    return quotes.groupBy(F.col("_metadata.file_name").alias("file"),
                          F.floor(F.col("_metadata.row_index") / block_rows).cast("int").alias("block")).agg(
        F.count("*").alias("rows"), F.min("ticker").alias("min_ticker"), F.max("ticker").alias("max_ticker"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"))
