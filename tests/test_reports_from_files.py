"""Both reports from a folder of quote files and from the vendor's CSV files."""

import os
from bourse.sources import quote_lines

HEADER = ",ticker,name,sector,industry,close,low,high,volume,date"


def data_line(i, ticker="ABCDE", name="Co", close="10.0", date="2014-03-07"):
    return f"{i},{ticker},{name},S,I,{close},9.0,11.0,100.0,{date}"


def write(folder, name, lines, end="\n"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + end for line in lines), encoding="utf-8", newline="")


def test_line_numbers_hold_in_files_read_in_parts(spark, tmp_path):
    write(tmp_path / "in", "long.csv", [f"line {i}" for i in range(1, 3001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        quote_lines.lines_from_text_files(spark, str(tmp_path / "in")).write.parquet(str(tmp_path / "lines"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = spark.read.parquet(str(tmp_path / "lines"))
    assert lines.select("block").distinct().count() > 3
    got = quote_lines.number_lines(lines.where("line LIKE '%7'"), lines)
    assert got.where("line = concat('line ', line_no)").count() == 300
