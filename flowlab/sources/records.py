"""CSV files whose quoted fields may hold line breaks, read in parts like any other large file.

Spark's text source cuts a file into blocks at line breaks, some of which lie inside a quoted
field. A line starts a record exactly when an even number of quotes precedes it in its file (a
doubled quote inside a field counts two). Quotes are counted per block and accumulated on that
small table, so every block learns whether it begins inside a field, without a task that reads a
whole file. Lines of one record are then put together again, also across blocks.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlab.operators.joins import join_null_safe, sized_broadcast
from flowlab.session import scratch_dir, sql_conf
from flowlab.sources.capture import decode_lines

# Marks an unquoted empty field; two code points that Unicode keeps out of text.
MISSING = "\ufdd0\ufdd1"


def read_records(spark: SparkSession, folder: str, glob: str = "*.csv", part_bytes: int | None = None) -> DataFrame:
    """Every CSV record of the ``glob`` files directly in ``folder``: file_name, record_no (1 = header), text.

    Records end at a line feed outside quotes; a carriage return before it belongs to the line end.
    Everything inside quotes stays. Empty lines are no records, but are counted by record_no. Files
    are decoded as UTF-8 if all their bytes are, else as Latin-1. ``part_bytes`` bounds the part of a
    file that one task reads; by default Spark's own setting does.
    """
    path = scratch_dir(spark, "record-lines")
    raw = (spark.read.format("text").options(pathGlobFilter=glob, recursiveFileLookup="false", lineSep="\n").load(folder)
           .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").cast("binary").alias("line")))
    # Saved once: a second scan might cut the files into other blocks.
    with sql_conf(spark, "spark.sql.files.maxPartitionBytes", str(part_bytes)) if part_bytes else nullcontext():
        raw.write.parquet(path)
    lines = decode_lines(spark.read.schema(raw.schema).parquet(path)).drop("line", "encoding")
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    here = Window.partitionBy("file_name", "_block").orderBy("_id")  # one part of a file
    lines = lines.withColumn("_quotes", quotes).withColumn(
        "_odd", F.coalesce(F.sum("_quotes").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1)
    blocks = lines.groupBy("file_name", "_block").agg(F.sum("_quotes").alias("_q"), F.count_if(~F.col("_odd")).alias("_if_even"), F.count_if("_odd").alias("_if_odd"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_inside", F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("_inside"), F.col("_if_odd")).otherwise(F.col("_if_even"))
    blocks = blocks.withColumn("_records", F.coalesce(F.sum(starts).over(before), F.lit(0)))
    lines = join_null_safe(lines, sized_broadcast(blocks.select("file_name", "_block", "_inside", "_records")), ["file_name", "_block"])
    start = (F.col("_odd") == F.col("_inside")).cast("long")
    lines = lines.withColumn("record_no", F.col("_records") + F.sum(start).over(here.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = F.array_sort(F.collect_list(F.struct("_block", "_id", "text")))  # the lines of one record
    text = F.array_join(F.transform(pieces, lambda p: p["text"]), "\n")
    records = lines.groupBy("file_name", "record_no").agg(text.alias("text"))
    whole = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return records.select("file_name", "record_no", whole.alias("text")).where("text != ''")


def record_fields(text: Column, width: int) -> Column:
    """The first ``width`` fields of a record as text. A quoted empty field is empty, an unquoted or absent one null."""
    schema = StructType()
    for i in range(width):
        schema = schema.add(f"c{i}", "string")
    parsed = F.from_csv(text, schema.simpleString()[7:-1].replace(":", " "), {"escape": '"', "multiLine": "true", "nullValue": MISSING, "emptyValue": ""})
    return F.array(*(parsed[f"c{i}"] for i in range(width)))


def read_csv_records(spark: SparkSession, folder: str, columns: dict[str, str], part_bytes: int | None = None) -> DataFrame:
    """``file_name``, ``record_no`` and the given ``columns`` (name to type) of every data record, matched by header name.

    A column that a file lacks is null, and so is a value that does not fit its type. Of header
    names that repeat, the first counts.
    """
    records = read_records(spark, folder, part_bytes=part_bytes).persist()
    head = records.where("record_no = 1")
    commas = head.agg(F.max(F.length("text") - F.length(F.replace("text", F.lit(","), F.lit(""))))).first()[0] or 0
    width = commas + 1
    # A few numbers per file: where each wanted column stands.
    places = head.select("file_name", record_fields(F.col("text"), width).alias("_names"))
    places = places.select("file_name", F.transform("_names", lambda n: F.btrim(n)).alias("_names"))
    places = places.select("file_name", *(F.array_position("_names", F.lit(c)).cast("int").alias(f"_at_{c}") for c in columns))
    rows = join_null_safe(records.where("record_no > 1"), sized_broadcast(places), ["file_name"]).withColumn("_fields", record_fields(F.col("text"), width))
    value = lambda c: F.when(F.col(f"_at_{c}") > 0, F.get("_fields", F.col(f"_at_{c}") - 1))
    return rows.select("file_name", "record_no", *(value(c).try_cast(t).alias(c) for c, t in columns.items()))
