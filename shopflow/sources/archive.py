"""The raw-log archive: every line verbatim, in one folder per arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import utc_date_of_timestamp
from shopflow.sources.versions import Tables

ARCHIVE = "raw_log"
FILE_BYTES = 1 << 27


def archive_rows(lines: DataFrame) -> DataFrame:
    """seq, arrival_date (UTC date of arrived_at), line; text untouched, nulls kept."""
    return lines.select("seq", utc_date_of_timestamp(F.col("arrived_at")).alias("arrival_date"), "line")


def write_archive(rows: DataFrame, out_dir: str) -> None:
    """Write the archive as Parquet partitioned by ``arrival_date``.

    Parquet keeps null and multi-line texts exactly, which a plain text file cannot.
    """
    rows.write.mode("append").partitionBy("arrival_date").parquet(out_dir)


def append_archive(tables: Tables, lines: DataFrame) -> None:
    """Add log lines to the archive, with files of their own for every hour in which lines arrived."""
    hour = F.date_format("arrived_at", "HH")
    day = utc_date_of_timestamp(F.col("arrived_at"))
    tables.write(ARCHIVE, lines.select(F.concat_ws(".", day.cast("string"), hour).alias("part"), "seq", day.alias("arrival_date"), "line"))


def pack_archive(tables: Tables, file_bytes: int = FILE_BYTES) -> None:
    """Pack the files of every day that has hourly ones: one file, and one more for each ``file_bytes`` of text.

    Days that are packed already stay as they are.  Readers see the old files of a day until the packed
    ones are published; lines that arrive meanwhile come in a later version.
    """
    days = {part.split(".")[0] for part in tables.parts(ARCHIVE) if "." in part}
    old = {part for part in tables.parts(ARCHIVE) if part.split(".")[0] in days}
    if not old:
        return
    rows = tables.read(ARCHIVE, old)
    sizes = rows.groupBy("arrival_date").agg(F.floor(F.coalesce(F.sum(F.octet_length("line")), F.lit(0)) / file_bytes).alias("more"))
    dealt = rows.join(F.broadcast(sizes), "arrival_date").withColumn("file", F.pmod(F.xxhash64("seq"), F.col("more") + 1))
    packed = dealt.repartition("arrival_date", "file").select(F.col("arrival_date").cast("string").alias("part"), "seq", "arrival_date", "line")
    tables.write(ARCHIVE, packed, old, balance=False)
