"""Reading landed CSV files from storage into feed lines.

Each landed file becomes one row per physical line: file name, line number from 1,
the raw text without its line break and the time the file landed (its modification
time).  Files are normally small: each is read whole by one task and split into lines
there, and many files are read in parallel.  Larger files are read line by line in parts,
and their lines are counted in order, so no task holds such a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE_FILE_BYTES = 64 << 20   # files up to this size are read as one text


def read_landed_files(spark: SparkSession, path: str, pattern: str = "*.csv",
                      whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Feed lines (file_name, line_no, line, received_at) of the CSV files under ``path``."""
    def read(whole: bool) -> DataFrame:
        return (spark.read.format("text").option("wholetext", whole).option("lineSep", "\n")
                .option("pathGlobFilter", pattern).load(path))

    # The size is known from the listing, so each side opens only its own files.
    name, size = F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size")
    received = F.col("_metadata.file_modification_time").alias("received_at")
    small = read(True).where(size <= whole_file_bytes).select(name, received, "value")
    large = read(False).where(size > whole_file_bytes).select(
        name, received, F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_row"))
    line_no = F.row_number().over(Window.partitionBy("_file").orderBy("_part", "_row")).cast("bigint")
    return lines_of_files(small).unionByName(
        large.select("file_name", line_no.alias("line_no"), "line", "received_at"))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file text (file_name, received_at, value) into numbered lines.

    A final line break ends the last line rather than starting an empty one.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (
        files.select("file_name", "received_at",
                     F.posexplode(F.split(body, "\n")).alias("pos", "line"))
        .where(~((F.col("pos") == 0) & (F.col("line") == "") & (F.length(F.col("value")) == 0)))
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line",
                "received_at")
    )
