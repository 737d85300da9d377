"""Read train, valid and test index files as they are delivered: text files of node ids, plain or gzip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.operators.splits import count_split_ids


def read_split_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``nodeId, split, n``: how often each file lists an id; the split is the file's name up to its first dot.

    A gzip file cannot be cut, so one task reads each file, line by line; the counting is spread again.
    A token that is not a decimal id stops the job.
    """
    split = F.split_part(F.col("_metadata.file_name"), F.lit("."), F.lit(1))
    return count_split_ids(spark.read.text(path).select(split.alias("split"), F.col("value").alias("line")))
