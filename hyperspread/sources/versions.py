"""Named tables that grow in place: a series of versions, each holding only the rows that it adds.

A version counts once its last table is complete, so a job that fails half-way leaves the version before it. One job
at a time may write under a name.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperspread.session import complete_tables, work_root


@dataclass(frozen=True)
class Versions:
    """The tables ``schemas`` stored under ``name``; the last one named is written last."""

    spark: SparkSession
    name: str
    schemas: dict[str, str]

    @property
    def folder(self) -> str:
        return f"{work_root(self.spark)}/hyperspread/named/{self.name}"

    def current(self) -> int | None:
        """The newest complete version, or None if there is none."""
        found = complete_tables(self.spark, f"{self.folder}/*/{list(self.schemas)[-1]}")
        return max((int(path.split("/")[-2]) for path in found), default=None)

    def read(self, table: str, first: int, last: int) -> DataFrame:
        """The rows that the versions from ``first`` to ``last`` added."""
        if first > last:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*[f"{self.folder}/{v}/{table}" for v in range(first, last + 1)])

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write one version; whatever an unfinished job left of it is replaced."""
        for table in self.schemas:
            tables[table].write.mode("overwrite").parquet(f"{self.folder}/{version}/{table}")


def content_name(kind: str, *tables: DataFrame) -> str:
    """A name for what is made from ``tables``: equal rows give the same one, in whatever order."""
    sums = []
    for rows in tables:
        spread = F.xxhash64(*rows.columns)
        sums += rows.agg(F.count("*"), F.sum(F.shiftright(spread, 32)), F.sum(spread.bitwiseAND(0xFFFFFFFF))).first()
    return f"{kind}-{hashlib.md5(repr(sums).encode()).hexdigest()[:16]}"
