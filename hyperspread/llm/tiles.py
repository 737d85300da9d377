"""Comparing the rows of large groups with each other in tiles of bounded size.

A group's rows are dealt into strips, and each pair of strips makes a tile. A tile fits in one
task whatever the size of its group, and every pair of rows of a group meets in one tile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_tiles(rows: DataFrame, row_id: str, strips: str) -> DataFrame:
    """Repeat each row for the tiles it takes part in: columns ``lo`` and ``hi`` (strips) and ``strip`` (its own).

    ``strips`` names the column with the number of strips of the row's group. A row of a group with
    s strips is repeated s times.
    """
    own = F.pmod(F.xxhash64(row_id), F.col(strips)).cast("int")
    dealt = rows.withColumn("strip", own).withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col(strips) - 1).cast("int"))))
    return dealt.select("*", F.least("strip", "_other").alias("lo"), F.greatest("strip", "_other").alias("hi")).drop("_other")


def stars(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of the graph with the symmetric boolean matrix ``linked``, as (smallest id, each other id) pairs."""
    order = np.argsort(ids, kind="stable")
    free = np.ones(len(ids), bool)
    roots: list[np.ndarray] = []
    members: list[np.ndarray] = []
    for root in order[linked.any(axis=1)[order]]:
        if not free[root]:
            continue
        free[root] = False
        ahead = [root]
        while ahead:
            new = np.flatnonzero(linked[ahead.pop()] & free)
            free[new] = False
            members.append(ids[new])
            roots.append(np.full(len(new), ids[root]))
            ahead.extend(new)
    if not roots:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(roots), np.concatenate(members)
