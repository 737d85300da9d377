"""Stored stages are removed when their block ends, and nothing else is."""

import os
import time

from hyperspread.session import cut_lineage, removing_stored_stages, work_root


def _stages(spark):
    folder = work_root(spark).removeprefix("file:") + "/hyperspread"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_stored_stages_are_removed_after_the_block(spark):
    kept = cut_lineage(spark.range(3), "kept")
    before = _stages(spark)
    with removing_stored_stages(spark):
        assert cut_lineage(spark.range(5), "passing").count() == 5
        assert len(_stages(spark) - before) == 1
    assert _stages(spark) == before
    assert kept.count() == 3


def test_stored_stages_leave_no_shuffle_files(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return files.mkString(" ").count("shuffle_")

    before = shuffles()
    stored = cut_lineage(spark.range(1000).repartition(3, "id"))
    for _ in range(50):  # Spark may delete them a little later
        if shuffles() <= before:
            break
        time.sleep(0.2)
    assert shuffles() <= before
    assert stored.count() == 1000
