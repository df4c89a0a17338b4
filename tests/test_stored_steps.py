"""Stored steps leave nothing behind but their tables."""

import time

import pytest

from pitlake.llm.common import written
from pitlake.sources.parquet_io import stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size())}


@pytest.mark.parametrize("store", [stored, written])
def test_shuffle_files_of_a_stored_step_are_deleted(spark, store):
    before = shuffle_files(spark)
    table = store(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert table.count() == 1000
