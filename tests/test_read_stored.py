import os

import pytest

from keyaudit.sources.tables import read_stored


def test_only_a_missing_store_counts_as_empty(spark, scratch):
    path = os.path.join(scratch, "stored")
    assert read_stored(spark, path) is None
    spark.range(3).write.parquet(path)
    assert read_stored(spark, path).count() == 3
    # Made up for the test: a store whose only file is damaged.
    damaged = os.path.join(scratch, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "wb") as file:
        file.write(b"not parquet at all")
    with pytest.raises(Exception, match="(?i)read|parquet"):
        read_stored(spark, damaged)
