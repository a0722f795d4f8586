"""Versions of a table: whole, added to, empty, and with stopped attempts beside them."""

import pytest
from pyspark.sql import functions as F

from cardledger.sources import VersionedTable


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_every_version_stays_readable(spark, run_dir):
    table = VersionedTable(spark, run_dir)
    assert table.latest() is None and table.read() is None and table.read_side("notes") is None
    rows = lambda *found: spark.createDataFrame([(i, "x") for i in found], "id long, text string")
    table.commit(rows(1, 2), last_entry=7, side={"notes": rows(1)})
    table.commit(rows(3), append=True, last_batch=5)
    table.commit(rows(4), append=True)
    table.commit(rows().limit(0), side={"notes": rows(9)})
    table.commit(rows(6), append=True)
    assert [ids(table.read(v)) for v in range(5)] == [[1, 2], [1, 2, 3], [1, 2, 3, 4], [], [6]]
    assert ids(table.read()) == [6] and table.read().columns == ["id", "text"]
    newest = table.latest()
    assert (newest["version"], newest["last_entry"], newest["last_batch"]) == (4, 7, 5)
    with pytest.raises(ValueError):
        table.read(5)
    # What a stopped attempt left in a side table belongs to no version.
    rows(8).withColumn("attempt", F.lit("stopped")).write.mode("append").partitionBy("attempt").parquet(f"{table.side}/notes")
    assert ids(table.read_side("notes")) == [1, 9]


def test_two_writers_are_noticed(spark, run_dir):
    table = VersionedTable(spark, run_dir)
    rows = spark.createDataFrame([(1,)], "id long")
    table.commit(rows)
    table.latest = lambda: None
    table.commit(rows)
    with pytest.raises(RuntimeError):
        table.headers()
