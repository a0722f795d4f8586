"""Distributed row numbering equals a sorted enumeration, whatever the partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from cardledger.operators import ranking
from cardledger.operators.ranking import number_rows


@pytest.mark.parametrize("parts,batch", [(1, 10000), (3, 7), (8, 1), (16, 50)])
def test_grouped_numbers(spark, parts, batch):
    rng = random.Random(parts * 31 + batch)
    # One hot group holding about a third of the rows, many small ones, a null group.
    rows = []
    for i in range(600):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rng.randrange(40)}")
        rows.append((i, g, rng.randrange(20)))
    df = spark.createDataFrame(rows, "id long, g string, d long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = number_rows(df, [F.col("d").asc(), F.col("id").asc()], by=["g"], name="seq",
                          partitions=parts, next_flag="more").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (r[2], r[0]))
        for k, r in enumerate(members):
            expected[r[0]] = (k + 1, k + 1 < len(members))
    assert {r["id"]: (r["seq"], r["more"]) for r in got} == expected


def test_global_numbers(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("id"))
    got = number_rows(df, [F.col("id").desc()], name="pos", partitions=5).collect()
    assert sorted((r["pos"], r["id"]) for r in got) == [(k + 1, 999 - k) for k in range(1000)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, g string")
    assert number_rows(df, [F.col("id").asc()], by=["g"]).count() == 0


def test_numbered_rows_take_little_more_space_than_the_input(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "new_run_dir", lambda *_: str(tmp_path / "numbered"))
    stored = spark.read.parquet(f"{data_root}/sf0.01/card_prices.parquet")
    assert ranking.number_rows(stored, [F.col("id").desc()]).count() == stored.count()
    stored.repartition(8).write.parquet(str(tmp_path / "plain"))
    numbered, plain = (sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("numbered", "plain"))
    assert 0 < numbered < 1.5 * plain
