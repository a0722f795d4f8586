"""Streaming jobs over input split into files that arrive in several runs, with a restart."""

import os

import pytest
from pyspark.sql import functions as F

from cardledger import catalog
from cardledger.operators import clean as C


def _split(df, folder, pieces, order):
    """Writes ``df`` as ``pieces`` Parquet folders, to be moved into the stream one by one."""
    parts = df.withColumn("_piece", F.abs(F.hash(order)) % pieces)
    paths = []
    for k in range(pieces):
        path = f"{folder}/piece={k}"
        parts.where(F.col("_piece") == k).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, piece_path, stream_dir, k):
    spark.read.parquet(piece_path).coalesce(1).write.parquet(f"{stream_dir}/part{k}")


MADE_UP_TABLES = {
    "card_prices": "id, concat('2023-0', id % 3 * 3 + 1, '-01') AS date, 'N' AS card_number, concat('Card ', id % 4) AS card_name, 'S' AS card_set, "
    "'10' AS price, '1' AS quantity, 'R' AS rarity, 'C' AS color, '' AS image_url",
    "card_entries": "id AS entry_seq, now() AS submitted_at, current_date() AS date, 'N' AS card_number, 'Card' AS card_name, 'S' AS card_set, "
    "10D AS price, 1L AS quantity, 'R' AS rarity, 'C' AS color, '' AS image_url, id AS page_id",
    "card_changes": "id AS change_id, id AS batch_id, now() AS saved_at, id, 'delete' AS op, string(null) AS field, string(null) AS value",
    "shop_pages": "id AS page_id, 'http://shop.example/' AS url, 200 AS status, '<h1 class=title>Card</h1>' AS html, timestamp'2023-01-02' AS fetched_at",
    "quick_forms": "id AS form_id, timestamp'2023-01-02' AS submitted_at, id AS page_id, 'Card' AS card_name, 10D AS price",
}


@pytest.mark.parametrize("job, rows", [
    ("stream_append_entries", 12),
    ("stream_apply_changes", 0),
    ("stream_extract_pages", 12),
    ("stream_lapsed_variants", 4),
    ("stream_variant_summary", 4),
    ("stream_page_forms", 12),
])
def test_streams_read_tables_of_several_files(spark, run_dir, job, rows):
    for name, columns in MADE_UP_TABLES.items():
        spark.range(1, 13).createOrReplaceTempView("numbers")
        spark.sql(f"SELECT {columns} FROM numbers").repartition(3).write.parquet(f"{run_dir}/{name}.parquet")
    assert getattr(catalog, job)(spark, run_dir).count() == rows
