"""Job: unite variants that are split over several spellings and remove double submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import iso_day
from cardledger.functions.text import variant_label
from cardledger.operators.broadcast import broadcast_if_small
from cardledger.operators.clean import DAY_SQL, clean_cards
from cardledger.operators.quality import double_submissions, variant_spellings
from cardledger.schema import STORED_COLUMNS
from cardledger.sources.versions import VersionedTable

# The cells that make up a variant's label.
NAMED = ["card_name", "card_number", "card_set", "rarity", "color"]


def respell(stored: DataFrame) -> DataFrame:
    """The stored rows with ``respelt``: whether their variant's cells were taken from its main spelling.

    They come from the row with the smallest id that has that spelling. Rows with an invalid date keep their own.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    label = variant_label(F.col("card_name"), *map(text, NAMED[1:]))
    labelled = stored.select(*STORED_COLUMNS, F.when(iso_day(F.col("date")).isNotNull(), label).alias("label"))
    other = variant_spellings(clean_cards(stored)).where("unique_label <> main_label").select("unique_label", "main_label").checkpoint()
    mains = other.select(F.col("main_label").alias("label")).distinct()
    cells = labelled.join(mains, "label").groupBy("label").agg(F.min_by(F.struct(*NAMED), "id").alias("cells"))
    # One row for each spelling that goes.
    fixes = broadcast_if_small(
        other.join(cells, other["main_label"] == cells["label"]).select(F.col("unique_label").alias("wrong"), "cells")
    )
    joined = labelled.join(fixes, labelled["label"] == fixes["wrong"], "left").withColumn("respelt", F.col("cells").isNotNull())
    new = {c: F.when(F.col("respelt"), F.col("cells")[c]).otherwise(F.col(c)) for c in NAMED}
    return joined.withColumns(new).select(*STORED_COLUMNS, "respelt")


def tidy_ledger(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Writes the tidied table as the ledger's next version and returns it.

    First rows take their variant's main spelling, then exact repeats of a row go, the one with the smallest id staying. The
    side tables ``respelt`` and ``removed`` hold the rows concerned. Tidying a tidy table changes nothing.
    """
    ledger = VersionedTable(spark, root)
    if ledger.latest() is None:
        ledger.commit(stored.select(*STORED_COLUMNS))
    before = ledger.read()
    spelt = respell(before).checkpoint()
    repeats = double_submissions(spelt).checkpoint()
    tidy = spelt.join(broadcast_if_small(repeats.select("id")), "id", "left_anti").select(*STORED_COLUMNS)
    version = ledger.commit(tidy, side={"respelt": spelt.where("respelt").select("id", *NAMED), "removed": repeats})
    return ledger.read(version)


# Reference SQL (DuckDB dialect).
_LABEL_SQL = (
    "coalesce(card_name, 'None') || ' [' || coalesce(card_number, '') || '] (' || coalesce(card_set, '') || ') - ' "
    "|| coalesce(rarity, '') || '/' || coalesce(color, '')"
)
TIDY_LEDGER_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {DAY_SQL} IS NOT NULL THEN {_LABEL_SQL} END AS label FROM card_prices),
c AS (SELECT label, count(*) AS n, upper(replace(replace(label, '-', ''), ' ', '')) AS k FROM s WHERE label IS NOT NULL GROUP BY label),
m AS (SELECT label, first_value(label) OVER (PARTITION BY k ORDER BY n DESC, label) AS main FROM c),
f AS (SELECT label AS main, min_by(({', '.join(NAMED)}), id) AS cells FROM s GROUP BY label),
r AS (SELECT id, date, price, quantity, image_url,
             {', '.join(f"CASE WHEN s.label <> m.main THEN cells[{i + 1}] ELSE s.{c} END AS {c}" for i, c in enumerate(NAMED))}
      FROM s LEFT JOIN m USING (label) LEFT JOIN f USING (main))
SELECT {', '.join(STORED_COLUMNS)} FROM r
QUALIFY row_number() OVER (PARTITION BY {', '.join(STORED_COLUMNS[1:])} ORDER BY id) = 1
"""
