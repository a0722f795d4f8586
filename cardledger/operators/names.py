"""Finds the tracked card name that a misspelt one was probably meant to be.

Short names have many neighbours, so they are never compared in pairs. Each name is turned into the patterns that it leaves when
up to ``MOST_EDITS`` characters are deleted or blanked. Names that many edits apart have a pattern in common, which also tells the edits,
and a pattern keeps only its best tracked name of each length.

Long names have too many patterns but few neighbours. They are compared by a similarity join over segments: if two names are at most
``MOST_EDITS`` edits apart and one is cut into one segment more than that, at least one segment is in the other name, hardly moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.text import normalize_search_text
from cardledger.session import shuffle_partitions

MOST_EDITS = 2
# Tracked names of up to so many characters are found by patterns.
SHORT = 14
# Stands for a blanked character; Unicode keeps it out of text.
BLANK = "\uffff"


def _tracked_names(cleaned: DataFrame) -> DataFrame:
    """Each name in its search form, with its most frequent spelling."""
    spelt = cleaned.groupBy("card_name").agg(F.count("*").alias("n")).withColumn("name", normalize_search_text(F.col("card_name")))
    best = F.min_by(F.struct("card_name", "n"), F.struct(-F.col("n"), "card_name"))
    return spelt.where("name <> ''").groupBy("name").agg(best.alias("best")).select("name", "best.*")


def _patterns(names: DataFrame, name: str, edits: int) -> DataFrame:
    """Adds every ``pattern`` that ``name`` leaves when up to ``edits`` of its characters are deleted or blanked."""
    # A few bytes of names give many patterns, so the names are spread over all tasks first.
    found = names.repartition(shuffle_partitions(names.sparkSession), name).withColumns({"pattern": F.col(name), "place": F.lit(1)})
    for _ in range(edits):
        # Changes go from left to right, so that each pattern comes up once; the place behind the last character changes nothing.
        placed = found.select(*names.columns, "pattern", F.explode(F.sequence("place", F.length("pattern") + 1)).alias("place"))
        left = f"explode(if(place > length(pattern), array(''), array('', '{BLANK}'))) AS left"
        changed = "substring(pattern, 1, place - 1) || left || substring(pattern, place + 1) AS pattern"
        found = placed.selectExpr("*", left).selectExpr(*names.columns, changed, "place + length(left) AS place")
    return found.drop("place")


def _close_by_pattern(unknown: DataFrame, tracked: DataFrame, edits: int) -> DataFrame:
    """``typed, edits, n, card_name``: for every pattern of a typed name, the best tracked name of each length that has it, too."""
    best = F.min_by(F.struct("card_name", "n"), F.struct(-F.col("n"), "card_name")).alias("best")
    kept = _patterns(tracked, "name", edits).groupBy("pattern", F.length("name").alias("size")).agg(best)
    blanks = f"length(pattern) - length(replace(pattern, '{BLANK}', ''))"
    pairs = _patterns(unknown, "typed", edits).join(kept, "pattern")
    return pairs.selectExpr("typed", f"length(typed) + size - 2 * length(pattern) + {blanks} AS edits", "best.n", "best.card_name")


def _segments(names: DataFrame, edits: int) -> DataFrame:
    """The segments of every tracked name, with its length and their numbers."""
    number = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("number")
    cut = names.select("*", F.length("name").alias("size"), number)
    return cut.selectExpr(
        "name", "card_name", "n", "size", "number",
        f"substring(name, size * number div {edits + 1} + 1, size * (number + 1) div {edits + 1} - size * number div {edits + 1}) AS segment",
    )


def _probes(names: DataFrame, edits: int) -> DataFrame:
    """Every piece of a typed name that could be a segment of a tracked name of any length in reach."""
    sized = names.select("typed", F.explode(F.expr(f"sequence(greatest({SHORT + 1}, length(typed) - {edits}), length(typed) + {edits})")).alias("size"))
    numbered = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("number"))
    placed = numbered.selectExpr(
        "*", f"size * number div {edits + 1} AS start", f"size * (number + 1) div {edits + 1} - size * number div {edits + 1} AS width"
    )
    moved = placed.select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift"))
    inside = moved.where("start + shift >= 0 AND start + shift + width <= length(typed)")
    return inside.selectExpr("typed", "size", "number", "substring(typed, start + shift + 1, width) AS segment").distinct()


def correct_typed_names(forms: DataFrame, cleaned: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Forms whose name is no tracked one but close to one: ``form_id, card_name, suggested_name, edits``.

    Case, hyphens and spaces do not count. The suggestion is the tracked name the fewest edits away, of these the
    spelling with the most observations, then the first in alphabetical order. An edit inserts, deletes or replaces one character.
    """
    tracked = _tracked_names(cleaned).checkpoint()
    typed = forms.select("form_id", "card_name", normalize_search_text(F.col("card_name")).alias("typed")).where("typed <> ''")
    unknown = typed.select("typed").distinct().join(tracked, F.col("typed") == F.col("name"), "left_anti")
    short = F.length("name") <= SHORT
    by_pattern = _close_by_pattern(unknown.where(F.length("typed") <= SHORT + edits), tracked.where(short), edits)
    probes = _probes(unknown.where(F.length("typed") > SHORT - edits), edits)
    pairs = probes.join(_segments(tracked.where(~short), edits), ["size", "number", "segment"])
    by_segment = pairs.select("typed", F.levenshtein("typed", "name", edits).alias("edits"), "n", "card_name")
    close = by_pattern.union(by_segment).where(F.col("edits").between(0, edits))
    best = F.min_by(F.struct("card_name", "edits"), F.struct("edits", -F.col("n"), "card_name")).alias("best")
    found = close.groupBy("typed").agg(best)
    return typed.join(found, "typed").select("form_id", "card_name", F.col("best.card_name").alias("suggested_name"), F.col("best.edits").alias("edits"))
