"""Inserts, edits and deletes on the stored table, as set-based Spark jobs.

Entries (new observations) are validated, numbered with consecutive ids after
the stored maximum and appended. Changes come as a log of records
``(change_id, batch_id, saved_at, id, op, field, value)``; one batch is one
save of the editing grid. Within a batch a delete of an id beats every edit of
it, and for each ``(id, field)`` the greatest ``change_id`` wins. Batches
apply in ``batch_id`` order, each to the result of the one before.

Replaying batches one by one would rewrite the table once per batch. Instead
the whole log (or any run of batches) is folded into one patch per id with
aggregations, and the patch is merged into the table once:

* a field's final value is its last edit after the id's last deleting batch
  (deletes rank above edits of the same batch, so one ``max_by`` finds it);
* an id deleted in its last touching batch is removed;
* an id deleted and edited later comes back holding only the later edits;
* the date is the last edited date; a row whose date is not a valid day takes
  the day of the first batch that edits it after that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import (
    DECIMAL_PATTERN,
    day_or_today,
    iso_day,
    parse_price,
    parse_quantity,
    plain_number,
    strict_decimal,
    strict_whole,
    utc_day,
)
from cardledger.functions.numbers import whole_number
from cardledger.operators.broadcast import BROADCAST_ID_LIMIT, BROADCAST_ROW_LIMIT, broadcast_if_small, fits_broadcast
from cardledger.operators.ranking import number_rows
from cardledger.schema import EDITABLE_COLUMNS, STORED_COLUMNS

# ---------------------------------------------------------------- entries


def validate_entries(entries: DataFrame, as_of: dt.date | str | None = None, date_default: Column | None = None) -> DataFrame:
    """Fills entry defaults and gives each entry ``valid`` and ``reject_reason``.

    Defaults: a missing date is ``as_of`` (or ``date_default`` when given), a
    missing price 0.0 and a missing quantity 1. The first failing rule names
    the reason: 'name' (null or ''), 'price' (< 0), 'quantity' (< 1). A name
    of only white space passes.
    """
    default_date = date_default if date_default is not None else day_or_today(as_of)
    filled = entries.select(
        "entry_seq",
        F.coalesce(F.col("date").cast("date"), default_date).alias("date"),
        "card_number",
        "card_name",
        "card_set",
        F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("quantity").cast("long"), F.lit(1).cast("long")).alias("quantity"),
        "rarity",
        "color",
        "image_url",
    )
    reason = (
        F.when(F.col("card_name").isNull() | (F.col("card_name") == ""), F.lit("name"))
        .when(F.col("price") < 0, F.lit("price"))
        .when(F.col("quantity") < 1, F.lit("quantity"))
    )
    return filled.select(
        "entry_seq",
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
        *[c for c in filled.columns if c != "entry_seq"],
    )


def next_card_id(stored: DataFrame) -> DataFrame:
    """One row: the largest stored id plus 1, or 1 for an empty table."""
    return stored.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("next_id"))


def next_card_id_value(stored: DataFrame) -> int:
    """The next id as a number (one small aggregation over the id column)."""
    return int(next_card_id(stored).first()["next_id"])


def assign_ids(stored: DataFrame, validated: DataFrame, start: int | None = None) -> DataFrame:
    """Accepted entries with ids ``N, N+1, ...`` in ``entry_seq`` order, ``N`` the next id."""
    first_id = next_card_id_value(stored) if start is None else int(start)
    accepted = validated.where(F.col("valid"))
    numbered = number_rows(accepted, [F.col("entry_seq").asc()], name="_n")
    return numbered.withColumn("id", F.col("_n") + F.lit(first_id - 1)).drop("_n")


def entries_as_stored(with_ids: DataFrame) -> DataFrame:
    """Accepted entries in the stored ten-column form (text price and quantity)."""
    return with_ids.select(
        F.col("id").cast("long").alias("id"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "card_number",
        "card_name",
        "card_set",
        plain_number(F.col("price")).alias("price"),
        F.col("quantity").cast("string").alias("quantity"),
        "rarity",
        "color",
        F.coalesce(F.col("image_url"), F.lit("")).alias("image_url"),
    )


def accepted_rows(with_ids: DataFrame, extra: list[str] = ("entry_seq",)) -> DataFrame:
    """The report of accepted entries: new id, entry keys, stored text and typed values."""
    return with_ids.select(
        F.col("id").cast("long").alias("id"),
        *extra,
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "card_number",
        "card_name",
        "card_set",
        F.col("price").alias("price_value"),
        F.col("quantity").alias("quantity_value"),
        "rarity",
        "color",
        F.coalesce(F.col("image_url"), F.lit("")).alias("image_url"),
    )


def append_cards(stored: DataFrame, with_ids: DataFrame) -> DataFrame:
    """The stored table plus the accepted entries as new rows (no duplicate check)."""
    return stored.select(*STORED_COLUMNS).unionByName(entries_as_stored(with_ids))


# ---------------------------------------------------------------- changes


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log with redelivered copies (same ``change_id``) removed."""
    return changes.dropDuplicates(["change_id"])


def delete_ids(changes: DataFrame) -> DataFrame:
    """Distinct ids with a delete record."""
    return changes.where(F.col("op") == "delete").select("id").distinct()


def change_counts(changes: DataFrame) -> DataFrame:
    """Rows submitted as deleted and as updated (edited, not deleted) in one change set."""
    per_id = changes.groupBy("id").agg(
        F.bool_or(F.col("op") == "delete").alias("_del"), F.bool_or(F.col("op") == "edit").alias("_edit")
    )
    return per_id.agg(
        F.count_if(F.col("_del")).cast("long").alias("deleted_count"),
        F.count_if(F.col("_edit") & ~F.col("_del")).cast("long").alias("updated_count"),
    )


def batch_change_counts(changes: DataFrame) -> DataFrame:
    """Deleted and updated counts of every batch, with its save time."""
    per_id = changes.groupBy("batch_id", "id").agg(
        F.bool_or(F.col("op") == "delete").alias("_del"),
        F.bool_or(F.col("op") == "edit").alias("_edit"),
        F.max("saved_at").alias("saved_at"),
    )
    return per_id.groupBy("batch_id").agg(
        F.max("saved_at").alias("saved_at"),
        F.count_if(F.col("_del")).cast("long").alias("deleted_count"),
        F.count_if(F.col("_edit") & ~F.col("_del")).cast("long").alias("updated_count"),
    )


def delete_cards(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows whose id has no delete record; deletes of unknown ids do nothing."""
    return stored.join(broadcast_if_small(delete_ids(changes), BROADCAST_ID_LIMIT), "id", "left_anti")


def _typed_edit(field: Column, value: Column) -> Column:
    """The edit's value as the stored text: a cleared price is 0.0, quantity 0, text ''."""
    return (
        F.when(field == "price", plain_number(F.coalesce(strict_decimal(value, "price"), F.lit(0.0))))
        .when(
            field == "quantity",
            F.coalesce(strict_whole(value, "quantity"), F.lit(0).cast("long")).cast("string"),
        )
        .when(field == "date", value)
        .otherwise(F.coalesce(value, F.lit("")))
    )


def coerce_edits(changes: DataFrame) -> DataFrame:
    """One typed patch per id that has edits and no delete in this change set.

    ``edited`` lists the edited fields in ascending order; other fields are
    null. A cleared date is no edit, but an id whose only edit clears its date
    still gets a row.
    """
    # Every aggregate below is idempotent, so redelivered copies need no removal.
    winners = (
        changes.groupBy("id", "field")
        .agg(
            F.max_by("value", "change_id").alias("value"),
            F.bool_or(F.col("op") == "delete").alias("_del"),
        )
    )
    per_id = winners.groupBy("id").agg(
        F.bool_or("_del").alias("_deleted"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("field").isNotNull() & ~((F.col("field") == "date") & F.col("value").isNull()),
                    F.col("field"),
                )
            )
        ).alias("edited"),
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f"_v_{f}") for f in EDITABLE_COLUMNS],
        *[F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"_e_{f}") for f in EDITABLE_COLUMNS],
    )
    # Every id left after dropping deleted ones has at least one edit record.
    kept = per_id.where(~F.col("_deleted"))

    def typed(f: str) -> Column:
        present = F.coalesce(F.col(f"_e_{f}"), F.lit(False))
        v = F.col(f"_v_{f}")
        if f == "price":
            out = F.coalesce(strict_decimal(v, "price"), F.lit(0.0))
        elif f == "quantity":
            out = F.coalesce(strict_whole(v, "quantity"), F.lit(0).cast("long"))
        elif f == "date":
            out = v
        else:
            out = F.coalesce(v, F.lit(""))
        return F.when(present, out).alias(f)

    return kept.select(
        "id",
        "edited",
        typed("price"),
        typed("quantity"),
        typed("date"),
        *[typed(f) for f in ["card_number", "card_name", "card_set", "rarity", "color", "image_url"]],
    )


def _last_edits(changes: DataFrame, *keys: str) -> DataFrame:
    """The last edit of every cell within each group of ``keys``, and whether the group deletes or edits.

    ``_b_<field>`` holds the text, ``_h_<field>`` tells whether there was an edit, and ``_bad``
    whether a price or quantity cannot be read. Redelivered copies need no removal: every
    aggregate here is idempotent.
    """
    is_edit = F.col("op") == "edit"
    fields = [f for f in EDITABLE_COLUMNS if f != "date"]
    last = changes.groupBy(*keys).agg(
        F.max((F.col("op") == "delete").cast("int")).alias("_del"),
        F.max(is_edit.cast("int")).alias("_edit"),
        F.max("batch_day").alias("_day"),
        F.max_by("value", F.when(is_edit & (F.col("field") == "date"), F.col("change_id"))).alias("_date"),
        *[
            F.max_by("value", F.when(is_edit & (F.col("field") == f), F.col("change_id"))).alias(f"_b_{f}")
            for f in fields
        ],
        *[F.max((is_edit & (F.col("field") == f)).cast("int")).alias(f"_h_{f}") for f in fields],
    )
    # Only a group's last edit of a cell has to be readable.
    unreadable = [F.coalesce(~F.col(f"_b_{f}").rlike(DECIMAL_PATTERN), F.lit(False)) for f in ("price", "quantity")]
    return last.withColumn("_bad", (unreadable[0] | unreadable[1]).cast("int"))


def _unless_bad(bad: Column, value: Column) -> Column:
    return F.when(bad, F.raise_error(F.lit("non-numeric price or quantity edit"))).otherwise(value).cast("boolean")


def fold_change_set(changes: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The patch of a change log taken as one batch whose replacement day is ``day``.

    The columns are those of ``fold_changes``. A single batch has no order to
    respect, so one aggregation by id does all the work.
    """
    last = _last_edits(changes.withColumn("batch_day", day_or_today(day)), "id")
    edited = (F.col("_del") == 0) & (F.col("_edit") == 1)
    cols = [
        F.col("id"),
        _unless_bad((F.col("_del") == 0) & (F.col("_bad") == 1), F.col("_del") == 1).alias("deleted"),
        F.lit(False).alias("fresh"),
        edited.alias("edited"),
        F.when(edited, F.col("_date")).alias("date_text"),
        F.when(edited & F.col("_date").isNull(), F.col("_day")).alias("date_fallback"),
    ]
    for f in EDITABLE_COLUMNS:
        if f != "date":
            cols.append((edited & (F.col(f"_h_{f}") == 1)).alias(f"e_{f}"))
            cols.append(_typed_edit(F.lit(f), F.when(edited, F.col(f"_b_{f}"))).alias(f"v_{f}"))
    return last.select(*cols)


def fold_changes(changes: DataFrame) -> DataFrame:
    """Folds a change log (any number of batches) into one patch per touched id.

    ``changes`` needs ``change_id, batch_id, id, op, field, value`` and a
    ``batch_day`` date (the day used when a row's date has to be replaced).
    Columns of the result:

    * ``id``; ``deleted``: the row is removed (its last touching batch deletes it);
    * ``fresh``: the stored row is dropped before the patch applies (deleted
      earlier, then edited), so unedited cells are null;
    * ``edited``: some batch after the last delete edits the id;
    * ``e_<field>`` and ``v_<field>``: whether a field is set and its stored text;
    * ``date_text``, ``date_fallback``: the last edited date (null if none),
      and the day that replaces an invalid date.

    Plan: one aggregation per ``(id, batch)`` (map-side combined), then window
    and aggregate steps that all reuse the shuffle by ``id``. A window holds one
    id's batches, at most the number of saves, whatever its record count.
    """
    fields = [f for f in EDITABLE_COLUMNS if f != "date"]
    per_batch = _last_edits(changes, "id", "batch_id")
    by_id = Window.partitionBy("id")
    in_order = by_id.orderBy("batch_id")
    per_batch = per_batch.withColumn(
        "_last_del", F.max(F.when(F.col("_del") == 1, F.col("batch_id"))).over(by_id)
    ).withColumn("_next_day", F.lead("_day").over(in_order))
    # Batches after the id's last delete; each of them edits the id.
    eff = (F.col("_edit") == 1) & (F.col("_last_del").isNull() | (F.col("batch_id") > F.col("_last_del")))
    folded = per_batch.groupBy("id").agg(
        F.max("_last_del").alias("_last_del"),
        F.max(eff.cast("int")).alias("_has_edits"),
        F.max(((F.col("_del") == 0) & (F.col("_bad") == 1)).cast("int")).alias("_bad"),
        F.min_by("_day", F.when(eff, F.col("batch_id"))).alias("_first_day"),
        F.max_by(
            F.struct("_date", "_next_day"), F.when(eff & F.col("_date").isNotNull(), F.col("batch_id"))
        ).alias("_dw"),
        *[
            F.max_by(f"_b_{f}", F.when(eff & (F.col(f"_h_{f}") == 1), F.col("batch_id"))).alias(f"_v_{f}")
            for f in fields
        ],
        *[F.max(F.when(eff, F.col(f"_h_{f}"))).alias(f"_e_{f}") for f in fields],
    )
    has_edits = F.col("_has_edits") == 1
    date_text = F.col("_dw._date")
    deleted = ~has_edits & F.col("_last_del").isNotNull()
    cols = [
        F.col("id"),
        _unless_bad(F.col("_bad") == 1, deleted).alias("deleted"),
        (has_edits & F.col("_last_del").isNotNull()).alias("fresh"),
        has_edits.alias("edited"),
        date_text.alias("date_text"),
        F.when(date_text.isNotNull(), F.col("_dw._next_day")).otherwise(F.col("_first_day")).alias("date_fallback"),
    ]
    for f in fields:
        cols.append(F.coalesce(F.col(f"_e_{f}") == 1, F.lit(False)).alias(f"e_{f}"))
        cols.append(_typed_edit(F.lit(f), F.col(f"_v_{f}")).alias(f"v_{f}"))
    return folded.select(*cols)


def unreadable_edits(changes: DataFrame) -> DataFrame:
    """Edits that would be written but hold no readable price or quantity: ``batch_id, id, field, value``.

    Edits of an id that the same batch deletes, and edits that a later record of the
    batch overwrites, are never written, so they are not listed.
    """
    last = _last_edits(logged_batches(changes), "id", "batch_id").where("_del = 0")
    cells = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"_b_{f}").alias("value")) for f in ("price", "quantity")]
    )
    value = F.col("cell.value")
    readable = value.rlike(DECIMAL_PATTERN) & ((F.col("cell.field") == "price") | whole_number(value).isNotNull())
    return (
        last.select("batch_id", "id", F.explode(cells).alias("cell"))
        .where(value.isNotNull() & ~readable)
        .select("batch_id", "id", "cell.field", "cell.value")
    )


def without_failed_edits(changes: DataFrame, failed: DataFrame) -> DataFrame:
    """The log with the edits of every batch in ``failed`` marked as ``op = 'failed'``; deletes stay."""
    batches = broadcast_if_small(failed.select("batch_id").distinct(), BROADCAST_ID_LIMIT)
    marked = changes.join(batches.withColumn("_failed", F.lit(True)), "batch_id", "left")
    op = F.when(F.col("_failed") & (F.col("op") == "edit"), F.lit("failed")).otherwise(F.col("op"))
    return marked.withColumn("op", op).select(*changes.columns)


def merge_patch(stored: DataFrame, patch: DataFrame, remove_deleted: bool = True) -> DataFrame:
    """Applies a folded patch to the stored table: one new version of it.

    Untouched rows pass through unchanged, bad dates included. The patch is
    broadcast to the stored side when its size allows, so the stored table is
    not shuffled; a large patch falls back to a shuffle join on id.
    """
    # Checkpointed (not cached) so the patch is computed once for the size check
    # and the joins, and nothing stays pinned in executor memory afterwards.
    patch = patch.checkpoint(eager=True)
    small = fits_broadcast(patch, BROADCAST_ROW_LIMIT)
    side = F.broadcast(patch) if small else patch
    base = stored.select(*STORED_COLUMNS)
    joined = base.join(side, "id", "left")

    def cell(f: str) -> Column:
        keep = F.when(F.col("fresh"), F.lit(None).cast("string")).otherwise(F.col(f))
        return F.when(F.col(f"e_{f}"), F.col(f"v_{f}")).otherwise(keep)

    def date_cell(existing: Column) -> Column:
        edited_date = F.col("date_text")
        valid_edit = iso_day(edited_date).isNotNull()
        fallback = F.date_format(F.col("date_fallback"), "yyyy-MM-dd")
        from_edit = F.when(valid_edit | fallback.isNull(), edited_date).otherwise(fallback)
        from_base = F.when(iso_day(existing).isNotNull(), existing).otherwise(fallback)
        return F.when(edited_date.isNotNull(), from_edit).otherwise(from_base)

    def rebuilt(existing_date: Column) -> list[Column]:
        out = [F.col("id")]
        for f in STORED_COLUMNS[1:]:
            if f == "date":
                out.append(date_cell(existing_date).alias("date"))
            else:
                out.append(cell(f).alias(f))
        return out

    touched = F.coalesce(F.col("edited"), F.lit(False))
    removed = F.coalesce(F.col("deleted"), F.lit(False)) if remove_deleted else F.lit(False)
    existing_date = F.when(F.col("fresh"), F.lit(None).cast("string")).otherwise(F.col("date"))
    updated = joined.where(~removed).select(
        F.col("id"),
        *[
            F.when(touched, r).otherwise(F.col(c)).alias(c)
            for r, c in zip(rebuilt(existing_date)[1:], STORED_COLUMNS[1:])
        ],
    )
    # Ids in the patch with edits but no stored row are inserted.
    known = base.select("id").join(F.broadcast(patch.select("id")) if small else patch.select("id"), "id", "left_semi")
    new_ids = patch.where(F.col("edited")).join(known, "id", "left_anti")
    blank = [F.lit(None).cast("string").alias(c) for c in STORED_COLUMNS[1:]]
    inserted = (
        new_ids.drop("fresh")
        .select("*", F.lit(True).alias("fresh"), *blank)
        .select(*rebuilt(F.lit(None).cast("string")))
    )
    return updated.unionByName(inserted)


def table_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """One row per id that differs between two stored tables: ``id, change, changed``.

    ``change`` is 'insert', 'delete' or 'update'; ``changed`` lists an update's differing columns in
    ascending order. Price and quantity are compared as the numbers that cleaning reads, other
    cells as exact text.
    """
    cells = sorted(EDITABLE_COLUMNS)
    read = {"price": parse_price, "quantity": parse_quantity}

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("id", F.struct(*[read.get(c, lambda x: x)(F.col(c)).alias(c) for c in cells]).alias(name))

    both = side(older, "old").join(side(newer, "new"), "id", "full")
    updated = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in cells])
    )
    return both.select(
        "id",
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update").alias("change"),
        F.when(updated, differing).otherwise(F.array().cast("array<string>")).alias("changed"),
    ).where((F.col("change") != "update") | (F.size("changed") > 0))


def logged_batches(changes: DataFrame) -> DataFrame:
    """A change log with each batch's replacement day: the UTC day of its save."""
    return changes.withColumn("batch_day", utc_day(F.col("saved_at")))


def upsert_cards(stored: DataFrame, changes: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Edits written into their rows and unknown ids inserted; deleted rows are not removed."""
    return merge_patch(stored, fold_change_set(changes, day), remove_deleted=False)


def apply_changes(stored: DataFrame, changes: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """One change set: delete rows, then write edits and insert unknown ids."""
    return merge_patch(stored, fold_change_set(changes, day), remove_deleted=True)


def replay_batches(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after applying every batch of the log in ``batch_id`` order."""
    return merge_patch(stored, fold_changes(logged_batches(changes)), remove_deleted=True)


# Reference SQL (DuckDB dialect) over views ``card_prices``, ``card_entries``
# and ``card_changes``, with today as the entry date and replacement day.
# Tests compare the Spark reports with it.
NEXT_CARD_ID_SQL = "SELECT CAST(coalesce(max(id), 0) + 1 AS BIGINT) AS next_id FROM card_prices"

VALIDATE_ENTRIES_SQL = """
SELECT entry_seq, reason IS NULL AS valid, reason AS reject_reason, date, card_number, card_name,
       card_set, price, quantity, rarity, color, image_url
FROM (SELECT entry_seq, coalesce(date, current_date) AS date, card_number, card_name, card_set,
             coalesce(price, 0.0) AS price, coalesce(quantity, 1) AS quantity, rarity, color, image_url,
             CASE WHEN card_name IS NULL OR card_name = '' THEN 'name'
                  WHEN coalesce(price, 0.0) < 0 THEN 'price'
                  WHEN coalesce(quantity, 1) < 1 THEN 'quantity' END AS reason
      FROM card_entries)
"""

ACCEPTED_ENTRIES_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) + 1 FROM card_prices) + row_number() OVER (ORDER BY entry_seq) - 1 AS id,
       v.*
FROM ({VALIDATE_ENTRIES_SQL}) v WHERE valid
"""

ASSIGN_IDS_SQL = f"SELECT entry_seq, id FROM ({ACCEPTED_ENTRIES_SQL})"

ADD_ENTRIES_BATCH_SQL = f"""
SELECT id, entry_seq, strftime(date, '%Y-%m-%d') AS date, card_number, card_name, card_set,
       price AS price_value, quantity AS quantity_value, rarity, color,
       coalesce(image_url, '') AS image_url
FROM ({ACCEPTED_ENTRIES_SQL})
"""

APPEND_CARDS_SQL = f"""
SELECT id, date, card_number, card_name, card_set, price, quantity, rarity, color, image_url
FROM card_prices
UNION ALL
SELECT id, strftime(date, '%Y-%m-%d'), card_number, card_name, card_set, CAST(price AS VARCHAR),
       CAST(quantity AS VARCHAR), rarity, color, coalesce(image_url, '')
FROM ({ACCEPTED_ENTRIES_SQL})
"""

_RECORDS_SQL = "SELECT DISTINCT ON (change_id) * FROM card_changes"

CHANGE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE d) AS deleted_count, count(*) FILTER (WHERE e AND NOT d) AS updated_count
FROM (SELECT id, bool_or(op = 'delete') AS d, bool_or(op = 'edit') AS e FROM ({_RECORDS_SQL}) GROUP BY id)
"""

BATCH_CHANGE_COUNTS_SQL = f"""
SELECT batch_id, CAST(timezone('UTC', max(saved_at)) AS TIMESTAMP) AS saved_at,
       count(*) FILTER (WHERE d) AS deleted_count, count(*) FILTER (WHERE e AND NOT d) AS updated_count
FROM (SELECT batch_id, id, max(saved_at) AS saved_at, bool_or(op = 'delete') AS d, bool_or(op = 'edit') AS e
      FROM ({_RECORDS_SQL}) GROUP BY batch_id, id)
GROUP BY batch_id
"""

DELETE_CARDS_SQL = """
SELECT id, date, card_number, card_name, card_set, price, quantity, rarity, color, image_url
FROM card_prices WHERE id NOT IN (SELECT id FROM card_changes WHERE op = 'delete')
"""

# Winning edit per (id, field) among ids that have no delete record.
_WINNERS_SQL = f"""
SELECT id, field, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY change_id DESC) AS rn
  FROM ({_RECORDS_SQL})
  WHERE op = 'edit' AND id NOT IN (SELECT id FROM card_changes WHERE op = 'delete'))
WHERE rn = 1
"""

_PRICE_EDIT_SQL = "coalesce(CAST(value AS DOUBLE), 0.0)"
_QUANTITY_EDIT_SQL = "coalesce(CAST(trunc(CAST(value AS DOUBLE)) AS BIGINT), 0)"

COERCE_EDITS_SQL = f"""
SELECT id,
       coalesce(list_sort(list(field) FILTER (WHERE field IS NOT NULL AND NOT (field = 'date' AND value IS NULL))), []::VARCHAR[]) AS edited,
       max(CASE WHEN field = 'price' THEN {_PRICE_EDIT_SQL} END) AS price,
       max(CASE WHEN field = 'quantity' THEN {_QUANTITY_EDIT_SQL} END) AS quantity,
       max(CASE WHEN field = 'date' THEN value END) AS date,
       max(CASE WHEN field = 'card_number' THEN coalesce(value, '') END) AS card_number,
       max(CASE WHEN field = 'card_name' THEN coalesce(value, '') END) AS card_name,
       max(CASE WHEN field = 'card_set' THEN coalesce(value, '') END) AS card_set,
       max(CASE WHEN field = 'rarity' THEN coalesce(value, '') END) AS rarity,
       max(CASE WHEN field = 'color' THEN coalesce(value, '') END) AS color,
       max(CASE WHEN field = 'image_url' THEN coalesce(value, '') END) AS image_url
FROM ({_WINNERS_SQL}) GROUP BY id
"""

_PATCH_SQL = f"""
SELECT id,
       max(CASE WHEN field = 'date' THEN value END) AS v_date,
       bool_or(field = 'price') AS e_price, max(CASE WHEN field = 'price' THEN CAST({_PRICE_EDIT_SQL} AS VARCHAR) END) AS v_price,
       bool_or(field = 'quantity') AS e_quantity, max(CASE WHEN field = 'quantity' THEN CAST({_QUANTITY_EDIT_SQL} AS VARCHAR) END) AS v_quantity,
       bool_or(field = 'card_number') AS e_card_number, max(CASE WHEN field = 'card_number' THEN coalesce(value, '') END) AS v_card_number,
       bool_or(field = 'card_name') AS e_card_name, max(CASE WHEN field = 'card_name' THEN coalesce(value, '') END) AS v_card_name,
       bool_or(field = 'card_set') AS e_card_set, max(CASE WHEN field = 'card_set' THEN coalesce(value, '') END) AS v_card_set,
       bool_or(field = 'rarity') AS e_rarity, max(CASE WHEN field = 'rarity' THEN coalesce(value, '') END) AS v_rarity,
       bool_or(field = 'color') AS e_color, max(CASE WHEN field = 'color' THEN coalesce(value, '') END) AS v_color,
       bool_or(field = 'image_url') AS e_image_url, max(CASE WHEN field = 'image_url' THEN coalesce(value, '') END) AS v_image_url
FROM ({_WINNERS_SQL}) GROUP BY id
"""


def _cell_sql(f: str) -> str:
    return f"CASE WHEN p.e_{f} THEN p.v_{f} ELSE s.{f} END AS {f}"


_UPSERT_SQL = f"""
SELECT coalesce(s.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN s.date
            WHEN p.v_date IS NOT NULL THEN p.v_date
            WHEN regexp_full_match(s.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(s.date AS DATE) IS NOT NULL THEN s.date
            ELSE strftime(current_date, '%Y-%m-%d') END AS date,
       {_cell_sql('card_number')}, {_cell_sql('card_name')}, {_cell_sql('card_set')},
       {_cell_sql('price')}, {_cell_sql('quantity')}, {_cell_sql('rarity')}, {_cell_sql('color')},
       {_cell_sql('image_url')}
FROM card_prices s FULL OUTER JOIN ({_PATCH_SQL}) p ON s.id = p.id
"""

UPSERT_CARDS_SQL = _UPSERT_SQL
APPLY_CHANGES_SQL = (
    f"SELECT * FROM ({_UPSERT_SQL}) WHERE id NOT IN (SELECT id FROM card_changes WHERE op = 'delete')"
)
