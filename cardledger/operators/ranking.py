"""Row numbering that never moves a whole group, or the whole table, into one task.

``row_number()`` over a window sends every row of a partition key to one task,
and a global ``row_number()`` sends the whole table there. ``number_rows``
gives the same numbers with the work spread out:

1. Range-partition on (group, order) into a fixed number of partitions and sort
   each one. A hot group is cut into many consecutive partitions by its order
   columns, so no task holds more than its share of the range.
2. One streaming pass per partition (Arrow batches, O(1) state) numbers rows
   within each run of equal group keys and marks the partition's edge rows.
3. Only a partition's first and last run can continue in another partition, so
   the carry-over table has at most two rows per partition. Its prefix sums give
   each run's offset, and it is broadcast back; its size is bounded by the
   partition count, not by the data.

Numbering over all rows (no groups) needs no Python: the partition-local index
comes from ``monotonically_increasing_id`` right after the sort, and the carry
table is one row count per partition.

The numbered rows are written to the shared checkpoint folder before they
are read twice: range bounds come from sampling, so a second computation could
cut the partitions differently. This also cuts the lineage, so a lost
executor does not force the range shuffle to be redone. They are written as Parquet,
which takes about as much space as the input; only a caller that needs the rows
to stay in order, partition by partition, gets a checkpoint of plain rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.session import new_run_dir, shuffle_partitions

_GROUP = "_nr_group"
_PID = "_nr_pid"
_LOCAL = "_nr_local"
_EDGE = "_nr_edge"
_NEXT = "_nr_next"

FIRST_ROW = 1
LAST_ROW = 2
END_OF_FIRST_RUN = 4


def _starts(keys: pa.Array) -> np.ndarray:
    """True where a row's group key differs from the row before it (row 0 excluded)."""
    if len(keys) < 2:
        return np.zeros(0, dtype=bool)
    cur = keys.slice(1)
    prev = keys.slice(0, len(keys) - 1)
    differ = pc.fill_null(pc.not_equal(cur, prev), False).to_numpy(zero_copy_only=False)
    cur_null = pc.is_null(cur).to_numpy(zero_copy_only=False)
    prev_null = pc.is_null(prev).to_numpy(zero_copy_only=False)
    return np.asarray(differ | (cur_null != prev_null), dtype=bool)


def _same_key(a: pa.Array, b: pa.Array) -> bool:
    """Whether two one-element arrays hold the same key (nulls equal)."""
    av, bv = a[0], b[0]
    if not av.is_valid or not bv.is_valid:
        return av.is_valid == bv.is_valid
    return av.as_py() == bv.as_py()


def _number_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the rows of one sorted partition within runs of equal group keys.

    Output batches are delayed by one so the last row of the partition and the
    end of its first run can be flagged.
    """
    pending: tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray] | None = None
    last_key: pa.Array | None = None
    carry = 0
    first_run_open = True
    seen_rows = False

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column(_GROUP)
        inner = _starts(keys)
        first_starts = True if last_key is None else not _same_key(last_key, keys.slice(0, 1))
        starts = np.concatenate([[first_starts], inner])
        idx = np.arange(n, dtype=np.int64)
        run_start = np.maximum.accumulate(np.where(starts, idx, -1))
        local = np.where(run_start < 0, carry + idx + 1, idx - run_start + 1).astype(np.int64)
        edge = np.zeros(n, dtype=np.int32)
        # Whether the next row of the partition belongs to the same group.
        has_next = np.concatenate([~starts[1:], [False]])
        if pending is not None and not first_starts:
            pending[3][-1] = True
        if not seen_rows:
            edge[0] |= FIRST_ROW
            seen_rows = True
            starts_after_first = np.flatnonzero(starts[1:]) + 1
        else:
            starts_after_first = np.flatnonzero(starts)
        if first_run_open and len(starts_after_first) > 0:
            j = int(starts_after_first[0])
            if j == 0:
                # The first run ended on the last row of the previous batch.
                assert pending is not None
                pending[2][-1] |= END_OF_FIRST_RUN
            else:
                edge[j - 1] |= END_OF_FIRST_RUN
            first_run_open = False
        if pending is not None:
            yield _with_numbers(*pending)
        pending = (batch, local, edge, has_next)
        last_key = keys.slice(n - 1, 1)
        carry = int(local[-1])

    if pending is not None:
        pending[2][-1] |= LAST_ROW
        if first_run_open:
            pending[2][-1] |= END_OF_FIRST_RUN
        yield _with_numbers(*pending)


def _with_numbers(
    batch: pa.RecordBatch, local: np.ndarray, edge: np.ndarray, has_next: np.ndarray
) -> pa.RecordBatch:
    arrays = list(batch.columns) + [
        pa.array(local, pa.int64()),
        pa.array(edge, pa.int32()),
        pa.array(has_next, pa.bool_()),
    ]
    names = list(batch.schema.names) + [_LOCAL, _EDGE, _NEXT]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _store(df: DataFrame, in_order: bool) -> DataFrame:
    """``df`` computed once and read back from shared storage."""
    if in_order:
        return df.checkpoint()
    path = new_run_dir(df.sparkSession, "numbered")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _number_all(
    df: DataFrame, order: Sequence[Column], name: str, n_parts: int, next_flag: str | None, in_order: bool
) -> DataFrame:
    """Global numbering without Python: a partition-local index plus the row counts of earlier partitions.

    ``monotonically_increasing_id`` taken right after the sort counts rows in
    sorted order within each partition (its low 33 bits). The per-partition
    counts table has one row per partition, so its prefix sums are computed in
    one small window and broadcast back.
    """
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(_LOCAL),
    )
    ranged = _store(ranged, in_order)
    sizes = ranged.groupBy(_PID).agg(F.max(_LOCAL).alias("_nr_count"))
    offsets = sizes.select(
        F.col(_PID).alias("_nr_opid"),
        F.coalesce(
            F.sum("_nr_count").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_nr_offset"),
        F.col("_nr_count"),
        F.max(_PID).over(Window.partitionBy(F.lit(0))).alias("_nr_last_pid"),
    )
    joined = ranged.join(F.broadcast(offsets), ranged[_PID] == offsets["_nr_opid"], "left")
    extra = []
    if next_flag:
        later = (F.col(_LOCAL) < F.col("_nr_count")) | (ranged[_PID] < F.col("_nr_last_pid"))
        extra.append(later.alias(next_flag))
    return joined.select(
        *[ranged[c] for c in df.columns],
        (ranged[_LOCAL] + F.coalesce(F.col("_nr_offset"), F.lit(0))).alias(name),
        *extra,
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
    next_flag: str | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... within each group of ``by`` (or over all rows) in ``order``.

    ``order`` must be a total order within a group (end it with a unique column),
    so the numbers do not depend on how the input was split. With ``next_flag``,
    a boolean column of that name tells whether a later row of the same group
    exists (so a group has two or more rows exactly where ``name >= 2`` or the
    flag is set). With ``in_order`` the result's partitions are consecutive sorted
    slices; otherwise only the numbers tell the order.

    Runs eagerly: the numbered rows are written before being combined.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    by = list(by)
    if not by:
        return _number_all(df, order, name, n_parts, next_flag, in_order)
    if len(by) == 1:
        group = F.col(by[0])
    else:
        group = F.to_json(F.struct(*[F.col(c) for c in by]))
    keyed = df.withColumn(_GROUP, group)
    sort_exprs = [F.col(_GROUP).asc_nulls_first()] + list(order)
    ranged = (
        keyed.repartitionByRange(n_parts, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_PID, F.spark_partition_id())
    )
    out_schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField(_LOCAL, T.LongType(), False),
            T.StructField(_EDGE, T.IntegerType(), False),
            T.StructField(_NEXT, T.BooleanType(), False),
        ]
    )
    numbered = _store(ranged.mapInArrow(_number_partition, out_schema), in_order)

    edges = numbered.where(F.col(_EDGE) != 0).select(_PID, _GROUP, _LOCAL, _EDGE)
    runs = (
        edges.where(F.col(_EDGE).bitwiseAND(F.lit(END_OF_FIRST_RUN | LAST_ROW)) != 0)
        .select(_PID, _GROUP, F.col(_LOCAL).alias("_nr_count"))
        .dropDuplicates([_PID, _GROUP])
    )
    w = Window.partitionBy(_GROUP).orderBy(_PID)
    offsets = runs.select(
        F.col(_PID).alias("_nr_opid"),
        F.col(_GROUP).alias("_nr_ogroup"),
        F.coalesce(
            F.sum("_nr_count").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_nr_offset"),
        (F.max(_PID).over(Window.partitionBy(_GROUP)) > F.col(_PID)).alias("_nr_later"),
    )
    joined = numbered.join(
        F.broadcast(offsets),
        on=(numbered[_PID] == offsets["_nr_opid"]) & numbered[_GROUP].eqNullSafe(offsets["_nr_ogroup"]),
        how="left",
    )
    extra = []
    if next_flag:
        extra.append((numbered[_NEXT] | F.coalesce(F.col("_nr_later"), F.lit(False))).alias(next_flag))
    return joined.select(
        *[numbered[c] for c in df.columns],
        (numbered[_LOCAL] + F.coalesce(F.col("_nr_offset"), F.lit(0))).alias(name),
        *extra,
    )
