"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast to the other side of a join;
# a larger one is joined by shuffle instead. A folded change patch row is about
# 200 bytes, so this keeps a broadcast patch near 100 MB.
BROADCAST_ROW_LIMIT = 500_000

# Bound for sides that hold only ids (8 bytes a row).
BROADCAST_ID_LIMIT = 10_000_000


# Text cells have no fixed width, so the bytes are bounded too.
BROADCAST_BYTE_LIMIT = 200_000_000


def fits_broadcast(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows and ``BROADCAST_BYTE_LIMIT`` bytes of text.

    One aggregate, to which each task sends one row.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    width = sum(texts, F.lit(0)).cast("long")
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= limit and size <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df``, computed once into the checkpoint folder and marked for broadcast when it is small."""
    df = df.checkpoint()
    return F.broadcast(df) if fits_broadcast(df, limit) else df
