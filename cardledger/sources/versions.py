"""Versions of a table as plain Parquet, partitioned by version.

A changed table is written whole, as a new ``base``; added rows are written alone, below the base they extend.
Nothing is overwritten or removed, so every version stays readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = "version_header"


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there. Unreadable data is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class VersionedTable:
    """The table at ``<root>/table`` and its side tables at ``<root>/side``, for one writer at a time.

    Each version is one append by Spark, which readers see once it is complete. It holds one row more than its data: a header that tells how
    far the version's sources are applied, so that a stopped job goes on from there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/table"
        self.side = f"{root.rstrip('/')}/side"

    def headers(self) -> list[dict]:
        """What each version says of itself, newest first."""
        table = read_if_any(self.spark, self.path)
        rows = [] if table is None else table.where(F.col(HEADER).isNotNull()).select("base", "version", HEADER).collect()
        found = [{"base": r["base"], "version": r["version"], **json.loads(r[HEADER])} for r in rows]
        found.sort(key=lambda h: -h["version"])
        if len({h["version"] for h in found}) < len(found):
            raise RuntimeError(f"two writers wrote the same version in {self.path}")
        return found

    def latest(self) -> dict | None:
        """The newest version's header, or None before the first."""
        return next(iter(self.headers()), None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, the newest by default; None before the first."""
        headers = self.headers()
        if not headers and version is None:
            return None
        header = next((h for h in headers if version is None or h["version"] == int(version)), None)
        if header is None:
            raise ValueError(f"version {version} does not exist in {self.path}")
        rows = self.spark.read.parquet(self.path).where(
            (F.col("base") == header["base"]) & (F.col("version") <= header["version"]) & F.col(HEADER).isNull()
        )
        return rows.drop("base", "version", HEADER)

    def commit(self, rows: DataFrame, append: bool = False, side: dict[str, DataFrame] | None = None, **progress: int | None) -> int:
        """Writes ``rows`` as the next version and returns its number.

        With ``append``, they are added to those of the version before. ``progress`` is kept in the header, with what the version before
        knew of other sources. Side tables are written first, so a version always has them.
        """
        head = self.latest() or {"version": -1}
        version = head["version"] + 1
        attempt = f"a{uuid.uuid4().hex}"
        for name, table in (side or {}).items():
            table.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{self.side}/{name}")
        known = {k: v for k, v in head.items() if k not in ("base", "version")} | progress | {"attempt": attempt}
        header = self.spark.range(1).select(F.lit(json.dumps(known)).alias(HEADER))
        base = head["base"] if append and "base" in head else version
        whole = rows.withColumn(HEADER, F.lit(None).cast("string")).unionByName(header, allowMissingColumns=True)
        whole = whole.withColumns({"base": F.lit(base), "version": F.lit(version)})
        whole.write.mode("append").partitionBy("base", "version").parquet(self.path)
        return version

    def read_side(self, name: str) -> DataFrame | None:
        """The rows that all versions wrote to a side table, without those of stopped attempts; None if there are none."""
        table = read_if_any(self.spark, f"{self.side}/{name}")
        if table is None:
            return None
        return table.where(F.col("attempt").isin([h["attempt"] for h in self.headers()])).drop("attempt")
