"""Readers for the stored tables.

The stored observation table can live in Parquet files or behind JDBC. Either
way it is read with the declared ten-column schema: a missing column is an
error, extra columns are dropped and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.numbers import plain_number, whole_number
from cardledger.schema import STORED_COLUMNS, STORED_SCHEMA
from cardledger.sources.versions import VersionedTable


JDBC_OPTIONS = ("dbtable", "partitionColumn", "lowerBound", "upperBound", "numPartitions")


class MissingColumnError(ValueError):
    """The source lacks one of the columns a table must have."""


def require_columns(df: DataFrame, columns: list[str], table: str) -> None:
    """Raises when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks column(s): {', '.join(missing)}")


def conform_stored(df: DataFrame) -> DataFrame:
    """The ten stored columns in their order and declared types; other columns dropped.

    Numbers of a typed source become text that reads back as the same number. An
    id that is no whole number is truncated, or null when it is no number at all.
    """
    require_columns(df, STORED_COLUMNS, "stored card table")

    def conformed(field: T.StructField) -> Column:
        value, kind = F.col(field.name), df.schema[field.name].dataType
        if isinstance(kind, (T.FloatType, T.DoubleType)):
            value = plain_number(value)
        if field.name == "id" and not isinstance(kind, T.IntegralType):
            return whole_number(value)
        return value.cast(field.dataType)

    return df.select(*[conformed(f).alias(f.name) for f in STORED_SCHEMA.fields])


def scan_cards(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Reads the whole stored table from ``source``.

    ``fmt='parquet'`` (default) reads files or a folder; ``fmt='jdbc'`` treats
    ``source`` as the JDBC URL and needs ``dbtable`` among ``options``, and those that
    split the read over many connections: ``partitionColumn`` (such as the id),
    ``lowerBound``, ``upperBound`` and ``numPartitions``. The
    result has exactly the ten stored columns; an empty source gives zero rows.
    """
    if fmt == "jdbc":
        missing = [o for o in JDBC_OPTIONS if o not in options]
        if missing:
            raise ValueError(f"a JDBC read needs the option(s) {', '.join(missing)}")
        raw = spark.read.format("jdbc").option("url", source).options(**options).load()
    else:
        try:
            raw = spark.read.format(fmt).options(**options).load(source)
        except AnalysisException as err:
            # A folder without data files is an empty table; a missing path stays an error.
            if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return spark.createDataFrame([], STORED_SCHEMA)
    return conform_stored(raw)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored observations of a data folder: the newest version of its ``ledger``, if it
    has one, else the table ``card_prices``."""
    committed = VersionedTable(spark, f"{data_dir.rstrip('/')}/ledger").read()
    if committed is not None:
        return conform_stored(committed)
    return scan_cards(spark, f"{data_dir.rstrip('/')}/card_prices.parquet")
