"""CSV backup of the cleaned table.

The export is newest first (date text descending, then id descending) with a
header row whose first field carries the UTF-8 byte-order mark. The rows are
numbered in that order first (one range sort; the numbers are the records'
positions), and the numbered table is already laid out as consecutive sorted
slices, one per partition. The header is a one-row partition placed before
them, so part file ``k`` holds the ``k``-th slice and joining the part files in
index order gives one CSV file with one header. Pass ``single_file=True`` to get
one part file for small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, StructField, StructType

from cardledger.functions.numbers import plain_number
from cardledger.schema import CLEAN_COLUMNS, DEFAULTED_TEXT_COLUMNS
from cardledger.sources.cards import require_columns

BOM = "﻿"


def csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text the export writes; dates as yyyy-MM-dd."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(plain_number(c).alias(f.name))
        elif isinstance(f.dataType, DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def export_order() -> list[Column]:
    return [F.col("date").desc_nulls_last(), F.col("id").desc()]


def export_records(cleaned: DataFrame) -> DataFrame:
    """The export's records in file order, with ``position`` counting from 1."""
    from cardledger.operators.ranking import number_rows

    return number_rows(cleaned, export_order(), name="position", in_order=True)


def write_records(records: DataFrame, columns: list[str], path: str, single_file: bool = False) -> None:
    """Writes records that are already in file order (partition by partition) as CSV."""
    spark = records.sparkSession
    body = csv_text(records.select(*columns))
    header = spark.createDataFrame([tuple([BOM + columns[0]] + columns[1:])], body.schema).coalesce(1)
    rows = header.union(body)
    if single_file:
        rows = rows.coalesce(1)
    (
        rows.write.mode("errorifexists")
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def export_csv(cleaned: DataFrame, path: str, single_file: bool = False) -> DataFrame | None:
    """Writes the cleaned table as CSV below ``path``; returns its records, or None (writing nothing) when empty."""
    if cleaned.isEmpty():
        return None
    records = export_records(cleaned)
    write_records(records, cleaned.columns, path, single_file)
    return records


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV backup as text, from its folder of part files or one joined file.

    Empty fields are null in ``card_name`` and '' elsewhere. A cell may hold line breaks, so a
    part file is read by one task.
    """
    reader = spark.read.options(
        multiLine=True, quote='"', escape='"', lineSep="\n", encoding="UTF-8", mode="FAILFAST", maxCharsPerColumn=-1
    )
    # The header opens the first part file.
    first = min(spark.read.text(path).inputFiles())
    names = [name.removeprefix(BOM) for name in reader.option("header", True).csv(first).columns]
    records = reader.option("header", False).schema(StructType([StructField(n, StringType()) for n in names])).csv(path)
    require_columns(records, CLEAN_COLUMNS, "CSV backup")
    header = F.coalesce(F.col("id"), F.lit("")).isin("id", BOM + "id")
    return records.where(~header).select(
        *[F.coalesce(c, F.lit("")).alias(c) if c in DEFAULTED_TEXT_COLUMNS else c for c in CLEAN_COLUMNS]
    )
