"""Job: learn from the price histories what each variant will cost, and prove the forecast on the newest observations.

Prices scatter widely around a level that moves slowly, so the forecast is the median of a variant's last prices. How many
prices it takes is learned: of several numbers, the one that forecasts the end of the learned rows best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.clean import with_variant_label

LEARNED_SHARE = 0.9
# Numbers of last prices to choose from.
MEMORIES = (1, 2, 4, 8, 16, 32)
DAYS_AHEAD = 30
LABEL = "unique_label"


def split_day(rows: DataFrame, share: float = LEARNED_SHARE):
    """The earliest day up to which at least ``share`` of the rows are dated; None without rows."""
    days = rows.groupBy("date_dt").agg(F.count("*").alias("n"))
    known = days.select("date_dt", F.sum("n").over(Window.orderBy("date_dt")).alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("total"))
    return known.where(F.col("so_far") >= F.lit(share) * F.col("total")).agg(F.min("date_dt")).first()[0]


def _last_prices(rows: DataFrame) -> DataFrame:
    """The last prices of every variant, newest first; tasks send only that many of a variant."""
    newest = Window.partitionBy(LABEL).orderBy(F.col("date_dt").desc(), F.col("id").desc())
    ranked = rows.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= max(MEMORIES))
    return ranked.groupBy(LABEL).agg(F.array_sort(F.collect_list(F.struct("rank", "price")))["price"].alias("last"))


def _median(last: Column, memory: int) -> Column:
    """The median of the newest ``memory`` prices; between two, their geometric mean."""
    ordered = F.array_sort(F.slice(last, 1, memory))
    middle = (F.size(ordered) + 1) / 2
    return F.sqrt(F.element_at(ordered, F.floor(middle).cast("int")) * F.element_at(ordered, F.ceil(middle).cast("int")))


def _errors(learned: DataFrame, test: DataFrame, memories: tuple[int, ...]) -> tuple:
    """Mean error of the forecast with each memory: the distance between the logarithms of forecast and price."""
    error = lambda memory: F.avg(F.abs(F.log(_median(F.col("last"), memory) / F.col("price"))))
    return tuple(test.join(_last_prices(learned), LABEL).agg(*map(error, memories)).first())


def forecast_prices(cleaned: DataFrame, out_dir: str, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Forecasts of the newest observations, made from the older ones: ``id, unique_label, date_dt, forecast``.

    Prices of 0 or less do not count. Observations of variants without an older one are left out. Writes ``<out_dir>/errors``, the error
    of the forecast and that of repeating the last price, and ``<out_dir>/next_days``, a forecast from all rows for every variant and
    each of the next ``days_ahead`` days.
    """
    rows = with_variant_label(cleaned.where("price > 0")).select("id", LABEL, "date_dt", "price")
    day = F.lit(split_day(rows)).cast("date")
    learned, test = rows.where(F.col("date_dt") <= day), rows.where(F.col("date_dt") > day)
    tried = F.lit(split_day(learned)).cast("date")
    errors = _errors(learned.where(F.col("date_dt") <= tried), learned.where(F.col("date_dt") > tried), MEMORIES)
    memory = min(zip(MEMORIES, errors), key=lambda found: (found[1] is None, found[1]))[0]

    found = test.join(_last_prices(learned), LABEL).withColumn("forecast", _median(F.col("last"), memory))
    found.select("id", LABEL, "date_dt", "price", F.element_at("last", 1).alias("last_price"), "forecast").write.parquet(f"{out_dir}/tested")
    tested = cleaned.sparkSession.read.parquet(f"{out_dir}/tested")
    missed = lambda guess: F.avg(F.abs(F.log(F.col(guess) / F.col("price"))))
    tested.agg(F.count("*").alias("n"), missed("forecast").alias("mean_error"), missed("last_price").alias("last_price_error")).withColumn(
        "memory", F.lit(memory)
    ).write.parquet(f"{out_dir}/errors")
    newest = F.lit(rows.agg(F.max("date_dt")).first()[0]).cast("date")
    ahead = F.explode(F.sequence(F.date_add(newest, 1), F.date_add(newest, days_ahead))).alias("date_dt")
    _last_prices(rows).select(LABEL, ahead, _median(F.col("last"), memory).alias("forecast")).write.parquet(f"{out_dir}/next_days")
    return tested.select("id", LABEL, "date_dt", "forecast")
