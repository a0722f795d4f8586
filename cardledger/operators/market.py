"""Questions about prices over time: what a variant cost on a day, how the market moved, what the stock is worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import day_or_today
from cardledger.functions.text import variant_label
from cardledger.operators.clean import LABEL_SQL, LABELLED_CARDS_SQL, with_variant_label
from cardledger.operators.ranking import number_rows

LABEL = "unique_label"
MOVING_DAYS = 30
# Rank error of a sketch of this size is about 0.3%, well below one percent.
SKETCH_SIZE = 1_000
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _latest():
    return F.max_by("price", F.struct("date_dt", "id"))


def check_entry_prices(entries: DataFrame, cleaned: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every entry form beside the price its variant had on or before the form's day.

    ``known_price`` and ``known_date`` belong to the latest observation up to that day, and are null if there is none. A form
    without a date is dated ``as_of``, by default today. Forms are never compared with each other.

    Observations and questions are reduced to one row per variant and day before they are put in order,
    so a variant with a tenth of all rows costs no more than its days.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    asked = entries.select(
        "entry_seq",
        variant_label(F.col("card_name"), *map(text, ("card_number", "card_set", "rarity", "color"))).alias(LABEL),
        F.coalesce(F.col("date").cast("date"), day_or_today(as_of)).alias("entry_date"),
        "price",
    )
    observed = (
        with_variant_label(cleaned)
        .groupBy(LABEL, F.col("date_dt").alias("day"))
        .agg(F.struct(F.max_by("price", "id").alias("price"), F.first("date_dt").alias("date")).alias("seen"))
    )
    questions = asked.select(LABEL, F.col("entry_date").alias("day"), F.lit(None).cast(observed.schema["seen"].dataType).alias("seen"))
    # On one day the observation comes first, so that it answers the question.
    in_order = Window.partitionBy(LABEL).orderBy("day", F.col("seen").isNull())
    answers = (
        observed.withColumn("asked", F.lit(False))
        .union(questions.distinct().withColumn("asked", F.lit(True)))
        .withColumn("known", F.last("seen", ignorenulls=True).over(in_order))
        .where("asked")
        .select(LABEL, F.col("day").alias("entry_date"), "known")
    )
    return asked.join(answers, [LABEL, "entry_date"], "left").select(
        "entry_seq", LABEL, "entry_date", "price", F.col("known.price").alias("known_price"), F.col("known.date").alias("known_date")
    )


def price_quantiles(cleaned: DataFrame) -> DataFrame:
    """Low, typical and high prices of every rarity, by month ('2024-03') and by year ('2024').

    Each month is one sketch per rarity, built in part by every task; a year's is merged from its months'. The quantiles are
    approximate, with a rank error below one percent; the counts are exact.
    """
    months = cleaned.groupBy("rarity", F.date_format("date_dt", "yyyy-MM").alias("period")).agg(
        F.count("*").alias("record_count"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")
    )
    years = months.groupBy("rarity", F.substring("period", 1, 4).alias("period")).agg(
        F.sum("record_count").alias("record_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return months.union(years).select("rarity", "period", "record_count", *quantiles)


def stock_report(cleaned: DataFrame) -> DataFrame:
    """Variants, copies and value by set, rarity and color, with all subtotals and the grand total.

    A column that is null stands for all its values; missing text is ''. Every copy counts at its variant's latest price.
    """
    labelled = with_variant_label(cleaned)
    kinds = ["card_set", "rarity", "color"]
    stock = labelled.groupBy(LABEL, *kinds).agg(F.sum("quantity").alias("quantity"))
    prices = labelled.groupBy(LABEL).agg(_latest().alias("price"))
    return (
        stock.join(prices, LABEL)
        .cube(*kinds)
        .agg(
            F.count_distinct(LABEL).alias("variant_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("total_value"),
        )
    )


def active_variants(cleaned: DataFrame) -> DataFrame:
    """How many different variants were seen in any span of months: ``first_month, last_month, variant_count``.

    In a span, a variant counts at the first of its months there, that is, where its month before lies ahead of the span.
    So pairs of neighbouring months are counted once for all variants, and each span is a sum of such counts.
    """
    seen = with_variant_label(cleaned).select(LABEL, F.trunc("date_dt", "month").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy(LABEL).orderBy("month"))
    pairs = seen.withColumn("before", before).groupBy("month", "before").agg(F.count("*").alias("n"))
    months = pairs.agg(F.array_sort(F.collect_set("month")).alias("months"))
    # One row for every month and every start of a span up to it.
    spans = months.select("months", F.explode("months").alias("month")).select(
        "month", F.explode(F.filter("months", lambda first: first <= F.col("month"))).alias("first_month")
    )
    # A variant last seen before the first month counts from the month after that on.
    entering = pairs.join(spans, "month").where("before IS NULL OR before < first_month")
    counted = spans.join(entering.groupBy("month", "first_month").agg(F.sum("n").alias("n")), ["month", "first_month"], "left")
    up_to = Window.partitionBy("first_month").orderBy("month")
    return counted.select(
        "first_month", F.col("month").alias("last_month"), F.sum(F.coalesce("n", F.lit(0))).over(up_to).alias("variant_count")
    )


def market_index(cleaned: DataFrame) -> DataFrame:
    """Monthly price index: how the prices of variants seen in two months running moved, 100 in the first month.

    Prices of 0 or less do not count. Months without rows keep the value of the month before.
    """
    monthly = with_variant_label(cleaned.where("price > 0")).groupBy(LABEL, F.trunc("date_dt", "month").alias("month")).agg(F.avg("price").alias("price"))
    earlier = F.lag(F.struct("month", "price")).over(Window.partitionBy(LABEL).orderBy("month"))
    moved = monthly.withColumn("earlier", earlier)
    growth = F.when(F.col("earlier.month") == F.add_months("month", -1), F.log("price") - F.log("earlier.price"))
    changes = moved.groupBy("month").agg(F.count(growth).alias("matched"), F.avg(growth).alias("growth"))
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(changes, "month", "left").select(
        "month",
        F.coalesce("matched", F.lit(0)).alias("matched_count"),
        (100 * F.exp(F.sum(F.coalesce("growth", F.lit(0.0))).over(Window.orderBy("month")))).alias("index_value"),
    )


def price_movers(cleaned: DataFrame, days: int = MOVING_DAYS) -> DataFrame:
    """Variants whose price changed over the last ``days`` days, the greatest factor first, up or down.

    The last day is that of the newest observation. A price holds until the next observation; those of 0 or less are left out.
    """
    last_day = cleaned.agg(F.max("date_dt")).first()[0]
    old = F.col("date_dt") <= F.date_sub(F.lit(last_day).cast("date"), days)
    prices = with_variant_label(cleaned).groupBy(LABEL).agg(
        F.max_by("price", F.when(old, F.struct("date_dt", "id"))).alias("old_price"), _latest().alias("new_price")
    )
    moved = prices.where("old_price > 0 AND new_price > 0 AND old_price <> new_price")
    factor = F.greatest("old_price", "new_price") / F.least("old_price", "new_price")
    numbered = number_rows(moved.withColumn("factor", factor), [F.col("factor").desc(), F.col(LABEL).asc()], name="position")
    return numbered.select(LABEL, "old_price", "new_price", (F.col("new_price") / F.col("old_price") - 1).alias("change"), "position")


# Reference SQL (DuckDB dialect), with today as the day of forms without one.
CHECK_ENTRY_PRICES_SQL = f"""
WITH o AS (SELECT unique_label, date_dt, max_by(price, id) AS price FROM ({LABELLED_CARDS_SQL}) GROUP BY ALL),
e AS (SELECT entry_seq, {LABEL_SQL} AS unique_label, coalesce(date, current_date) AS entry_date, price FROM card_entries)
SELECT entry_seq, e.unique_label, entry_date, e.price, o.price AS known_price, o.date_dt AS known_date
FROM e ASOF LEFT JOIN o ON e.unique_label = o.unique_label AND e.entry_date >= o.date_dt
"""

STOCK_REPORT_SQL = f"""
WITH l AS ({LABELLED_CARDS_SQL}),
p AS (SELECT unique_label, max_by(price, (date_dt, id)) AS latest FROM l GROUP BY unique_label)
SELECT card_set, rarity, color, count(DISTINCT unique_label) AS variant_count,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * latest) AS total_value
FROM l JOIN p USING (unique_label) GROUP BY CUBE (card_set, rarity, color)
"""

ACTIVE_VARIANTS_SQL = f"""
WITH l AS (SELECT DISTINCT unique_label, date_trunc('month', date_dt)::DATE AS month FROM ({LABELLED_CARDS_SQL})),
m AS (SELECT DISTINCT month FROM l)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT unique_label) AS variant_count
FROM m a JOIN m b ON a.month <= b.month JOIN l ON l.month BETWEEN a.month AND b.month GROUP BY ALL
"""

MARKET_INDEX_SQL = f"""
WITH p AS (SELECT unique_label, date_trunc('month', date_dt)::DATE AS month, avg(price) AS price
           FROM ({LABELLED_CARDS_SQL}) WHERE price > 0 GROUP BY ALL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM p),
g AS (SELECT b.month, count(*) AS matched, avg(ln(b.price / a.price)) AS growth
      FROM p a JOIN p b ON a.unique_label = b.unique_label AND b.month = a.month + INTERVAL 1 MONTH GROUP BY b.month)
SELECT month, coalesce(matched, 0) AS matched_count, 100 * exp(sum(coalesce(growth, 0)) OVER (ORDER BY month)) AS index_value
FROM m LEFT JOIN g USING (month)
"""

PRICE_MOVERS_SQL = f"""
WITH l AS ({LABELLED_CARDS_SQL}),
p AS (SELECT unique_label, max_by(price, (date_dt, id)) AS new_price,
             max_by(price, (date_dt, id)) FILTER (date_dt <= (SELECT max(date_dt) FROM l) - {MOVING_DAYS}) AS old_price
      FROM l GROUP BY unique_label)
SELECT unique_label, old_price, new_price, new_price / old_price - 1 AS change,
       row_number() OVER (ORDER BY greatest(old_price, new_price) / least(old_price, new_price) DESC, unique_label) AS position
FROM p WHERE old_price > 0 AND new_price > 0 AND old_price <> new_price
"""
