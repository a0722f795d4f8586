"""Card extraction from fetched shop pages, one result row per page.

Steps per page, each only for pages the step before did not flag:

1. address and fetch checks in Spark: 'bad_url' unless the address starts with
   lower-case 'http', else 'fetch_error' for no response or status 400-599;
2. one HTML scan per page in a ``mapInArrow`` task (the only Python step):
   heading text, share-image content and the images that carry alt text;
   a missing or empty heading is 'no_title', a scan failure 'parse_error';
3. title parsing of the heading and the image choice as Spark expressions.

Pages need no shuffle: every step is a narrow per-partition map.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators.html_scan import scan_page
from cardledger.functions import day_or_today
from cardledger.functions.text import normalize_search_text
from cardledger.operators.titles import parse_steps
from cardledger.schema import EXTRACTION_COLUMNS

# Alt text that marks a shop's main product picture.
MAIN_IMAGE_ALT = "メイン画像"

IMAGE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("alt", T.StringType()),
            T.StructField("data_src", T.StringType()),
            T.StructField("src", T.StringType()),
        ]
    )
)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pre_error", T.StringType()),
        T.StructField("heading", T.StringType()),
        T.StructField("scan_error", T.StringType()),
        T.StructField("og_found", T.BooleanType()),
        T.StructField("og_content", T.StringType()),
        T.StructField("images", IMAGE_TYPE),
    ]
)

_ARROW_SCAN_SCHEMA = pa.schema(
    [
        pa.field("page_id", pa.int64()),
        pa.field("pre_error", pa.string()),
        pa.field("heading", pa.string()),
        pa.field("scan_error", pa.string()),
        pa.field("og_found", pa.bool_()),
        pa.field("og_content", pa.string()),
        pa.field(
            "images",
            pa.list_(
                pa.struct(
                    [pa.field("alt", pa.string()), pa.field("data_src", pa.string()), pa.field("src", pa.string())]
                )
            ),
        ),
    ]
)


def page_error(url: Column, status: Column) -> Column:
    """'bad_url', 'fetch_error' or null for one fetched page."""
    return (
        F.when(url.isNull() | ~url.startswith("http"), F.lit("bad_url"))
        .when(status.isNull() | status.between(400, 599), F.lit("fetch_error"))
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Each page's id and its address or fetch error (null when usable)."""
    return pages.select("page_id", page_error(F.col("url"), F.col("status")).alias("error"))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        errors = batch.column("pre_error").to_pylist()
        # Pages are turned into Python text one at a time, so memory stays at one page.
        bodies = batch.column("html")
        out = {name: [] for name in _ARROW_SCAN_SCHEMA.names}
        for i, (page_id, pre_error) in enumerate(zip(ids, errors)):
            html = bodies[i].as_py() if pre_error is None else None
            heading = scan_error = og_content = None
            og_found = False
            images: list[dict] = []
            if pre_error is None:
                try:
                    found, text, og_found, og_content, imgs = scan_page(html or "")
                    if not found or not text:
                        scan_error = "no_title"
                    else:
                        heading = text
                    images = [{"alt": a, "data_src": d, "src": s} for a, d, s in imgs]
                except Exception:
                    scan_error = "parse_error"
                    og_found, og_content, images = False, None, []
            out["page_id"].append(page_id)
            out["pre_error"].append(pre_error)
            out["heading"].append(heading)
            out["scan_error"].append(scan_error)
            out["og_found"].append(og_found)
            out["og_content"].append(og_content)
            out["images"].append(images)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCAN_SCHEMA)


def scan_pages(pages: DataFrame) -> DataFrame:
    """Runs the address checks and the HTML scan; one row per page."""
    pre = page_error(F.col("url"), F.col("status"))
    prepared = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        pre.alias("pre_error"),
        F.when(pre.isNull(), F.col("html")).alias("html"),
    )
    return prepared.mapInArrow(_scan_batches, SCAN_SCHEMA)


def extract_heading(pages: DataFrame) -> DataFrame:
    """Heading text (or 'no_title') of every page the address checks pass."""
    scanned = scan_pages(pages).where(F.col("pre_error").isNull())
    return scanned.select("page_id", "heading", F.col("scan_error").alias("error"))


def _chosen_image(images: Column, name: Column) -> Column:
    main = F.filter(images, lambda x: x["alt"].contains(MAIN_IMAGE_ALT))
    named = F.filter(images, lambda x: x["alt"].contains(name))
    return F.coalesce(F.try_element_at(main, F.lit(1)), F.try_element_at(named, F.lit(1)))


def image_url(og_content: Column, images: Column, name: Column) -> Column:
    """Share image when non-empty, else main or name-matching image (data-src, then src)."""
    chosen = _chosen_image(images, name)
    from_img = F.coalesce(F.nullif(chosen["data_src"], F.lit("")), chosen["src"])
    return (
        F.when(og_content.isNotNull() & (og_content != ""), og_content)
        .when(chosen.isNotNull(), from_img)
        .otherwise(og_content)
    )


def extract_cards(pages: DataFrame) -> DataFrame:
    """Page -> card attributes, or only ``page_id`` and ``error`` for a failed page."""
    scanned = scan_pages(pages)
    parsed = parse_steps(scanned.withColumn("_title", F.coalesce(F.col("heading"), F.lit(""))), "_title")
    error = F.coalesce(F.col("pre_error"), F.col("scan_error"))
    ok = error.isNull()

    def kept(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "page_id",
        kept(F.col("card_name")).alias("card_name"),
        kept(F.col("card_number")).alias("card_number"),
        kept(F.col("card_set")).alias("card_set"),
        kept(F.col("rarity")).alias("card_rarity"),
        kept(F.col("color")).alias("card_color"),
        kept(image_url(F.col("og_content"), F.col("images"), F.col("card_name"))).alias("image_url"),
        error.alias("error"),
    ).select(*EXTRACTION_COLUMNS)


def appraise_pages(pages: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What each page's card has cost so far: count, latest, mean and lowest price of its observations.

    A page matches the cleaned rows with its name, number and rarity, whatever their case,
    hyphens and spaces. Set and color are not compared, since listings often omit them. Pages
    with an error, or without a name or number, match nothing.
    """
    keys = ["_name", "_number", "_rarity"]

    def keyed(df: DataFrame, rarity: str) -> DataFrame:
        return df.withColumns(
            {k: normalize_search_text(F.col(c)) for k, c in zip(keys, ["card_name", "card_number", rarity])}
        ).withColumn("_usable", (F.col("_name") != "") & (F.col("_number") != ""))

    prices = (
        keyed(cleaned, "rarity")
        .where("_usable")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("record_count"),
            F.max_by(F.struct("price", "date_dt"), F.struct("date_dt", "id")).alias("_latest"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
        )
        .withColumn("_alone", F.lit(0).cast("long"))
    )
    found = keyed(extract_cards(pages), "card_rarity")
    # Pages that match nothing get a key of their own, so that they spread over all tasks.
    alone = F.when(F.col("_usable"), 0).otherwise(F.col("page_id"))
    found = found.withColumns({"_alone": alone, "_name": F.when(F.col("_usable"), F.col("_name"))})
    return found.join(prices, [*keys, "_alone"], "left").select(
        "page_id",
        "error",
        "card_name",
        "card_number",
        "card_rarity",
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        F.col("_latest.price").alias("latest_price"),
        F.col("_latest.date_dt").alias("latest_date"),
        "avg_price",
        "min_price",
    )


def select_image_url(pages: DataFrame) -> DataFrame:
    """Picture address of every page that passes the checks and has a heading."""
    return extract_cards(pages).where(F.col("error").isNull()).select("page_id", "image_url")


def prefill_entries(extracted: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Draft entry forms from extraction results: missing text is '', price unset, quantity 1."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    return extracted.select(
        F.col("page_id").alias("entry_seq"),
        "page_id",
        day_or_today(as_of).alias("date"),
        text("card_number").alias("card_number"),
        text("card_name").alias("card_name"),
        text("card_set").alias("card_set"),
        F.lit(None).cast("double").alias("price"),
        F.lit(1).cast("long").alias("quantity"),
        text("card_rarity").alias("rarity"),
        text("card_color").alias("color"),
        text("image_url").alias("image_url"),
    )


# Reference SQL (DuckDB dialect) of the address and fetch checks over a view
# ``shop_pages``. HTML has no SQL form, so the later steps are tested on pages
# built by the tests.
CLASSIFY_PAGES_SQL = """
SELECT page_id,
       CASE WHEN url IS NULL OR NOT starts_with(url, 'http') THEN 'bad_url'
            WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'fetch_error' END AS error
FROM shop_pages
"""
