"""Named reports and jobs over a folder of Parquet tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet`` (``card_prices``, ``card_entries``, ``card_changes``,
``card_titles``, ``shop_pages``, ``quick_forms``). Optional keyword arguments carry the
parameters a user would set on the dashboard. Jobs that write tables put them
in a fresh run folder below the session's shared checkpoint folder and return
what they wrote.

Search parameters that are not given are skipped; only ``search_cards`` and ``filter_by_set``
have a sample pattern as default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import market
from cardledger.operators import mutate as M
from cardledger.operators import names
from cardledger.operators import pages as P
from cardledger.operators import quality as Y
from cardledger.operators import search as S
from cardledger.operators import sessions
from cardledger.operators import titles as X
from cardledger.operators.ranking import number_rows
from cardledger.operators.search import SAVED_SEARCH
from cardledger.plans import changes as change_jobs
from cardledger.plans import dashboard as dash
from cardledger.plans import entries as entry_jobs
from cardledger.plans import forecast
from cardledger.plans import ledger as ledger_jobs
from cardledger.plans import snapshots as snapshot_jobs
from cardledger.plans import tidy
from cardledger import streaming as streams
from cardledger.schema import CLEAN_COLUMNS, STORED_COLUMNS
from cardledger.session import new_run_dir
from cardledger.sources import read_table, stored_cards
from cardledger.sources.cards import scan_cards as scan_source
from cardledger.sources.csv_export import export_csv as write_csv
from cardledger.sources.csv_export import export_order
from cardledger.sources.versions import VersionedTable

# The two pattern searches need a pattern; this one shows how they work.
_Q, _S = SAVED_SEARCH["q"], SAVED_SEARCH["s"]


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_cards(stored_cards(spark, data_dir))


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _stream_path(data_dir: str, table: str) -> str:
    """The table as a stream's source, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may also match a file.
    """
    return _path(data_dir, f"{{{table}}}")


# ------------------------------------------------------------ scan and cleaning


def scan_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table, ten columns in fixed order, values as stored."""
    return scan_source(spark, _path(data_dir, "card_prices"))


def coerce_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's id and its whole-number reading (junk or null ids read 0)."""
    return C.coerce_id(stored_cards(spark, data_dir))


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose date is a real yyyy-MM-dd day, with that day as date_dt."""
    return C.drop_invalid_dates(stored_cards(spark, data_dir)).select("id", "date", "date_dt")


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text columns with missing number, set, rarity, color and image text as ''."""
    return C.fill_text_defaults(stored_cards(spark, data_dir)).select(
        "id", "card_number", "card_name", "card_set", "rarity", "color", "image_url"
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's price and quantity read as numbers with the store's defaults."""
    return C.coerce_measures(stored_cards(spark, data_dir)).select("id", "price", "quantity")


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned observation table every analytic report reads."""
    return _cleaned(spark, data_dir)


def variant_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's id and variant label."""
    return C.variant_label(_cleaned(spark, data_dir))


def next_card_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id the next inserted observation receives."""
    return M.next_card_id(stored_cards(spark, data_dir))


def cards_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored rows numbered: null dates first, then date text descending, then id descending."""
    stored = stored_cards(spark, data_dir)
    return number_rows(
        stored, [F.col("date").desc_nulls_first(), F.col("id").desc()], name="position"
    ).select(*STORED_COLUMNS, "position")


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the CSV backup of the whole cleaned table; returns its records with positions."""
    cleaned = _cleaned(spark, data_dir)
    target = out_dir or new_run_dir(spark, "export_csv")
    records = write_csv(cleaned, f"{target}/csv")
    if records is None:
        return number_rows(cleaned, export_order(), name="position").select(*CLEAN_COLUMNS, "position")
    return records.select(*CLEAN_COLUMNS, "position")


def clean_cards_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cleaned table (in date order) and a quarantine of bad-date rows; returns the cleaned table."""
    return snapshot_jobs.clean_cards_snapshot(
        spark, _path(data_dir, "card_prices"), out_dir or new_run_dir(spark, "clean_cards_snapshot")
    )


# ------------------------------------------------------------ search


def normalize_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's id and normalised search key (name + number + id)."""
    return S.normalize_search_key(_cleaned(spark, data_dir))


def search_cards(spark: SparkSession, data_dir: str, q: str | None = _Q) -> DataFrame:
    """Cleaned rows whose search key matches the normalised name/number/id pattern ``q``."""
    return S.search_cards(_cleaned(spark, data_dir), q)


def filter_by_set(spark: SparkSession, data_dir: str, s: str | None = _S) -> DataFrame:
    """Cleaned rows whose set matches the case-insensitive pattern ``s``."""
    return S.filter_by_set(_cleaned(spark, data_dir), s)


def filter_by_date_range(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Cleaned rows with ``lo <= date_dt <= hi`` (only when both ends are given)."""
    return S.filter_by_date_range(_cleaned(spark, data_dir), lo, hi)


def filter_cards(spark: SparkSession, data_dir: str, q=None, s=None, lo=None, hi=None) -> DataFrame:
    """Cleaned rows passing the name/number/id, set and date-range searches."""
    return S.filter_cards(_cleaned(spark, data_dir), q, s, lo, hi)


def card_listing(spark: SparkSession, data_dir: str, q=None, s=None, lo=None, hi=None) -> DataFrame:
    """The editable listing of the searched rows, numbered by id descending."""
    return S.card_listing(S.filter_cards(_cleaned(spark, data_dir), q, s, lo, hi))


def select_variant(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """Cleaned rows of one variant: ``label``, else the most recently seen one."""
    return S.select_variant(_cleaned(spark, data_dir), label)


# ------------------------------------------------------------ statistics


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest, mean, highest and lowest price, stock and record count of every variant."""
    return A.variant_summary(_cleaned(spark, data_dir))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of each variant's latest observation."""
    return A.latest_price(_cleaned(spark, data_dir))


def latest_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image address of each variant's latest observation."""
    return A.latest_image(_cleaned(spark, data_dir))


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total copies recorded per variant."""
    return A.total_quantity(_cleaned(spark, data_dir))


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean price per variant."""
    return A.average_price(_cleaned(spark, data_dir))


def highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price per variant and the earliest day it was seen."""
    return A.highest_price(_cleaned(spark, data_dir))


def lowest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest price per variant and the earliest day it was seen."""
    return A.lowest_price(_cleaned(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of observations per variant."""
    return A.record_count(_cleaned(spark, data_dir))


def list_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variant with its latest day, numbered most recent first."""
    return A.list_variants(_cleaned(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price points of every variant with two or more observations, in time order."""
    return A.price_history(_cleaned(spark, data_dir))


def recent_entries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` latest observations of every variant."""
    return A.recent_entries(_cleaned(spark, data_dir), n)


def format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings of every variant's statistics."""
    return A.format_summary(A.variant_summary(_cleaned(spark, data_dir)))


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct variants among cleaned rows."""
    return A.approx_distinct_variants(_cleaned(spark, data_dir))


def search_variant_summary(spark: SparkSession, data_dir: str, q=None, s=None, lo=None, hi=None) -> DataFrame:
    """Variant statistics over the rows the search keeps."""
    return dash.search_variant_summary(_cleaned(spark, data_dir), q, s, lo, hi)


def single_variant_report(
    spark: SparkSession, data_dir: str, q=None, s=None, lo=None, hi=None, label: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Statistics and report strings of one variant of the search, with its history and recent rows."""
    return dash.single_variant_report(
        spark, stored_cards(spark, data_dir), out_dir or new_run_dir(spark, "single_variant_report"),
        q, s, lo, hi, label,
    )


def dashboard_run(
    spark: SparkSession, data_dir: str, q=None, s=None, lo=None, hi=None, out_dir: str | None = None
) -> DataFrame:
    """One dashboard refresh: listing, history, recent rows, statistics and CSV export."""
    return dash.dashboard_run(
        spark, stored_cards(spark, data_dir), out_dir or new_run_dir(spark, "dashboard_run"), q, s, lo, hi
    )


# ------------------------------------------------------------ entries


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_entries")


def validate_entries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Entry forms with defaults filled, validity and reject reason."""
    return M.validate_entries(_entries(spark, data_dir), as_of)


def assign_ids(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """New ids of the accepted entries, consecutive after the largest stored id."""
    stored = stored_cards(spark, data_dir)
    return M.assign_ids(stored, M.validate_entries(_entries(spark, data_dir), as_of)).select("entry_seq", "id")


def append_cards(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored table with the accepted entries appended."""
    stored = stored_cards(spark, data_dir)
    with_ids = M.assign_ids(stored, M.validate_entries(_entries(spark, data_dir), as_of))
    return M.append_cards(stored, with_ids)


def add_entries_batch(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Validates and appends the entry forms as a new snapshot; returns the accepted rows."""
    return entry_jobs.add_entries_batch(
        spark, stored_cards(spark, data_dir), _entries(spark, data_dir),
        out_dir or new_run_dir(spark, "add_entries_batch"), as_of,
    )


# ------------------------------------------------------------ changes


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_changes")


def delete_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table without the rows the change log deletes."""
    return M.delete_cards(stored_cards(spark, data_dir), _changes(spark, data_dir))


def coerce_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed patch per id that the change log edits and does not delete."""
    return M.coerce_edits(_changes(spark, data_dir))


def upsert_cards(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The stored table with the change log's edits written and unknown ids inserted."""
    return M.upsert_cards(stored_cards(spark, data_dir), _changes(spark, data_dir), day)


def apply_changes(spark: SparkSession, data_dir: str, day=None, out_dir: str | None = None) -> DataFrame:
    """Applies the change log as one change set and commits the result as a new snapshot."""
    table = VersionedTable(spark, out_dir or new_run_dir(spark, "apply_changes"))
    return table.read(table.commit(M.apply_changes(stored_cards(spark, data_dir), _changes(spark, data_dir), day)))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the change log deletes and updates, counted as submitted."""
    return M.change_counts(_changes(spark, data_dir))


def batch_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted and updated counts of every saved batch."""
    return M.batch_change_counts(_changes(spark, data_dir))


def apply_change_batches(
    spark: SparkSession, data_dir: str, store_root: str | None = None, batches_per_commit: int | None = change_jobs.BATCHES_PER_COMMIT
) -> DataFrame:
    """The stored table after replaying every batch of the change log, restartably."""
    return change_jobs.apply_change_batches(
        spark, stored_cards(spark, data_dir), _changes(spark, data_dir),
        store_root or new_run_dir(spark, "apply_change_batches"), batches_per_commit,
    )


def ledger_cycle(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Adds the entry forms and the grid log to one ledger; returns the newest version's statistics.

    With ``root`` set to ``<data_dir>/ledger`` every report reads that version from then on.
    """
    return ledger_jobs.ledger_cycle(
        spark, stored_cards(spark, data_dir), _entries(spark, data_dir), _changes(spark, data_dir),
        root or new_run_dir(spark, "ledger_cycle"), as_of,
    )


def version_changes(
    spark: SparkSession, data_dir: str, root: str | None = None, older: int = 0, newer: int | None = None
) -> DataFrame:
    """What changed between two versions of a ledger, by default from its first to its newest."""
    newer = None if newer is None else int(newer)
    return ledger_jobs.version_changes(spark, root or f"{data_dir.rstrip('/')}/ledger", int(older), newer)


def restore_backup(spark: SparkSession, backup: str, root: str) -> DataFrame:
    """Rebuilds a ledger's stored table from a CSV backup."""
    return ledger_jobs.restore_backup(spark, backup, root)


# ------------------------------------------------------------ quality and value


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that repeat an earlier observation exactly."""
    return Y.double_submissions(stored_cards(spark, data_dir))


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant label with the main spelling of its variant."""
    return Y.variant_spellings(_cleaned(spark, data_dir))


def tidy_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored table with one spelling for each variant and without double submissions, as a new ledger version."""
    return tidy.tidy_ledger(spark, stored_cards(spark, data_dir), root or new_run_dir(spark, "tidy_ledger"))


def collection_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and market value of the whole collection at the end of every month."""
    return Y.collection_value_history(_cleaned(spark, data_dir))


# ------------------------------------------------------------ market


def check_entry_prices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every entry form beside the price its variant had until then."""
    return market.check_entry_prices(_entries(spark, data_dir), _cleaned(spark, data_dir), as_of)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, typical and high prices of every rarity, by month and by year."""
    return market.price_quantiles(_cleaned(spark, data_dir))


def stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and value by set, rarity and color, with all subtotals."""
    return market.stock_report(_cleaned(spark, data_dir))


def active_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different variants seen in any span of months."""
    return market.active_variants(_cleaned(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of the card market."""
    return market.market_index(_cleaned(spark, data_dir))


def price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants that rose or fell most in price over the last 30 days."""
    return market.price_movers(_cleaned(spark, data_dir))


def forecast_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the newest observations were expected to cost, with the forecast's error and the next 30 days beside it."""
    return forecast.forecast_prices(_cleaned(spark, data_dir), out_dir or new_run_dir(spark, "forecast_prices"))


def correct_typed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every quick form with a misspelt card name, the tracked name that was probably meant."""
    return names.correct_typed_names(read_table(spark, data_dir, "quick_forms"), _cleaned(spark, data_dir))


def editing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid saves grouped by sitting, with what they changed."""
    return sessions.editing_sessions(_changes(spark, data_dir))


# ------------------------------------------------------------ titles


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_titles")


def extract_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's rarity token and the text left without it."""
    return X.extract_rarity(_titles(spark, data_dir))


def extract_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's color token and the text left without it."""
    return X.extract_color(_titles(spark, data_dir))


def split_name_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's closing bracket block and the text left without it."""
    return X.split_name_bracket(_titles(spark, data_dir))


def split_set_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set and raw card number from each title's closing bracket."""
    return X.split_set_number(_titles(spark, data_dir))


def normalize_card_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's raw card number and its normalised form."""
    return X.card_numbers(_titles(spark, data_dir))


def parse_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card name, number, set, rarity and color parsed from each title."""
    return X.parse_titles(_titles(spark, data_dir))


def title_variant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's parsed variant label and whether that variant is already tracked."""
    return X.title_variant_labels(_titles(spark, data_dir), _cleaned(spark, data_dir))


# ------------------------------------------------------------ pages


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's address or fetch error."""
    return P.classify_pages(_pages(spark, data_dir))


def extract_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product heading (or 'no_title') of each page that passes the checks."""
    return P.extract_heading(_pages(spark, data_dir))


def select_image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picture address of each page with a heading."""
    return P.select_image_url(_pages(spark, data_dir))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card attributes or an error code for every fetched page."""
    return P.extract_cards(_pages(spark, data_dir))


def appraise_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the card of every fetched page has cost so far in the tracked prices."""
    return P.appraise_pages(_pages(spark, data_dir), _cleaned(spark, data_dir))


def prefill_entries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Draft entry forms from the extracted pages."""
    return P.prefill_entries(P.extract_cards(_pages(spark, data_dir)), as_of)


def pages_to_entries(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Extracts cards from the pages and appends them as a new snapshot; returns the new rows."""
    return entry_jobs.pages_to_entries(
        spark, stored_cards(spark, data_dir), _pages(spark, data_dir),
        out_dir or new_run_dir(spark, "pages_to_entries"), as_of,
    )


# ------------------------------------------------------------ streams
#
# Each stream reads its table as a file stream and runs until the data present
# is processed; ``root`` keeps the checkpoint and outputs, so calling again with
# the same ``root`` resumes where the last run stopped.


def stream_variant_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Variant statistics kept current from the observation table read as a stream."""
    out = streams.stream_variant_summary(
        spark, _stream_path(data_dir, "card_prices"), root or new_run_dir(spark, "stream_variant_summary")
    )
    return out if out is not None else A.variant_summary(C.clean_cards(stored_cards(spark, data_dir)).limit(0))


def stream_extract_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Page extraction results, from the page table read as a stream."""
    return streams.stream_extract_pages(
        spark, _stream_path(data_dir, "shop_pages"), root or new_run_dir(spark, "stream_extract_pages"), _pages(spark, data_dir).schema
    )


def stream_append_entries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accepted entries appended from the entry table read as a stream."""
    out = streams.stream_append_entries(
        spark, stored_cards(spark, data_dir), _stream_path(data_dir, "card_entries"),
        root or new_run_dir(spark, "stream_append_entries"), _entries(spark, data_dir).schema,
    )
    if out is None:
        return spark.createDataFrame([], entry_jobs.ACCEPTED_SCHEMA)
    return out.select(*entry_jobs.ACCEPTED_COLUMNS)


def stream_apply_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored table kept current from the change log read as a stream."""
    return streams.stream_apply_changes(
        spark, stored_cards(spark, data_dir), _stream_path(data_dir, "card_changes"),
        root or new_run_dir(spark, "stream_apply_changes"), _changes(spark, data_dir).schema,
    ).select(*STORED_COLUMNS)


def stream_page_forms(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quick forms matched with the page they were sent from, both tables read as streams."""
    return streams.stream_page_forms(
        spark, _stream_path(data_dir, "shop_pages"), _stream_path(data_dir, "quick_forms"), root or new_run_dir(spark, "stream_page_forms"),
        _pages(spark, data_dir).schema, read_table(spark, data_dir, "quick_forms").schema,
    )


def stream_lapsed_variants(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Variants unobserved for more than 90 days, from the observation table read as a stream."""
    out = streams.stream_lapsed_variants(
        spark, _stream_path(data_dir, "card_prices"), root or new_run_dir(spark, "stream_lapsed_variants")
    )
    if out is None:
        return spark.createDataFrame([], "unique_label string, last_date date, seen_again date")
    return out
