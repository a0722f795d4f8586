"""Groups spelling variants: words of a corpus that lie one edit apart.

An edit inserts, deletes or replaces one character. Two words that are one edit apart agree before and
after the edited place, so words are dealt out by what surrounds one half of them, and only
words that agree there are compared. Each such list is sorted and scanned once: a word's edit matrix has one row for every character
read so far, and words that share a prefix (their LCP with the word before) share its rows.
Only the three cells around the diagonal can be one edit or less; where all three are more, the scan
skips every word with that prefix.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import shuffle_partitions

MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near word that occurs at least this many times as often.
DOMINANCE = 2
LETTERS = "A-Za-zÀ-ÿ"
# Lists of more words are cut finer.
LIST_WORDS = 2_000
# Rows that a task scans at a time.
BLOCK_ROWS = 5_000
_KEY = ["size", "start", "stop", "before", "after"]


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the whole texts and how often they occur: ``word, n``.

    A word is a maximal run of Latin letters with A to Z in lower case. Each task counts its own words first.
    """
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
    frequent = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return frequent.where(F.col("n") >= min_count)


def _lists(words: DataFrame) -> DataFrame:
    """One row for every list that a word belongs to, lists being named by ``_KEY``.

    ``size`` is the length of a pair's shorter word. The edit lies in its characters from ``start`` to before ``stop``;
    ``before`` and ``after`` surround them and are the same in all words of a list. ``middle`` is what a word has between.
    """
    sized = words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")).where("size > 0")
    half = F.ceil(F.col("size") / 2).cast("int")
    parts = F.array(F.struct(F.lit(0).alias("start"), half.alias("stop")), F.struct(half.alias("start"), F.col("size").alias("stop")))
    return _surrounded(sized.select("word", "n", "size", F.explode(parts).alias("part")).where("part.start < part.stop"))


def _surrounded(parts: DataFrame) -> DataFrame:
    return parts.select("word", "n", "size", "part.*").selectExpr(
        "word", "n", "size", "start", "stop",
        "substring(word, 1, start) AS before",
        "right(word, size - stop) AS after",
        "substring(word, start + 1, length(word) - start - size + stop) AS middle",
    )


def _halved(lists: DataFrame) -> DataFrame:
    """The same words in lists that leave half as many characters open."""
    half = F.ceil((F.col("start") + F.col("stop")) / 2).cast("int")
    parts = F.array(F.struct("start", half.alias("stop")), F.struct(half.alias("start"), "stop"))
    return _surrounded(lists.select("word", "n", "size", F.explode(parts).alias("part")))


def _bounded_lists(words: DataFrame, list_words: int) -> DataFrame:
    """All lists, with long ones cut finer until they are short or leave a single character open."""
    done, open_lists = None, _lists(words)
    while True:
        long = open_lists.groupBy(*_KEY).count().where(F.col("count") > list_words).where("stop - start > 1").checkpoint()
        if long.isEmpty():
            return open_lists if done is None else done.union(open_lists)
        short = open_lists.join(long, _KEY, "left_anti").select(open_lists.columns)
        done = short if done is None else done.union(short)
        open_lists = _halved(open_lists.join(long, _KEY, "left_semi").select(open_lists.columns)).checkpoint()


def near_pairs(middles: list[str], lists: np.ndarray, widths: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one list whose words are exactly one edit apart, in both directions.

    Rows are sorted by list and middle. ``widths`` tells how many characters a row's list leaves open, ``last`` whether they
    end the shorter word. A pair counts only in the list that holds its first difference.
    """
    count = len(middles)
    lengths = np.array([len(m) for m in middles], dtype=np.int64)
    # Two characters that equal nothing follow each word, so the band may reach past its end.
    padded = "".join(m + "\0\0" for m in middles)
    chars = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    begins = np.cumsum(lengths + 2) - lengths - 2
    # At first the rows of one list share one prefix, the empty one, and every row of the list is looked for.
    edges = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1))
    sizes = np.diff(np.append(edges, count))
    prefix = np.repeat(np.arange(len(edges)), sizes)
    query = np.arange(count)
    at = prefix.copy()
    low, even, high = np.full(count, 2), np.zeros(count, dtype=np.int64), np.ones(count, dtype=np.int64)
    common = np.zeros(count, dtype=np.int64)
    active = np.arange(count)
    found = []
    depth = 0
    while len(active) and len(query):
        # Words that end here: compare the cell where the other word ends, too.
        ended = np.full(prefix.max() + 1, -1)
        ending = lengths[active] == depth
        ended[prefix[ending]] = active[ending]
        other = ended[at]
        ahead = lengths[query] - depth
        edits = np.select([ahead == -1, ahead == 0, ahead == 1], [low, even, high], 2)
        hit = (other >= 0) & (edits == 1) & (last[query] | (common < widths[query]))
        hit &= (lengths[query] == widths[query]) | (lengths[other] == widths[query])
        found.append((query[hit], other[hit]))
        # Read one more character of every longer word; a new prefix begins where it or the prefix before changes.
        longer = ~ending
        active, parent = active[longer], prefix[longer]
        if not len(active):
            break
        read = chars[begins[active] + depth]
        new = np.concatenate(([True], (parent[1:] != parent[:-1]) | (read[1:] != read[:-1])))
        prefix = np.cumsum(new) - 1
        parents, letters = parent[new], read[new]
        # Every query that is still close to a prefix meets each of the prefix's continuations.
        first = np.searchsorted(parents, at)
        branches = np.searchsorted(parents, at, side="right") - first
        row = np.repeat(np.arange(len(at)), branches)
        at = np.repeat(first - np.cumsum(branches) + branches, branches) + np.arange(len(row))
        query, letter = query[row], letters[at]
        place = begins[query] + depth
        end = begins[query] + lengths[query]
        differs = lambda shift: chars[np.clip(place + shift, begins[query], end)] != letter
        low_new = np.minimum(low[row] + differs(-1), even[row] + 1)
        even_new = np.minimum(np.minimum(even[row] + differs(0), high[row] + 1), low_new + 1)
        high_new = np.minimum(high[row] + differs(1), even_new + 1)
        depth += 1
        common = np.where(even_new == 0, depth, common[row])
        close = np.minimum(np.minimum(low_new, even_new), high_new) <= 1
        query, at, common = query[close], at[close], common[close]
        low, even, high = low_new[close], even_new[close], high_new[close]
    queries, others = zip(*found) if found else ((), ())
    return np.concatenate(queries or [active]), np.concatenate(others or [active])


def _scan(table: pa.Table) -> pa.RecordBatch:
    """For each word with near words in these lists: how many, and the most frequent of them."""
    words, n = table["word"].combine_chunks(), table["n"].to_numpy()
    keys = [table[name].combine_chunks().dictionary_encode().indices.to_numpy() for name in _KEY]
    lists = np.concatenate(([0], np.cumsum(np.any([k[1:] != k[:-1] for k in keys], axis=0))))
    size, start, stop = (table[name].to_numpy() for name in ("size", "start", "stop"))
    query, other = near_pairs(table["middle"].to_pylist(), lists, stop - start, stop == size)
    rank = np.empty(len(words), dtype=np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], query))
    query, other = query[order], other[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [
            words.take(pa.array(query[first])),
            pa.array(np.diff(np.append(first, len(query))), pa.int64()),
            pa.array(n[other[first]], pa.int64()),
            words.take(pa.array(other[first])),
        ],
        ["word", "near", "form_n", "form"],
    )


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """Every word that has near words: ``word, n_near``, and the most frequent near word ``form`` with its count ``form_n``.

    ``words`` holds distinct words and their counts ``n``. Of equally frequent near words the first in code-point order is taken.
    """

    def scan(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            # The last list may go on in the next batch.
            tail = [table[name][-1] for name in _KEY]
            same = np.logical_and.reduce([pc.equal(table[name], value).to_numpy() for name, value in zip(_KEY, tail)])
            cut = rows - int(same.sum())
            if cut:
                yield _scan(table.slice(0, cut))
            held, rows = table.slice(cut).to_batches(), rows - cut
        if rows:
            yield _scan(pa.Table.from_batches(held))

    lists = _bounded_lists(words, list_words)
    sorted_lists = lists.repartition(shuffle_partitions(words.sparkSession), *_KEY).sortWithinPartitions(*_KEY, "middle")
    found = sorted_lists.mapInArrow(scan, "word string, near long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", "best.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word that has one: ``word, root``.

    Each pass doubles the length of the chains that are followed. A form is more frequent than its word, so chains end.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        links = longer.select("word", "root")
        if longer.where("further IS NOT NULL").isEmpty():
            return links


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: float = DOMINANCE
) -> DataFrame:
    """Every frequent word of ``docs.text`` with its usual form: ``word, n, n_near, form, form_n, root``.

    ``n`` counts the word, ``n_near`` the other words one edit away. ``form`` is the most frequent of these
    if it occurs at least ``dominance`` (over 1) times as often, else null; ``root`` is reached by following forms, and is
    the word itself where it has none. Other columns are ignored. Null and empty texts have no words, repeated
    rows count each time, and a table without frequent words gives no rows.
    """
    words = count_words(docs, min_length, min_count).checkpoint()
    joined = words.join(near_words(words), "word", "left")
    strong = F.col("form_n") >= dominance * F.col("n")
    known = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("form")).alias("form"),
        F.when(strong, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
