"""Judges page addresses by rules and by a list of blocked addresses.

The list can be far larger than a task's memory. A blocked Bloom filter of its
canonical addresses, never larger than a fixed size, goes to every task and lets
almost all unlisted pages pass at once. Only possible hits are shuffled, to an
exact join with the list that removes the filter's false positives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# One key sets a bit in each of the eight 64-bit words of one block.
WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page: host, path without a final slash, and query.

    Scheme, fragment and ``utm_`` parameters do not count. Null without a host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    host = url_host(url)
    return F.when(
        host != "",
        F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")),
    )


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null.

    A rule ``(host, path, verdict)`` fits its host and all subdomains when the path
    starts with the rule's. Rules are configuration; long lists belong in the blocked table.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        result = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, result).otherwise(found)
    return found


def build_filter(keys: DataFrame, count: int) -> np.ndarray:
    """Blocked Bloom filter over the hashes ``h`` and ``bits`` of ``count`` keys, as rows of eight words."""
    blocks = min(max(1, count * BITS_PER_KEY // 512), MAX_FILTER_BYTES // 64)
    word = F.explode(F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)))
    words = (
        keys.select(F.pmod("h", F.lit(blocks)).alias("block"), "bits", word.alias("word"))
        .select("block", "word", F.expr("shiftleft(1L, cast((bits >> (6 * word)) & 63 AS int))").alias("mask"))
        .groupBy("block", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()
    )
    table = np.zeros((blocks, WORDS_PER_BLOCK), dtype=np.uint64)
    table[words["block"].to_numpy(), words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, h: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; false is certain."""
    shifts = np.arange(WORDS_PER_BLOCK, dtype=np.int64) * 6
    masks = np.uint64(1) << ((bits[:, None] >> shifts) & 63).astype(np.uint64)
    return ((table[h % len(table)] & masks) == masks).all(axis=1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """Verdict on every page: ``page_id, host, path, rule, verdict``.

    ``pages`` needs ``page_id`` and ``url``, ``blocked`` needs ``url``; other columns
    are ignored. The longest fitting rule decides; where none fits, a page is
    blocked when its canonical address is in ``blocked`` and allowed otherwise.
    Addresses that are null or have no ``://`` have an empty host and path and
    are allowed. Repeated pages give repeated rows; repeated or null list
    entries change nothing.
    """
    listed = (
        blocked.select(canonical_url(blocked["url"]).alias("listed"))
        .where("listed IS NOT NULL")
        .distinct()
        .checkpoint()
    )
    hashes = lambda c: (F.xxhash64(c).alias("h"), F.xxhash64(c, F.lit("bits")).alias("bits"))
    table = pages.sparkSession.sparkContext.broadcast(build_filter(listed.select(*hashes("listed")), listed.count()))

    @F.arrow_udf("boolean")
    def possible(h: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array(may_contain(table.value, h.to_numpy(), bits.to_numpy()))

    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("address"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("hit", F.col("match").isNull() & F.col("address").isNotNull() & possible(*hashes("address")))
    result = ["page_id", "host", "path", "match.rule"]
    passed = judged.where("NOT hit").select(*result, F.coalesce("match.verdict", F.lit(ALLOW)).alias("verdict"))
    checked = judged.where("hit").join(listed, F.col("address") == F.col("listed"), "left")
    return passed.union(
        checked.select(*result, F.when(F.col("listed").isNotNull(), BLOCK).otherwise(ALLOW).alias("verdict"))
    )
