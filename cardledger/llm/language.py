"""Language identification in two steps: first the family, then the language within it.

Families, and the languages inside each, are told apart by one-versus-one linear
support vector machines over hashed letter trigrams. Closely related languages
thus get their own boundary, which looks only at what separates them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# The classifier learns from about this many documents of each language, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 400
FEATURES = 4096
_BLOCK = 1 << 20

# Language codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "malayic": "id jv ms su",
}


def family_of(lang: str) -> str:
    return next((family for family, codes in FAMILIES.items() if lang in codes.split()), lang)


def _trigrams(text: str) -> np.ndarray:
    """Feature number of every byte trigram around a letter; digits and signs read as spaces."""
    letters = np.full(256, 32, dtype=np.uint32)
    letters[97:123] = np.arange(97, 123)
    letters[128:] = np.arange(128, 256)
    codes = letters[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    mixed = (codes[:-2] * np.uint32(961) + codes[1:-1]) * np.uint32(961) + codes[2:]
    mixed = (mixed * np.uint32(2654435761)) >> np.uint32(20)
    return mixed[codes[1:-1] != 32]


def _blocks(text: str):
    """The text in stretches, so that a very long one needs no more memory than a short one."""
    return (text[i : i + _BLOCK] for i in range(0, len(text), _BLOCK))


def _frequencies(text: Column) -> Column:
    """Share of each feature in a text, in percent."""

    @F.arrow_udf("array<float>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            counts = sum((np.bincount(_trigrams(part), minlength=FEATURES) for part in _blocks(text)), np.zeros(FEATURES))
            rows.append((100 * counts / max(1, counts.sum())).astype(np.float32))
        return pa.array(rows, pa.list_(pa.float32()))

    return run(text)


@dataclass
class LanguageModel:
    """Weights of each one-versus-one machine; ``duels`` maps a pair of names to its column."""

    families: dict[str, list[str]]
    duels: dict[tuple[str, str], int]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence of one text of letters."""
        total, count = np.zeros(len(self.bias)), 0
        for part in _blocks(text):
            features = _trigrams(part)
            total += self.weights[features].sum(axis=0)
            count += len(features)
        margins = 100 * total / max(1, count) + self.bias
        family, sure = self._winner(sorted(self.families), margins)
        lang, surer = self._winner(self.families[family], margins)
        return lang, sure * surer

    def _winner(self, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name that wins most duels, and how clearly it wins its closest one."""
        chance = {name: [] for name in names}
        for a, b in combinations(names, 2):
            p = 1 / (1 + np.exp(-2 * np.clip(margins[self.duels[a, b]], -20, 20)))
            chance[a].append(1 - p)
            chance[b].append(p)
        best = max(names, key=lambda n: (sum(p > 0.5 for p in chance[n]), sum(chance[n])))
        return best, float(min(chance[best], default=1.0))


def _label_counts(usable: DataFrame) -> dict[str, int]:
    """How many documents each language has; every one of them is learned."""
    return {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}


def train(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits the machines on ``doc_id, text, lang``; None without labelled text.

    Every language is learned, from a bounded sample of its documents. The number of machines
    grows with the square of the number of families. Rows with a null in any of the three columns, or without a letter, are not learned from.
    """
    usable = labelled.select("doc_id", "text", "lang").where(
        F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    counts = _label_counts(usable)
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_per_language / n))))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = (
        usable.where(chosen)
        .select("lang", array_to_vector(_frequencies(F.col("text"))).alias("features"))
        .repartition(4)
        .checkpoint()
    )
    families = defaultdict(list)
    for lang in sorted(counts):
        families[family_of(lang)].append(lang)
    duels, columns, bias = {}, [], []
    contests = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    contests += [(a, b, [a], [b]) for langs in families.values() for a, b in combinations(langs, 2)]
    for a, b, left, right in contests:
        rows = sample.where(F.col("lang").isin(left + right))
        fitted = LinearSVC(maxIter=20, regParam=0.001, standardization=False, aggregationDepth=2).fit(
            rows.select("features", F.col("lang").isin(right).cast("double").alias("label"))
        )
        duels[a, b] = len(columns)
        columns.append(fitted.coefficients.toArray())
        bias.append(fitted.intercept)
    weights = np.array(columns, dtype=np.float32).reshape(-1, FEATURES).T.copy()
    return LanguageModel(dict(families), duels, weights, np.array(bias))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` of a whole text; ``und`` and 0 where it is null or has no letter."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        found = [
            model.predict(text) if known else (UNDETERMINED, 0.0) for text, known in zip(texts.to_pylist(), lettered)
        ]
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Otherwise the optimizer would predict twice where a filter and a column both use the result.
    return run.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. The classifier learns from the
    labelled documents outside the held-out quarter; a prediction looks at the
    text alone. Null texts and texts without a letter are ``und`` with score 0,
    as is everything when no document has a label. Each row, repeated or not,
    gives one result.
    """
    model = train(docs.where(~held_out(docs["doc_id"])))
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), predict(docs["text"], model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def keep_identified(docs: DataFrame, excluded: Collection[str] = ()) -> DataFrame:
    """``docs`` whose text has a language that is not ``excluded``; documents without a label get the predicted one in ``lang``.

    Null texts and those without a letter have no language. Without labelled text no language has a name,
    but every text with a letter still has one.
    """
    model = train(docs.where(~held_out(docs["doc_id"])))
    if model is None:
        return docs.where(_has_letter(docs["text"]))
    judged = docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("row"), predict(docs["text"], model)["lang"].alias("found"))
    kept = judged.where(~F.col("found").isin(UNDETERMINED, *excluded))
    return kept.select(
        *(F.coalesce("row.lang", "found").alias("lang") if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns)
    )
