"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over character 4-grams. The models
are stored together as sorted arrays of n-gram hashes with one column of log
probabilities per language. A text goes to the language with the lowest cross-entropy
per character; a calibrated limit on that entropy marks texts that fit no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
BITS = 12  # bits per character in an n-gram hash
UNDETERMINED = "und"


def _character_codes() -> np.ndarray:
    """Code of each character: 0 for all but letters and marks; letters below U+0800 keep their number,
    later ones are hashed to the range above it."""
    points = np.arange(0x110000, dtype="uint32")
    codes = np.where(points < 0x800, points, 0x800 + (points * np.uint32(2654435761) >> np.uint32(21)) % 0x800)
    letters = np.fromiter((chr(p).isalpha() or 0x300 <= p < 0x370 for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, codes, 0).astype("uint64")


_codes: list[np.ndarray] = []


def ngram_hashes(text: str, order: int = ORDER) -> np.ndarray:
    """Hash of the ``order`` characters that end at each character of the folded text.

    Runs of anything but letters count as one gap, and the text begins and ends with one.
    """
    if not _codes:
        _codes.append(_character_codes())
    points = np.frombuffer(text.lower().encode("utf-32-le", errors="replace"), dtype="<u4")
    c = np.concatenate([[np.uint64(0)], _codes[0][points], [np.uint64(0)]])
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
    padded = np.concatenate([np.zeros(order - 1, dtype="uint64"), c])
    out = np.zeros(len(c), dtype="uint64")
    for k in range(order):
        out = (out << np.uint64(BITS)) | padded[k:k + len(c)]
    return out[1:]


def _suffix(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes & np.uint64((1 << BITS * order) - 1)


@dataclass
class Level:
    """The n-grams of one order: sorted hashes, and the log probability in each language."""

    grams: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: dict[int, Level]
    entropy_limit: np.ndarray  # per language, for the rejection of foreign texts
    sharpness: float = 12.0

    def log_prob(self, hashes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character after the others, a column per language."""
        if order == 0:
            return np.full((len(hashes), len(self.languages)), -np.log(1 << BITS))
        level = self.levels[order]
        at = np.minimum(np.searchsorted(level.grams, hashes), len(level.grams) - 1)
        out = level.log_prob[at]
        missed = np.flatnonzero(level.grams[at] != hashes)
        if len(missed):
            rest = hashes[missed]
            context = rest >> np.uint64(BITS)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            backoff = np.where((level.contexts[at] == context)[:, None], level.log_backoff[at], 0.0)
            out[missed] = backoff + self.log_prob(_suffix(rest, order - 1), order - 1)
        return out

    def cross_entropy(self, text: str) -> np.ndarray:
        """Nats per character in each language."""
        grams, counts = np.unique(ngram_hashes(text), return_counts=True)
        return -(counts @ self.log_prob(grams)) / counts.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its posterior share, and whether the text fits it within the calibrated limit."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        h = self.cross_entropy(text)
        best = int(np.argmin(h))
        weights = np.exp(-self.sharpness * (h - h[best]))
        return self.languages[best], float(1 / weights.sum()), bool(h[best] <= self.entropy_limit[best])


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys (sorted) with the sum of each language's values."""
    distinct, group = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(distinct), values.shape[1]))
    np.add.at(sums, group, values)
    return distinct, sums


def build_models(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Kneser-Ney models from counts of the highest order (n-grams by languages).

    Lower orders count the distinct characters seen before an n-gram instead of its
    occurrences. One discount per order and language is estimated from n-grams seen
    once and twice.
    """
    models = LanguageModels(languages, {}, np.full(len(languages), np.inf))
    by_order = {ORDER: _totals(grams, counts)}
    for order in range(ORDER - 1, 0, -1):
        above, seen = by_order[order + 1]
        by_order[order] = _totals(_suffix(above, order), (seen > 0).astype(float))
    for order in range(1, ORDER + 1):
        keys, c = by_order[order]
        once, twice = (c == 1).sum(0), (c == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, total = _totals(keys >> np.uint64(BITS), c)
        _, kinds = _totals(keys >> np.uint64(BITS), (c > 0).astype(float))
        share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        at = np.searchsorted(contexts, keys >> np.uint64(BITS))
        lower = np.exp(models.log_prob(_suffix(keys, order - 1), order - 1))
        p = np.maximum(c - discount, 0) / np.maximum(total[at], 1) + share[at] * lower
        models.levels[order] = Level(keys, np.log(p), contexts, np.log(share))
    return models


def fit_language_models(docs: DataFrame, texts_per_language: int = 2000, id_col: str = "doc_id",
                        text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Learn from about ``texts_per_language`` whole texts of each language (hash-sampled by id).

    Rows without text or language teach nothing. Three quarters of the sample give the
    n-gram counts, which Spark adds up, and one quarter the entropy limits: the level
    that one text in a thousand of the language would exceed under a normal spread.
    Without any labelled text there are no languages and every prediction is ``und``.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], {}, np.zeros(0))
    # A text is drawn when its id's hash falls below the share that its language needs.
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).withColumn(
        "fit", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)) != 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([ngram_hashes(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    def table(rows: DataFrame) -> pd.DataFrame:
        return rows.select("lang", "text").mapInPandas(count, "lang string, gram long, n long") \
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()

    n = table(sample.where("fit"))
    if n.empty:
        n = table(sample)
    if n.empty:
        n = table(labelled)
    counts = np.zeros((len(n), len(languages)))
    counts[np.arange(len(n)), np.searchsorted(languages, n["lang"])] = n["n"]
    models = build_models(languages, n["gram"].to_numpy().astype("uint64"), counts)

    def entropies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            h = [models.cross_entropy(t)[languages.index(k)] for k, t in zip(batch["lang"], batch["text"])]
            yield pd.DataFrame({"lang": batch["lang"], "h": h})

    held = sample.where(~F.col("fit")).select("lang", "text").mapInPandas(entropies, "lang string, h double")
    for r in held.groupBy("lang").agg(F.mean("h").alias("mean"), F.stddev_pop("h").alias("spread")).collect():
        models.entropy_limit[languages.index(r["lang"])] = r["mean"] + 3.1 * r["spread"] + 0.05
    return models


def predict_language(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Add the struct ``language`` of ``lang``, ``score`` (0 to 1) and ``accepted`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. ``accepted`` is false
    where the text fits even its best language worse than the calibrated limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return docs.withColumn("language", predict(F.col(text_col)))
