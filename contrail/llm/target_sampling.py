"""Draw documents that resemble a target set, by hashed n-gram importance weights.

Both corpora are counted in hash buckets of their word n-grams. A bucket's gain is the log ratio
of its smoothed shares in the target and in the documents; a document's weight is its mean gain.
Gumbel noise from a hash of the id turns the largest scores into a weighted draw without
replacement that comes out the same on every run.

Texts are processed by Arrow kernels, a slice of a batch at a time: lower case, split, flatten and
dictionary-encode give word indices; shifted indices give n-grams, of which only distinct ones are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_dir

# What separates words once A-Z are lower-cased: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8 << 20


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of a text column of about ``SLICE_BYTES`` each, one text at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="int64")
    first = 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, before + SLICE_BYTES, side="right")))
        yield texts.slice(first, end - first)
        first = end


def ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram of 1 to ``longest`` words, and the number of words of each text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    words, text = words.filter(real).dictionary_encode(), text.filter(real).to_numpy()
    spelled = [w.encode() for w in words.dictionary.to_pylist()]
    index = words.indices.to_numpy().astype("int64")
    # crc32 continues from a prefix, so a longer n-gram is hashed from the one that it extends.
    crc = [zlib.crc32(w) for w in spelled]
    gram, start = index, np.arange(len(index))
    texts_of, found = [text], [np.array(crc, dtype="int64")[gram] if len(gram) else gram]
    for n in range(1, longest):
        inside = start + n < len(index)
        inside[inside] = text[start[inside]] == text[start[inside] + n]
        start, gram = start[inside], gram[inside]
        pairs, gram = np.unique(gram * len(spelled) + index[start + n], return_inverse=True)
        crc = [zlib.crc32(b" " + spelled[p % len(spelled)], crc[p // len(spelled)]) for p in pairs.tolist()]
        texts_of.append(text[start])
        found.append(np.array(crc, dtype="int64")[gram] if len(gram) else gram)
    return np.concatenate(texts_of), np.concatenate(found) % buckets, np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Occurrences of n-grams in each bucket, over all rows of the one text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype="int64")
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += np.bincount(ngram_buckets(part, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype="int64")
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out[rows["bucket"].to_numpy(dtype="int64")] = rows["n"].to_numpy(dtype="int64")
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's smoothed share to the documents' in each bucket, in thousandths, rounded down."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype="int64")


def noise(seed: int, key: Column) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20,
                     longest: int = 1, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document row.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those of the highest
    scores, equal ones by the smaller id; ``rank`` counts them from 1 and is null for all others.
    Null and empty texts have no features and weight 0; an empty table gives no rows, an empty
    target equal shares. Repeated rows are ranked one by one, and null ids share one noise value.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts, longest, buckets),
                         bucket_counts(target.select(F.col(text_col).alias("text")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in _slices(batch.column(1)):
                text, bucket, words = ngram_buckets(part, longest, buckets)
                order = np.argsort(text, kind="stable")
                n = np.bincount(text, minlength=len(part))
                sums = np.zeros(len(part), dtype="int64")
                if len(text):
                    sums[n > 0] = np.add.reduceat(gains.take(bucket[order]), (np.cumsum(n) - n)[n > 0])
                parts.append((n, words, sums // np.maximum(n, 1)))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, "int64")] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["doc_id", "n_features", "words", "weight"])

    path = fresh_dir(spark, "target-weights")
    weighed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(weigh, "doc_id long, n_features long, words long, weight long")
    weighed.withColumn("score", F.col("weight") + noise(seed, F.col("doc_id"))).write.parquet(path)
    rows = spark.read.parquet(path)

    # Scores are whole thousandths within a fixed range, so their histogram is small for any number of documents.
    eligible = F.col("words") >= least_words
    histogram = sorted(rows.where(eligible).groupBy("score").count().collect(), reverse=True)
    drawn = percent * sum(n for _, n in histogram) // 100
    before, starts = 0, []
    for score, n in histogram:
        if before >= drawn:
            break
        starts.append((score, before))
        before += n
    lowest = starts[-1][0] if starts else math.inf
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())) + F.col("before")
    top = rows.where(eligible & (F.col("score") >= lowest)) \
        .join(F.broadcast(spark.createDataFrame(starts, "score long, before long")), "score") \
        .withColumn("rank", F.when(place <= drawn, place).cast("long"))
    rest = rows.where(~eligible | (F.col("score") < lowest)).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return top.select(*columns).union(rest.select(*columns))
