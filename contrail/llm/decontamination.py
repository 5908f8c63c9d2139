"""Find benchmark passages in training documents, also with words replaced.

Spaced seeds: fixed masks over eight words hash three word pairs and ignore the words between
them, so a replaced word does not hide a passage. Equal hashes of benchmark and document windows are hits; around
each hit the two texts are compared word by word. A text too short for a window has one hash, of all its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import with_computed, word_list

MASKS = ((0, 3, 6), (0, 2, 5), (0, 4, 6))  # where the word pairs of each mask begin: 11011011, 1111011, 11001111
SPAN = 8
MARGIN = 4  # words compared on either side of a hit
CHUNK = 1000  # windows of a document handled together, which bounds the rows of very long texts
BLOCK_SEEDS = 2_000_000  # seeds in one broadcast block, about 60 MB


# Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def _codes(text: Column) -> Column:
    return F.transform(word_list(F.regexp_replace(text, f"([{UNSPACED}])", " $1 ")), lambda w: F.xxhash64(w))


def _with_seeds(texts: DataFrame, codes: str) -> DataFrame:
    """Add ``seeds``: the hashes of all windows under each mask, window by window; one for a shorter text."""
    following = F.slice(codes, F.lit(2), F.size(codes))
    paired = with_computed(texts, {"pairs": F.zip_with(codes, following, lambda a, b: F.xxhash64(a, b))})

    def at(i: Column) -> Column:
        return F.array(*[F.xxhash64(*[F.get("pairs", i + k) for k in mask]) for mask in MASKS])

    last = F.size("pairs") - SPAN
    seeds = F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), last), at))) \
        .when(F.size(codes) > 0, F.array(F.xxhash64(codes)))
    return with_computed(paired, {"seeds": seeds}).drop("pairs")


def _chunks(texts: DataFrame) -> DataFrame:
    """Cut ``codes`` into overlapping runs; every window lies in one with its full margins.

    ``at`` is the run's first word and ``ends`` whether the text ends with it.
    """
    length = CHUNK + SPAN + 2 * MARGIN - 1
    starts = F.sequence(F.lit(0), F.greatest(F.size("codes") - SPAN - 2 * MARGIN, F.lit(0)), F.lit(CHUNK))
    runs = texts.select("*", F.explode(starts).alias("at"))
    return runs.withColumns({"ends": F.col("at") + length >= F.size("codes"),
                             "codes": F.slice("codes", F.col("at") + 1, F.lit(length))})


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage: ``overlap``, ``doc_word`` and ``item_word``.

    A passage is a window with up to ``MARGIN`` words on either side in which at least the
    given share of words agree in place; the best one is reported. An item of fewer than
    ``SPAN`` words is only found where it is the whole document. Texts without words never
    match. Rows that share an id,
    null included, are reported together. The benchmark is broadcast in blocks of at most
    ``BLOCK_SEEDS`` seeds, one pass over the documents each, so its size has no limit.
    """
    items = with_computed(benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("t"))
                          .where("t IS NOT NULL"), {"item_codes": _codes(F.col("t"))}).drop("t")
    items = items.where(F.size("item_codes") > 0)
    n_seeds = items.agg(F.sum(F.greatest(F.size("item_codes") - SPAN + 1, F.lit(1)) * len(MASKS))).first()[0] or 0
    blocks = max(1, -(-n_seeds // BLOCK_SEEDS))
    texts = with_computed(docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("t")),
                          {"codes": _codes(F.col("t"))}).drop("t")
    windows = _with_seeds(_chunks(texts), "codes").select(
        id_col, "at", "ends", "codes", F.posexplode("seeds").alias("doc_at", "seed"))

    def leaks_of(block: DataFrame) -> DataFrame:
        seeds = _with_seeds(block, "item_codes").select(
            "item_id", "item_codes", F.posexplode("seeds").alias("item_at", "seed"))
        hits = windows.join(F.broadcast(seeds), "seed").withColumns(
            {"doc": F.expr(f"int(doc_at div {len(MASKS)})"), "item": F.expr(f"int(item_at div {len(MASKS)})")})
        doc, item = F.col("doc"), F.col("item")
        before = F.least(doc, item, F.lit(MARGIN))
        after = F.least(F.size("codes") - doc, F.size("item_codes") - item, F.lit(SPAN + MARGIN))
        same = F.zip_with(F.slice("codes", doc - before + 1, before + after),
                          F.slice("item_codes", item - before + 1, before + after), lambda a, b: (a == b).cast("int"))
        share = F.aggregate(same, F.lit(0), lambda n, x: n + x) / (before + after)
        # Margins end early only where the text does, not where a run is cut.
        whole = ((doc >= MARGIN) | (F.col("at") == 0)) & ((doc + SPAN + MARGIN <= F.size("codes")) | F.col("ends"))
        # Computed apart, the comparison stays out of the join's condition and sees hits only.
        return with_computed(hits, {"overlap": F.when(whole, share)}).select(
            id_col, "item_id", "overlap", (F.col("at") + doc).alias("doc_word"), item.alias("item_word"))

    if blocks == 1:
        found = leaks_of(items)
    else:
        found = reduce(DataFrame.union, [leaks_of(items.where(F.pmod(F.xxhash64("item_id", "item_codes"), F.lit(blocks)) == k))
                                         for k in range(blocks)])
    best = F.max(F.struct("overlap", (-F.col("doc_word")).alias("d"), (-F.col("item_word")).alias("i")))
    return found.where(F.col("overlap") >= overlap).groupBy(id_col, "item_id").agg(best.alias("best")).select(
        id_col, "item_id", "best.overlap", (-F.col("best.d")).alias("doc_word"), (-F.col("best.i")).alias("item_word"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept.

    Documents are matched by their text's digest, so null and repeated ids do no harm.
    """
    digest = F.md5(F.col(text_col))
    leaks = find_leaks(docs.select(digest.alias("digest"), F.col(text_col).alias("text")), benchmark, id_col="digest")
    leaks = leaks.select("digest").distinct()
    return docs.join(leaks, digest == leaks["digest"], "left_anti")
