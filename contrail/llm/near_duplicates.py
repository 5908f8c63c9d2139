"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

BagMinHash signatures: every shingle drives Poisson processes over its discretised weight
(count), one per weight range (0,1], (1,2], (2,4], (4,8] and so on. A point has a time, a
register and a weight level within the range; it counts if the shingle's weight reaches that
level. Each register keeps its earliest point, so two documents agree in a register with a
probability equal to their weighted Jaccard similarity. Large weights cost logarithmically
many processes, and points later than all registers are never drawn.

Registers are cut into bands. Documents that agree in a band share a bucket; each is compared
with centres of the bucket, exactly, on the whole shingle multisets. Links join into classes.
Texts whose buckets then still hold several classes are joined on their rarest shingles: two
texts can only be similar enough if they share one early enough in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shingles import mix, shingle_bag, text_slices, weighted_jaccard
from contrail.operators.components import connected_components
from contrail.session import fresh_dir

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
CENTRE_TURNS = 2  # they only save the join on rare shingles work; it finds every link that they leave
HELD_SHINGLES = 1 << 20  # of texts that a task keeps at hand while it compares pairs
SLOTS = 1 << 20  # counters of how common shingles are; shingles that share one only look more common


def _processes(bags: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Document, seed, range start, range width and weight of every process; ranges double in width."""
    doc = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    seed = np.concatenate([h for h, _ in bags])
    weight = np.concatenate([c for _, c in bags])
    parts, start, width = [], 0, 1
    while len(doc):
        parts.append((doc, mix(seed + np.uint64(start)), np.full(len(doc), start), np.full(len(doc), width), weight))
        start, width = start + width, max(1, start + width)
        more = weight > start
        doc, seed, weight = doc[more], seed[more], weight[more]
    return tuple(np.concatenate(x) for x in zip(*parts))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash registers, a row for each non-empty bag."""
    out = np.full((len(bags), REGISTERS), np.inf)
    total = np.array([c.sum() for _, c in bags])
    # All registers are almost surely taken by this time; the few documents left over get twice as long.
    limit = REGISTERS / total * (np.log(REGISTERS) + 4)
    todo = np.arange(len(bags))
    while len(todo):
        doc, state, start, width, weight = _processes([bags[i] for i in todo])
        time = np.zeros(len(doc))
        registers = np.full(len(todo) * REGISTERS, np.inf)
        until = limit[todo][doc]
        while len(doc):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            draw = mix(state)
            time = time - np.log1p(-(draw >> np.uint64(24)).astype(float) / 2.0 ** 40) / width
            live = time <= until
            doc, state, start, width, weight, time, until, draw = (
                x[live] for x in (doc, state, start, width, weight, time, until, draw))
            level = start + 1 + ((draw >> np.uint64(7)) & np.uint64(0x1FFFF)).astype("int64") * width // (1 << 17)
            hit = level <= weight
            np.minimum.at(registers, doc[hit] * REGISTERS + (draw[hit] & np.uint64(REGISTERS - 1)).astype("int64"),
                          time[hit])
        out[todo] = registers.reshape(-1, REGISTERS)
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        limit = limit * 2
    return out


def band_hashes(registers: np.ndarray) -> np.ndarray:
    bits = registers.view("uint64").reshape(len(registers), BANDS, ROWS)
    h = np.broadcast_to(np.arange(BANDS, dtype="uint64"), bits.shape[:2])
    for k in range(ROWS):
        h = mix(h + bits[:, :, k])
    return h.view("int64")


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bag hash and bands of each document that has words."""
    for batch in batches:
        for part in text_slices(batch["text"]):
            some = batch.iloc[part]
            bags = [shingle_bag(t) for t in some["text"]]
            full = np.array([len(h) > 0 for h, _ in bags])
            bags = [b for b in bags if len(b[0])]
            if bags:
                whole = [(mix(h) * mix(c.astype("uint64"))).sum().astype("int64") for h, c in bags]
                yield pd.DataFrame({"id": some["id"].to_numpy()[full], "bag": np.array(whole, dtype="int64"),
                                    "bands": list(band_hashes(signatures(bags)))})


def _similarity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bags: dict[str, tuple] = {}
        out, held = [], 0
        for a, b in zip(batch["text_a"], batch["text_b"]):
            if held > HELD_SHINGLES:
                bags, held = {}, 0
            for t in (a, b):
                if t not in bags:
                    bags[t] = shingle_bag(t)
                    held += len(bags[t][0])
            out.append(weighted_jaccard(bags[a], bags[b]))
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": out})


def candidate_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of a document and a centre of one of its buckets, if their classes differ.

    ``members`` has ``bucket``, ``id`` and ``class_id``. The two centres are the members with the
    least and greatest hash for the bucket and turn, found by an aggregate, so a bucket gives at
    most twice as many pairs as it has members and a text meets other centres in each bucket.
    """
    order = F.xxhash64("id", "bucket", F.lit(turn))
    member = F.struct("id", "class_id")
    centres = members.groupBy("bucket").agg(
        F.min_by(member, order).alias("first"), F.max_by(member, order).alias("last"),
        F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    met = members.join(centres.drop("low", "high"), "bucket") \
        .select("id", "class_id", F.explode(F.array("first", "last")).alias("centre"))
    return met.where("class_id != centre.class_id").select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _numbered(text: str) -> np.ndarray:
    """The shingle multiset as a set: a hash for each repeat of a shingle."""
    shingles, counts = shingle_bag(text)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(shingles, counts) + repeat.astype("uint64"))


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle, at least, by the shingle's slot."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SLOTS, dtype="int64")
        for batch in batches:
            for t in batch["text"]:
                np.add.at(seen, (_numbered(t) & np.uint64(SLOTS - 1)).astype("int64"), 1)
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slots, "n": seen[slots]})

    out = np.zeros(SLOTS, dtype="int64")
    found = texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def rare_shingle_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Every pair ``a`` < ``b`` of different classes that can have the similarity, from ``id``, ``class_id`` and ``text``.

    All texts order their shingles alike, rare ones first. What precedes the first shingle that
    two texts share is in one of them only, so its places bound how much they can share.
    """
    common = shingle_counts(texts)
    share = similarity / (1 + similarity)  # of both sizes together, what similar texts have in common

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                parts = []
                for key, group, text in batch.iloc[part][["id", "class_id", "text"]].itertuples(index=False):
                    h = _numbered(text)
                    n = common[(h & np.uint64(SLOTS - 1)).astype("int64")]
                    first = np.lexsort((h, n))[:len(h) - int(np.ceil(similarity * len(h) - 1e-6)) + 1]
                    at = np.flatnonzero(n[first] > 1)  # the others are in this text only
                    parts.append(pd.DataFrame({"shingle": h[first[at]].view("int64"), "id": key, "class_id": group,
                                               "size": len(h), "rest": len(h) - at}))
                yield pd.concat(parts)

    rows = texts.mapInPandas(rarest, "shingle long, id long, class_id long, size long, rest long")
    a, b = rows.alias("a"), rows.alias("b")
    possible = F.least("a.rest", "b.rest") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.class_id") != F.col("b.class_id")) & possible) \
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` (the least id of its class) and ``links`` for each document id.

    Documents belong to one class if a chain of texts with at least the given similarity
    connects them. Texts meet centres of their buckets first. Buckets of up to three texts are
    complete then; texts of larger ones that still hold several classes are compared with every
    text of another class that their rare shingles allow, so that no link between classes is left.
    ``links`` counts the verified links that built the classes. Equal texts are grouped first and
    not expanded into pairs. Texts without words are alone in their class. Rows without an id
    cannot be named in the result and are left out; rows that share an id count as one document.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    signed = stored(texts.where("text IS NOT NULL").mapInPandas(_sign, "id long, bag long, bands array<long>"), "signed")
    same = [F.col("bag"), F.col("bands")[0].alias("band")]
    distinct = signed.groupBy(*same).agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"))
    rows = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "bucket"), "members")
    compared = stored(texts.join(members.select("id").distinct(), "id"), "compared")

    links = spark.createDataFrame([], "a long, b long")
    classes = spark.createDataFrame([], "node long, root long")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(classes.withColumnRenamed("node", "id"), "id", "left") \
            .withColumn("class_id", F.coalesce("root", "id")).drop("root")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        sides = (pairs.join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        found = sides.mapInPandas(_similarity, "a long, b long, similarity double")
        return stored(found.where(F.col("similarity") >= similarity).select("a", "b").distinct(), name)

    def joined(new: DataFrame) -> DataFrame:
        return connected_components(classes.select(F.col("root").alias("a"), F.col("node").alias("b")).union(new))

    for turn in range(CENTRE_TURNS):
        now = placed(members if turn == 0 else members.where("size > 3"))
        new = verified(candidate_pairs(now, turn), f"links-{turn}")
        links, classes = links.union(new), joined(new)
    large = placed(members.where("size > 3"))
    mixed = large.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    open_ids = large.join(mixed, "bucket").select("id").distinct()
    rest = stored(placed(compared.join(open_ids, "id")), "open")
    new = verified(rare_shingle_pairs(rest, similarity), "links-rest")
    links, classes = links.union(new), joined(new)

    copies = signed.select("id", *same).join(distinct.select("bag", "band", F.col("id").alias("node")), ["bag", "band"])
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    named = copies.join(classes, "node", "left").join(degree, "node", "left").groupBy("id").agg(
        F.min(F.coalesce("root", "node")).alias("class_id"), F.max("links").alias("links"))
    return texts.select("id").distinct().join(named, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
