"""Document fingerprints from closed syncmers.

A window of ``WINDOW`` words is an anchor if its smallest word hash lies at one of its edges.
This depends on the window alone, so an edit changes only the anchors that it touches, and equal
passages have equal anchors wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.words import with_computed

WINDOW = 3


def _word_codes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _anchor(codes: str, i: Column) -> Column:
    """32-bit hash of the window at word ``i`` if it is an anchor, else null."""
    words = [F.get(codes, i + k) for k in range(WINDOW)]
    return F.when(F.least(words[0], words[-1]) <= F.least(*words), F.hash(*words))


def _places(codes: str) -> Column:
    return F.when(F.size(codes) >= WINDOW, F.sequence(F.lit(0), F.size(codes) - WINDOW)).otherwise(F.array().cast("array<int>"))


def with_anchors(docs: DataFrame, text_col: str = "text", name: str = "anchors") -> DataFrame:
    """Add the anchors of each whole text in text order, as structs of word ``position`` and ``anchor``.

    A text of fewer than ``WINDOW`` words is one anchor; one without words has none.
    """
    coded = with_computed(docs, {"_codes": _word_codes(F.col(text_col))})
    found = F.transform(_places("_codes"), lambda i: F.struct(i.alias("position"), _anchor("_codes", i).alias("anchor")))
    short = F.array(F.struct(F.lit(0).alias("position"), F.hash("_codes").alias("anchor")))
    anchors = F.when(F.size("_codes").between(1, WINDOW - 1), short).otherwise(
        F.filter(found, lambda a: a["anchor"].isNotNull()))
    return with_computed(coded, {name: anchors}).drop("_codes")


def with_steps(docs: DataFrame, text_col: str = "text", name: str = "steps") -> DataFrame:
    """Add all anchors of each whole text in text order, each with its distance in words from the one before.

    A step is one number, the distance above the anchor's 32 bits. Distances add up to the positions,
    and an edit elsewhere in the text leaves them alone.
    """
    def step(a: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_anchors", i - 1)["position"], F.lit(0))
        return F.shiftleft((a["position"] - before).cast("long"), 32).bitwiseOR(a["anchor"].cast("long").bitwiseAND(0xFFFFFFFF))

    found = with_anchors(docs, text_col, "_anchors")
    return with_computed(found, {name: F.transform("_anchors", step)}).drop("_anchors")


def with_numbered(docs: DataFrame, steps: str, name: str) -> DataFrame:
    """Add the steps as a set that keeps repeats: the second and later ones of a step are hashed with their number."""
    df = with_computed(docs, {"_sorted": F.sort_array(steps)})
    places = F.when(F.size("_sorted") > F.size(F.array_distinct("_sorted")), F.sequence(F.lit(0), F.size("_sorted") - 1))
    df = with_computed(df, {"_starts": F.filter(places, lambda i: (i == 0) | (F.get("_sorted", i) != F.get("_sorted", i - 1)))})

    def run(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("_starts", k + 1), F.size("_sorted"))
        value = F.get("_sorted", start)
        return F.transform(F.sequence(start, end - 1), lambda i: F.when(i == start, value).otherwise(F.xxhash64(value, i - start)))

    numbered = F.coalesce(F.flatten(F.transform("_starts", run)), F.col("_sorted"))
    return with_computed(df, {name: numbered}).drop("_sorted", "_starts")


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two texts' numbered steps; 1 for two texts without anchors."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def as_text(steps: str) -> Column:
    """Steps as text, nine hexadecimal digits each: the distance and the anchor."""
    return F.array_join(F.transform(F.col(steps), lambda x: F.lpad(F.hex(x), 9, "0")), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", ids: DataFrame | None = None) -> DataFrame:
    """Add ``next_<column>`` from the document with the next id; the last takes them from the first.

    Ids are cut into as many ranges as there are shuffle partitions, and the first document of
    each range is also sent to the range before it, so a task sees one range and one document
    more. Equal ids are ordered by ``columns``. Rows without an id have no next document.
    ``ids`` is a frame with the same ids that is cheaper to read, such as the table that
    ``docs`` was computed from.
    """
    ids = docs if ids is None else ids
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    i = F.col(id_col)
    steps = [k / ranges for k in range(ranges)]
    cuts = ids.agg(F.percentile_approx(id_col, steps, 100 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    spread = F.pmod(F.xxhash64(*columns), F.lit(ranges)).cast("int")
    known_range = F.size(F.filter(bounds, lambda c: c <= i))
    in_range = F.when(i.isNull(), -1 - spread).otherwise(known_range)
    heads = ids.where(i.isNotNull()).groupBy(known_range.alias("r")).agg(F.min(id_col).alias("head")).orderBy("r").collect()
    before = F.lit(None).cast("int")
    if heads:
        pairs = zip(heads, [heads[-1], *heads[:-1]])
        before = F.create_map(*[F.lit(x) for head, last in pairs for x in (head["head"], last["r"])])[i]
    places = F.array(F.struct(in_range.alias("_range"), F.lit(False).alias("_ahead")),
                     F.struct(before.alias("_range"), F.lit(True).alias("_ahead")))
    placed = docs.select("*", F.inline(places)).where(~F.col("_ahead") | F.col("_range").isNotNull())
    following = Window.partitionBy("_range").orderBy("_ahead", id_col, *columns)
    return placed.withColumns({f"next_{c}": F.when(i.isNotNull(), F.lead(c).over(following)) for c in columns}) \
        .where(~F.col("_ahead")).drop("_range", "_ahead")
