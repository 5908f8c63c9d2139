"""Find personal data in texts by weak supervision.

Fixed patterns find e-mail and IP addresses, card and phone numbers; those spans always stand.
Looser patterns propose further candidates: spelt-out addresses, phone numbers without a country
code and credentials. Three labelers vote on every candidate: its exact shape (regular
expressions), known names and prefixes (gazetteers) and the words before it (context).
Expectation-maximisation estimates from the votes of all documents how reliable each labeler
is, and the resulting soft labels train a logistic classifier that decides on the candidates.

Texts are only scanned by column expressions. What leaves Spark is a table of how often each
combination of votes and features occurs, whose size depends on neither texts nor documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import with_computed

KINDS = ("email", "ip", "card", "phone", "key")
BLOCK = 1024  # characters
LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("proposal", "digits", "length", "cue", "edges")

# Possessive quantifiers and look-behinds keep the leftmost matches and spare the regex engine
# from retrying inside a run, so scans stay linear on long runs.
FIXED = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "key": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?![0-9]++(?![A-Za-z_+/=-]))[A-Za-z0-9_+/=-]{16,}+",
}
# A text without a match of the first expression has none of the second; it is much cheaper.
MAY_HOLD = {"email": "@", "phone": "+"}

SHAPE = {
    "email": r"^[A-Za-z0-9._%+-]+(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9 .()\[\]-]+[A-Za-z]{2,}$",
    "ip": r"^(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
    "card": r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})?(?:[ .-]?[0-9]{2,4}){2,4}$",
    "key": r"^(?=.*[0-9])(?=.*[A-Za-z]).{16,}$",
}
GAZETTEER = {  # common top-level domains; public first octets; issuers' prefixes; country codes; token prefixes
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|eu|us|ca)$",
    "ip": r"^(?!0\.|10\.|127\.|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01])\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "key": r"^(?:AKIA|ASIA|ghp_|gho_|ghs_|sk-|xoxb-|xoxp-|eyJ|AIza)",
}
CUES = {  # in the 24 characters before the candidate
    "email": r"(?i)(?:e-?mail|mail|contact|write to|reach)[^A-Za-z]*$",
    "ip": r"(?i)(?:\bip|address|host|server|from)[^A-Za-z]*$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|pay)[^A-Za-z]*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|cell)[^A-Za-z]*$",
    "key": r"(?i)(?:password|passwd|pwd|token|secret|api[_ -]?key|access[_ -]?key)[^A-Za-z]*$",
}
AGAINST = r"(?i)(?:version|isbn|order|invoice|ticket|release|commit|sha|md5|uuid|https?:[^ ]*)[^A-Za-z]*$"


SPAN = "struct<kind:string,start:bigint,end:bigint,fixed:boolean,value:string,before:string,after:string>"
BLOCK = 256


def _placed(rows: Column) -> Column:
    """Spans with character offsets from one pattern's matches and the gaps before them.

    Offsets add up in blocks, so that a text with very many matches stays cheap.
    """
    def step(acc: Column, r: Column) -> Column:
        start = acc["at"] + F.length(r["gap"])
        end = start + F.length(r["value"])
        span = F.struct(r["kind"].alias("kind"), start.alias("start"), end.alias("end"), r["fixed"].alias("fixed"),
                        r["value"].alias("value"), F.right(r["gap"], F.lit(24)).alias("before"),
                        F.left(r["after"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def shifted(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

    def join(acc: Column, b: Column) -> Column:
        return F.struct((acc["at"] + b["at"]).alias("at"),
                        F.concat(acc["out"], F.array(shifted(b["out"], acc["at"]))).alias("out"))

    def empty(kind: str) -> Column:
        return F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("out"))

    starts = F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda s: F.aggregate(F.slice(rows, s, F.lit(BLOCK)), empty(f"array<{SPAN}>"), step))
    return F.aggregate(blocks, empty(f"array<array<{SPAN}>>"), join, lambda acc: F.flatten(acc["out"]))


def _with_matches(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add all leftmost matches of each pattern. Texts without a digit or an at sign are not searched."""
    t, none = F.col(text), F.array().cast("array<string>")
    patterns = [(k, p, True) for k, p in FIXED.items()] + [(k, p, False) for k, p in PROPOSALS.items()]
    df = with_computed(df, {"_may": t.rlike(r"[0-9@]|[\[(]at[\])]")})
    cut = {}
    for n, (kind, pattern, fixed) in enumerate(patterns):
        possible = F.col("_may") & t.contains(MAY_HOLD[kind]) if fixed and kind in MAY_HOLD else F.col("_may")
        cut[f"_gaps{n}"] = F.when(possible, F.split(t, pattern, -1)).otherwise(none)
        cut[f"_found{n}"] = F.when(possible, F.regexp_extract_all(t, F.lit(pattern), F.lit(0))).otherwise(none)
    df = with_computed(df, cut)
    rows = {}
    for n, (kind, _, fixed) in enumerate(patterns):
        gaps, found = f"_gaps{n}", f"_found{n}"
        rows[f"_rows{n}"] = F.arrays_zip(
            F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), F.col(found).alias("value"),
            F.slice(gaps, F.lit(2), F.size(found)).alias("after"),
            F.array_repeat(F.lit(kind), F.size(found)).alias("kind"),
            F.array_repeat(F.lit(fixed), F.size(found)).alias("fixed"))
    df = with_computed(df, rows).drop("_may", *cut)
    return with_computed(df, {name: F.concat(*[_placed(F.col(r)) for r in rows])}).drop(*rows)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum must end in 0."""
    def add(acc: Column, d: Column) -> Column:
        n = d.cast("int") * F.when(acc["double"], 2).otherwise(1)
        return F.struct((acc["sum"] + n - F.when(n > 9, 9).otherwise(0)).alias("sum"), (~acc["double"]).alias("double"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double"))
    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    return F.aggregate(each, start, add, lambda acc: acc["sum"] % 10 == 0)


def _valid(span: Column) -> Column:
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    n = F.length(_digits(span["value"]))
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
            .when(span["kind"] == "card", F.when(n.between(13, 19), _luhn(_digits(span["value"]))).otherwise(False))
            .when(span["kind"] == "phone", n.between(9, 15)).otherwise(True))


def _of_kind(span: Column, patterns: dict[str, str], value: Column) -> Column:
    out = F.when(span["kind"] == KINDS[0], value.rlike(patterns[KINDS[0]]))
    for k in KINDS[1:]:
        out = out.when(span["kind"] == k, value.rlike(patterns[k]))
    return out


def _judged(span: Column) -> Column:
    """The span with each labeler's vote (1 for, 0 against, null abstains) and its features as text."""
    cue, against = _of_kind(span, CUES, span["before"]), span["before"].rlike(AGAINST)
    digits = F.length(_digits(span["value"]))
    known = _of_kind(span, GAZETTEER, span["value"])
    mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")
    values = {
        "proposal": F.concat_ws(" ", span["kind"], F.when(span["fixed"], "fixed").otherwise("loose")),
        "digits": F.when(digits == 0, "none").when(digits * 2 > F.length(span["value"]), "most").otherwise("some"),
        "length": F.concat(span["kind"], F.when(F.length(span["value"]) < 20, " short").otherwise(" long"),
                           F.when(mixed, " mixed").otherwise("")),
        "cue": F.when(against, "against").when(cue, "for").otherwise("none"),
        "edges": F.concat(F.when(span["before"].rlike(r"[\w/]$"), "tied").otherwise("free"),
                          F.when(known, " known").otherwise("")),
    }
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    span["fixed"].alias("fixed"),
                    _of_kind(span, SHAPE, span["value"]).cast("int").alias("shape"),
                    F.when(known, 1).when(span["kind"].isin("ip", "card"), 0).alias("gazetteer"),
                    F.when(against, 0).when(cue, 1).alias("context"),
                    *[v.alias(k) for k, v in values.items()])


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``candidates``: valid fixed spans, then proposals that overlap none of them, with votes and features."""
    df = _with_matches(with_computed(docs, {"_text": F.coalesce(text_col, F.lit(""))}), "_text", "_spans")
    df = with_computed(df, {"_fixed": F.filter("_spans", lambda s: s["fixed"] & _valid(s)),
                            "_loose": F.filter("_spans", lambda s: ~s["fixed"])})
    free = F.filter("_loose", lambda p: ~F.exists("_fixed", lambda f: (f["start"] < p["end"]) & (p["start"] < f["end"])))
    df = with_computed(df, {"candidates": F.transform(F.concat("_fixed", free), _judged)})
    return df.drop("_text", "_spans", "_fixed", "_loose")


@dataclass
class SpanModel:
    """Weights of the classifier's features, and what the votes revealed about the labelers."""

    weights: dict[str, float] = field(default_factory=dict)
    reliability: dict[str, tuple[float, float]] = field(default_factory=dict)  # P(vote for | personal), P(vote for | not)


def estimate_labels(votes: list[tuple], counts: list[int], steps: int = 50) -> tuple[list[float], SpanModel]:
    """Expectation-maximisation over vote patterns: the chance that each is personal data."""
    rates = [[0.8, 0.2] for _ in LABELERS]
    prior, soft = 0.5, [0.5] * len(votes)
    for _ in range(steps):
        for r, pattern in enumerate(votes):
            yes, no = prior, 1 - prior
            for vote, (if_yes, if_no) in zip(pattern, rates):
                if vote is not None:
                    yes *= if_yes if vote else 1 - if_yes
                    no *= if_no if vote else 1 - if_no
            soft[r] = yes / (yes + no)
        total = sum(counts)
        prior = min(0.95, max(0.05, sum(p * n for p, n in zip(soft, counts)) / total))
        for k in range(len(LABELERS)):
            cast = [(v[k], p, n) for v, p, n in zip(votes, soft, counts) if v[k] is not None]
            for side in (0, 1):
                weight = [(p if side == 0 else 1 - p) * n for _, p, n in cast]
                good = sum(w for w, (v, _, _) in zip(weight, cast) if v)
                # Two imaginary votes each way keep the labelers better than chance on few data.
                rates[k][side] = (good + (8 if side == 0 else 2)) / (sum(weight) + 10)
    return soft, SpanModel(reliability={name: tuple(r) for name, r in zip(LABELERS, rates)})


def fit_span_model(docs: DataFrame, text_col: str = "text", steps: int = 300) -> SpanModel:
    """Estimate labels from the votes on all candidates and train the classifier on them."""
    keys = [*LABELERS, *FEATURES]
    rows = with_candidates(docs.select(text_col), text_col).select(F.inline("candidates")).groupBy(*keys).count().collect()
    if not rows:
        return SpanModel()
    counts = [r["count"] for r in rows]
    soft, model = estimate_labels([tuple(r[k] for k in LABELERS) for r in rows], counts)
    active = [[f"{k}={r[k]}" for k in FEATURES] for r in rows]
    weights = dict.fromkeys((f for fs in active for f in fs), 0.0)
    scale = [math.sqrt(n) for n in counts]  # common patterns count more, without drowning rare ones
    total = sum(scale)
    for _ in range(steps):
        slope = dict.fromkeys(weights, 0.0)
        for fs, p, n in zip(active, soft, scale):
            error = 1 / (1 + math.exp(-sum(weights[f] for f in fs))) - p
            for f in fs:
                slope[f] += error * n / total
        for f, g in slope.items():
            weights[f] -= 2.0 * (g + 0.0005 * weights[f])
    model.weights = weights
    return model


def with_personal_data(docs: DataFrame, model: SpanModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``: structs of ``kind``, ``start``, ``end`` and ``fixed``, by kind and then place.

    Offsets count characters, the end exclusive. Spans of the fixed patterns always stand; proposals
    stand if the classifier gives them at least ``threshold``. Null and empty texts have none.
    """
    known = F.create_map(*[F.lit(x) for f, w in model.weights.items() for x in (f, float(w))]) if model.weights \
        else F.create_map(F.lit(""), F.lit(0.0))

    def stands(s: Column) -> Column:
        total = sum((F.coalesce(known[F.concat(F.lit(f"{k}="), s[k])], F.lit(0.0)) for k in FEATURES), F.lit(0.0))
        return s["fixed"] | (total > math.log(threshold / (1 - threshold)))

    order = F.array(*[F.lit(k) for k in KINDS])
    df = with_computed(with_candidates(docs, text_col), {"candidates": F.filter("candidates", stands)})
    spans = F.sort_array(F.transform("candidates", lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["fixed"].alias("fixed"))))
    return df.withColumn("personal_data", F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["fixed"].alias("fixed")))).drop("candidates")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace every span of personal data by its kind in angle brackets, as in ``<email>``.

    Other columns stay. Overlapping spans are replaced as one, named after the first.
    """
    own = {c: f"_own_{c}" for c in docs.columns}  # so that no column's name matters below
    rows = docs.select(*[F.col(c).alias(name) for c, name in own.items() if c != text_col], F.col(text_col).alias("_text_in"))
    df = with_personal_data(rows, model, text_col="_text_in")
    places = F.sort_array(F.transform("personal_data", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    df = with_computed(df, {"_places": places})
    # Characters are counted from the start of a text, so long texts are cut into blocks once.
    df = with_computed(df, {"_blocks": F.when(F.size("_places") > 0, F.regexp_extract_all("_text_in", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))})

    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK)
        near = F.array_join(F.slice("_blocks", (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int")), "")
        return F.substring(near, (start - first * BLOCK + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    def add(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = between(acc["at"], F.greatest(s["start"], acc["at"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, F.concat(
            acc["done"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))).otherwise(acc["done"]).alias("done"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("done"))
    text = F.aggregate("_places", start, add, lambda acc: F.concat(
        F.array_join(acc["done"], ""), between(acc["at"], F.length("_text_in").cast("long"))))
    changed = F.when(F.size("_places") > 0, text).otherwise(F.col("_text_in"))
    return df.select(*[(changed if c == text_col else F.col(name)).alias(c) for c, name in own.items()])
