"""Find licence texts and notices in documents.

Passages are compared with public templates by the Dice coefficient over word bigrams of
the normalised text. A passage can reach the limit only if its size is within fixed bounds
of the template's and it holds enough of the template's bigrams, so most templates are
ruled out by counting before any passage is compared.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.licence_templates import TEMPLATES

WORD = re.compile(r"\w+")
FOUND = "array<struct<licence:string, likeness:double, start:long, end:long>>"


class LicenceMatcher:
    def __init__(self, templates: Iterable[tuple[str, str]], limit: float = 0.8):
        self.limit = limit
        self.templates = []
        self.having: dict[tuple[str, str], list[int]] = {}
        for name, text in templates:
            words = WORD.findall(text.lower())
            bigrams = Counter(zip(words, words[1:]))
            size = sum(bigrams.values())
            # 2m / (n + size) >= limit with m <= min(n, size) bounds the passage size n and the matches m.
            least = math.ceil(limit * size / (2 - limit) - 1e-9)
            most = math.floor(size * (2 - limit) / limit + 1e-9)
            for b in bigrams:
                self.having.setdefault(b, []).append(len(self.templates))
            self.templates.append((name, bigrams, size, least, most))

    def _passages(self, t: int, at: np.ndarray, bigrams: list) -> Iterator[tuple[float, int, int]]:
        """Likeness and first and last bigram of passages like template ``t``.

        Each start gives its best passage and the shorter ones that were best up to their end.
        """
        _, wanted, size, least, most = self.templates[t]
        if len(at) < least:
            return
        starts = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] < most)
        for i in starts.tolist():
            used: Counter = Counter()
            matched, best = 0, 0.0
            for j in at[i:].tolist():
                n = j - int(at[i]) + 1
                if n > most:
                    break
                b = bigrams[j]
                if used[b] < wanted[b]:
                    used[b] += 1
                    matched += 1
                    likeness = 2 * matched / (n + size)
                    if likeness >= self.limit and likeness > best:
                        best = likeness
                        yield likeness, int(at[i]), j

    def _copies(self, t: int, at: np.ndarray, bigrams: list) -> list[tuple[float, int, int]]:
        """The passages without common words that are most like template ``t`` taken together.

        A passage from the middle of one copy to the middle of the next can be more alike than
        either, so choosing the most alike one first would lose a copy. Likeness counts from a
        point at which two passages at the limit are worth less than one whole copy.
        """
        least_worth = (3 * self.limit - 1) / 2
        ends, totals, chosen = [-2], [0.0], [None]  # best choice up to each end, and its last passage with what precedes it
        for passage in sorted(self._passages(t, at, bigrams), key=lambda p: (p[2], p[1])):
            likeness, first, last = passage
            before = bisect_right(ends, first - 2) - 1
            total = totals[before] + likeness - least_worth
            if total > totals[-1] + 1e-12:
                ends.append(last)
                totals.append(total)
                chosen.append((passage, chosen[before]))
        out, rest = [], chosen[-1]
        while rest:
            passage, rest = rest
            out.append(passage)
        return out

    def find(self, text: str | None) -> list[dict]:
        """Passages in text order, as character offsets; of overlapping ones the most alike stays."""
        words = WORD.findall((text or "").lower())
        bigrams = list(zip(words, words[1:]))
        hits: dict[int, list[int]] = {}
        for i, b in enumerate(bigrams):
            for t in self.having.get(b, ()):
                hits.setdefault(t, []).append(i)
        found = [(likeness, -first, last, self.templates[t][0])
                 for t, at in hits.items() for likeness, first, last in self._copies(t, np.array(at), bigrams)]
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        if len(spans) != len(words):  # lower case can split a word at an added combining mark
            spans = [m.span() for m in WORD.finditer(text.lower())]
        taken = np.zeros(len(words), dtype=bool)
        out = []
        for likeness, first, last, name in sorted(found, reverse=True):
            if not taken[-first:last + 2].any():
                taken[-first:last + 2] = True
                out.append({"licence": name, "likeness": likeness, "start": spans[-first][0], "end": spans[last + 1][1]})
        return sorted(out, key=lambda x: x["start"])


@lru_cache(maxsize=4)
def _matcher(templates: tuple[tuple[str, str], ...], limit: float) -> LicenceMatcher:
    return LicenceMatcher(templates, limit)


def find_licences(docs: DataFrame, limit: float = 0.8, text_col: str = "text",
                  templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Add ``licences``: the licence passages of each whole text, each with its likeness of at least ``limit``.

    ``start`` and ``end`` are character offsets, the end exclusive. Null, empty and
    licence-free texts get an empty array. One pass without a shuffle.
    """
    listed = tuple((name, text) for name, texts in templates.items() for text in texts)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = _matcher(listed, limit)
        for texts in batches:
            yield pd.Series([matcher.find(t) for t in texts])

    return docs.withColumn("licences", find(F.col(text_col)))
