"""Words of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_list(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null texts and texts without any."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later expressions may use many times, also per array element.

    The optimiser copies a plain projection into each use; it leaves a generator's output
    alone, so these are computed once a row.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
