"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tokens import load_tokenizer_json, worker_counter


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text as the tokenizers library gives them; null and empty texts have 0."""
    tokenizer_json = load_tokenizer_json(tokenizer_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = worker_counter(tokenizer_json)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One pass without a shuffle. Columns of these names are replaced; all others and
    every row, repeated ones included, are kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumn("n_tokens", token_count(text, tokenizer_file))
    return out.withColumns({"n_bytes": F.octet_length(text).cast("long"), "over_limit": F.col("n_tokens") > limit})
