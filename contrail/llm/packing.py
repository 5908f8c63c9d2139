"""Pack documents into fixed-length training sequences by concatenating and cutting.

First pass: every partition encodes its documents and records its token total.
Prefix sums over the totals give each partition its place in one long stream of ids.
Second pass: each partition cuts its part of the stream at multiples of the sequence
length. A document that crosses a cut, or a sequence that crosses two partitions, shows
as pieces with the same ``sequence_id`` and adjoining offsets. Only the last sequence
is short, so padding never exceeds one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.token_files import TokenFileReader, map_token_files, write_token_files

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, length: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids; ``path`` is a new, shared folder for the ids.

    ``start`` counts the document's ids before the piece and ``offset`` the sequence's.
    Every id of every document, its end id included, lies in exactly one piece. Null and
    empty texts have the end id alone; a null id stays null; an empty table gives no piece.
    """
    write_token_files(docs, path, tokenizer_file, end_id, in_id_order=False, id_col=id_col, text_col=text_col)

    def rows_of(reader: TokenFileReader, start: int) -> Iterator[pd.DataFrame]:
        for first in range(0, len(reader.documents), 500):
            rows = []
            for k in range(first, min(first + 500, len(reader.documents))):
                ids, at = reader.ids(k), start + int(reader.token_start[k])
                n, done = len(ids) // 4, 0
                doc = reader.documents[k]
                doc_id = int(doc["doc_id"]) if doc["has_id"] else None
                while done < n:
                    sequence, offset = divmod(at + done, length)
                    take = min(length - offset, n - done)
                    rows.append((doc_id, done, take, n, sequence, offset, ids[4 * done:4 * (done + take)]))
                    done += take
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return map_token_files(docs.sparkSession, path, rows_of, PIECE)


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Join pieces to whole sequences: ``sequence_id``, ``ids`` (binary, padded to ``length``), ``n_tokens``."""
    pad = np.array([pad_id], dtype="<u4").tobytes().hex()
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    padding = F.repeat(F.lit(pad), (F.lit(length) - F.col("n_tokens")).cast("int"))
    ids = F.unhex(F.concat(F.array_join(F.transform("parts", lambda p: p["ids"]), ""), padding))
    return joined.select("sequence_id", ids.alias("ids"), "n_tokens")
