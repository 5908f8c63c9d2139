"""Token ids of documents in seekable compressed files.

A file holds one zstandard frame per document (more for one of over ``FRAME_IDS``
ids), then a skippable frame listing the documents, then the seek table of the
zstandard seekable format: compressed size, plain size and checksum of each frame.
A reader takes the two tables from the file's end and decompresses only the
frames of the documents it wants. Ids are little-endian unsigned 32-bit integers.

Tasks write under names that no other attempt uses, and the manifest, a Parquet
table that Spark commits, names the files that count. A task that runs again after
a lost executor leaves at most an unlisted file behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import load_tokenizer_json, worker_encoder

FRAME_IDS = 1 << 24
SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS_PRESENT = 0x80
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<u8")])
FRAME = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
MANIFEST = "part long, file string, n_docs long, n_tokens long"


def _checksum(data) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _frames_of(n_tokens: int) -> int:
    return max(1, -(-n_tokens // FRAME_IDS))


class TokenFileWriter:
    def __init__(self, stream):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.documents: list[tuple] = []
        self.frames: list[tuple] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n = len(ids) // 4
        for k in range(_frames_of(n)):
            part = memoryview(ids)[4 * k * FRAME_IDS:4 * (k + 1) * FRAME_IDS]
            packed = self.compressor.compress(part)
            self.stream.write(packed)
            self.frames.append((len(packed), len(part), _checksum(part)))
        self.documents.append((doc_id or 0, doc_id is not None, n))
        self.n_tokens += n

    def finish(self) -> None:
        listing = np.array(self.documents, dtype=DOCUMENT).tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(listing)) + listing)
        table = np.array(self.frames, dtype=FRAME).tobytes()
        footer = struct.pack("<IBI", len(self.frames), CHECKSUMS_PRESENT, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9) + table + footer)


class TokenFileReader:
    """Random access to one token file; ``documents`` and ``frames`` are its two tables."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n_frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        table_at = size - 9 - n_frames * FRAME.itemsize
        self.frames = np.frombuffer(self._at(table_at, n_frames * FRAME.itemsize), dtype=FRAME)
        self.frame_start = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype="int64")])
        listing_at = int(self.frame_start[-1]) + 8
        self.documents = np.frombuffer(self._at(listing_at, table_at - 8 - listing_at), dtype=DOCUMENT)
        n_tokens = self.documents["n_tokens"].astype("int64")
        self.token_start = np.concatenate([[0], np.cumsum(n_tokens)])
        self.first_frame = np.concatenate([[0], np.cumsum(np.maximum(1, -(-n_tokens // FRAME_IDS)))])
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(length)

    def ids(self, k: int) -> bytes:
        """Ids of the k-th document; only its own frames are read and decompressed."""
        parts = []
        for f in range(int(self.first_frame[k]), int(self.first_frame[k + 1])):
            packed = self._at(int(self.frame_start[f]), int(self.frames["packed"][f]))
            part = self.decompressor.decompress(packed, max_output_size=int(self.frames["plain"][f])) if packed else b""
            if _checksum(part) != self.frames["checksum"][f]:
                raise ValueError(f"frame {f} is damaged")
            parts.append(part)
        return parts[0] if len(parts) == 1 else b"".join(parts)


def _filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, in_id_order: bool = True,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids below ``path`` (a new, shared folder).

    Returns the manifest: one row per file with its place in the order, documents and
    tokens. With ``in_id_order`` the files and the documents in them ascend by id (null
    ids first, equal ids by text); otherwise documents keep the order in which they are
    read and nothing is shuffled. Null and empty texts have the end id alone.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if in_id_order:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids.zst"
        filesystem, folder = _filesystem(path)
        writer = None
        for batch in batches:
            if writer is None:
                filesystem.create_dir(folder, recursive=True)
                encoder = worker_encoder(tokenizer_json)
                writer = TokenFileWriter(filesystem.open_output_stream(f"{folder}/{name}", compression=None))
            known = batch["doc_id"].notna()
            for doc_id, has_id, ids in zip(batch["doc_id"], known, encoder.encode_texts(batch["text"])):
                writer.add(int(doc_id) if has_id else None, ids + end)
        if writer is not None:
            writer.finish()
            writer.stream.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_docs": [len(writer.documents)],
                                "n_tokens": [writer.n_tokens]})

    # Ids travel as text so that a null id does not turn a batch's 64-bit ids into floats.
    rows.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, MANIFEST) \
        .write.parquet(f"{path.rstrip('/')}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per file, with ``start``: the tokens of all files before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(MANIFEST).parquet(f"{path.rstrip('/')}/manifest")
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def map_token_files(spark: SparkSession, path: str, rows_of, schema: str) -> DataFrame:
    """Apply ``rows_of(reader, start)``, which yields data frames, to each file in a task of its own."""
    manifest = read_manifest(spark, path)
    n_files = manifest.count()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = _filesystem(path)
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                with filesystem.open_input_file(f"{folder}/{file}") as source:
                    yield from rows_of(TokenFileReader(source), int(start))

    return manifest.repartition(max(1, n_files)).mapInPandas(read, schema)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    With ``doc_ids`` only those documents are decompressed.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), dtype="int64")

    def rows_of(reader: TokenFileReader, start: int) -> Iterator[pd.DataFrame]:
        found = reader.documents
        picks = np.arange(len(found))
        if wanted is not None:
            picks = picks[np.isin(found["doc_id"], wanted) & (found["has_id"] == 1)]
        for i in range(0, len(picks), 500):
            some = picks[i:i + 500]
            ids = pd.Series(found["doc_id"][some], dtype="Int64").mask(found["has_id"][some] == 0)
            yield pd.DataFrame({"doc_id": ids, "start": start + reader.token_start[some],
                                "n_tokens": found["n_tokens"][some].astype("int64"),
                                "ids": [reader.ids(int(k)) for k in some]})

    return map_token_files(spark, path, rows_of, "doc_id long, start long, n_tokens long, ids binary")
