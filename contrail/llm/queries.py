"""Corpus queries, each ``(spark, folder) -> DataFrame`` over the folder's ``documents`` and companion tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import find_leaks
from contrail.llm.fingerprints import as_text, likeness, with_next, with_numbered, with_steps
from contrail.llm.language import fit_language_models, predict_language
from contrail.llm.licences import find_licences
from contrail.llm.personal_data import KINDS, fit_span_model, with_personal_data
from contrail.llm.near_duplicates import duplicate_classes
from contrail.llm.packing import pack_documents
from contrail.llm.target_sampling import draw_like_target
from contrail.llm.token_counts import count_tokens
from contrail.llm.token_files import read_documents, write_token_files
from contrail.llm.url_filter import judge_pages
from contrail.session import fresh_dir
from contrail.sources.tables import read_table

END_ID = 2
PAGE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _id_remainder(folds: int):
    """crc32 of the id as text, modulo ``folds``: splits documents into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, from models learnt on four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = fit_language_models(docs.where(_id_remainder(5) != 0))
    return predict_language(docs.select("doc_id", "text"), models).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted")


def write_and_read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in id order and describe each from what is read back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, word_tokenizer(), END_ID)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, word_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row per piece of a document."""
    pieces = pack_documents(read_table(spark, folder, "documents"), fresh_dir(spark, "packing"),
                            word_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def licence_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, with its place and likeness to the template."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs).select("doc_id", F.inline("licences"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts and number of links for each document."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word for word or with some words replaced."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def edit_stable_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy whose second half comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    for text in ("text", "next_text", "edited"):
        docs = with_numbered(with_steps(docs, text, f"{text}_steps"), f"{text}_steps", f"{text}_set")
    return docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text("text_steps").alias("fingerprint"), as_text("edited_steps").alias("edited_fingerprint"),
                       likeness("text_set", "edited_set").alias("near_edited"), likeness("text_set", "next_text_set").alias("near_next"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document.

    ``base_sha256`` digests the spans of the fixed patterns, ``spans`` lists all of them as
    kind:start:end in characters.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(docs, fit_span_model(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("personal_data", lambda s: s["fixed"])
    counts = [number(k).alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document for resembling the benchmark texts, and the rank of those drawn."""
    return draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of each page."""
    return judge_pages(read_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")
