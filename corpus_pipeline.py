"""Prepare a document table for language-model training.

Each stage takes the documents that the stage before it kept; all but the last return the same
columns. ``run`` writes every stage's result to the shared folder and reads it back, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import without_leaks
from contrail.llm.near_duplicates import duplicate_classes
from contrail.llm.packing import pack_documents
from contrail.llm.personal_data import fit_span_model, redact
from contrail.llm.quality import KEEP_SCORE, score_quality
from contrail.llm.queries import END_ID, quality_model, word_tokenizer
from contrail.session import fresh_dir
from contrail.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the cut learnt from the labelled documents."""
    model = quality_model(spark, sf_dir, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return score_quality(docs, model).where(F.col("score") >= KEEP_SCORE).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the least id.

    Rows are numbered and stored first, so missing, shared and repeated ids do no harm. A text
    without words is a copy of the very same text only.
    """
    path = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = duplicate_classes(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "class_id")
    has_words = F.col("text").rlike(r"[^\t-\r ]")
    keys = [F.when(has_words, F.col("class_id")).alias("class"), F.when(~has_words, F.col("text")).alias("blank")]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id", "text").join(classes, "_row").groupBy(*keys).agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return redact(docs, fit_span_model(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents as pieces of sequences of 4,096."""
    return pack_documents(docs, fresh_dir(spark, "packing"), word_tokenizer(), END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
