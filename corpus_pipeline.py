"""From raw documents to packed training sequences, in five stages.

Each stage works on every document its predecessor kept and returns the
documents with all their columns; the last returns the packed pieces with their
token ids, ready for training.  Every row is judged by itself, so missing and
repeated ids do no harm.  Empty tables pass through, and null or empty texts
count as documents without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm import decontamination, packing, secrets, simhash, toxicity
from edupanel.llm.staging import free_name, remove_tables, stage, written_tables
from edupanel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return docs.where(model.column("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group, one row: that with the smallest id, null ids last."""
    row = free_name(docs, "row")
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = simhash.near_duplicate_groups(rows.select(key.alias("key"), "text"), id_col="key")
    copies = groups.where("key.row != component_id.row").select(F.col("key.row").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("passages") > 0)
    id_, hash_ = free_name(docs, "id"), free_name(docs, "hash")
    gone = found.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_))
    return docs.join(gone, same, "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the value of every secret masked."""
    columns = docs.columns
    masked = docs.withColumn("text", secrets.learn_formats(docs).redacted("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents: their token ids and places in training sequences."""
    return packing.pack(docs, packing.word_tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next reads it.

    What a stage wrote on its way, and the result it read, are removed as soon
    as its own result is stored; only the last result stays.
    """
    docs, read = read_table(spark, sf_dir, "documents"), []
    for name, step in STAGES:
        with written_tables() as written:
            docs = stage(step(spark, docs, sf_dir), name)
        *used, result = written
        remove_tables(spark, read + used)
        read = [result]
    return docs
