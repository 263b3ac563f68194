"""Clean a document corpus for language-model training, stage by stage.

Every stage reads what the one before it has written: documents of poor quality go, then passages
that repeat across documents, near duplicates, and documents that hold benchmark passages. The last
stage encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import decode_ids, encode_texts, rank_file
from ledgerlens.llm.contamination import contamination_report
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.quality import quality_scores, train_quality
from ledgerlens.llm.repeated_lines import remove_repeated_lines
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the quality labels scores below one half."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(read_table(spark, sf_dir, "documents"), labels)
    bad = quality_scores(docs, model).where("score < 0.5")
    return docs.join(bad, "doc_id", "left_anti").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; documents of such passages alone go."""
    found = remove_repeated_lines(docs).where("n_removed = 0 OR text <> ''")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicate_groups(docs).where("NOT kept")
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which ten consecutive words of a benchmark item stand."""
    hit = contamination_report(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return docs.join(hit, "doc_id", "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encoded = docs.select("doc_id", "text", encode_texts(F.col("text"), rank_file()).alias("ids"))
    decoded = decode_ids(F.col("ids"), rank_file())
    return encoded.select(
        "doc_id", "ids", F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"),
        (decoded == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written as Parquet and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
