"""From raw documents to sampled training pieces, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is stored and read again as the next stage's ``docs``. All but the last return
the columns of ``docs``; the mixture adds the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.line_dedup import remove_repeated_lines
from parity.llm.mixing import mixed
from parity.llm.ngram_join import drop_near_duplicates
from parity.llm.pieces import default_model_path
from parity.llm.quality_rules import keep_quality_documents
from parity.llm.sampled_pieces import encode_pieces
from parity.llm.words import WORD
from parity.plans.tables import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_quality_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that repeat earlier ones, and their new lengths; documents left without any word go."""
    cut = remove_repeated_lines(docs, removed="lines cut").where((F.col("lines cut") == 0) | F.col("text").rlike(WORD))
    length = F.when(F.col("lines cut") == 0, F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies: five-word shingles, similarity 0.8."""
    return drop_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, repeated for each ``epoch`` that reads them."""
    return mixed(docs)


def sampled_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each text, from a segmentation sampled anew for each epoch."""
    return encode_pieces(docs, default_model_path(), F.concat_ws("/", *[c for c in ("doc_id", "epoch") if c in docs.columns]))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("sampled pieces", sampled_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is stored in the shared checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
