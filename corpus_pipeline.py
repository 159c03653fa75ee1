"""Turns a folder of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain.llm.decontamination import remove_contaminated
from adgrain.llm.line_dedup import remove_repeated_lines
from adgrain.llm.near_duplicates import near_duplicate_groups
from adgrain.llm.packing import pack
from adgrain.llm.quality import fit_quality, grade_documents
from adgrain.llm.queries import KEEP, document_ratings, table
from adgrain.sources.shared import staged

#: Two texts of one length with a similarity of 0.75 have six sevenths of their shingles in common.
COPIED = 6 / 7


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted on the rated ones, takes for junk or harmful."""
    model = fit_quality(docs, document_ratings(table(spark, sf_dir, "labels")))
    return grade_documents(docs, model).where(F.col("top_grade_chance") >= KEEP).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops long lines and runs of lines that stand earlier, and documents of which hardly anything is left then.

    A document that loses ``COPIED`` of its text or more is a copy of earlier
    ones. What is left of it would no longer be known for one by the next stage.
    """
    before = docs.withColumn("n_chars", F.length("text").cast("long"))
    cut, left = remove_repeated_lines(before), F.length(F.regexp_replace("text", r"^\s+|\s+$", ""))
    cut = cut.where((F.col("n_removed_lines") == 0) | (left > (1 - COPIED) * F.col("n_chars")))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    dropped = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir``; each stage is written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
