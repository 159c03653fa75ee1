"""The operators applied to the tables under one folder; each takes (spark, tables_root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgrain.llm.decontamination import benchmark_matches, words_hit
from adgrain.llm.html_text import main_text
from adgrain.llm.language import fit_languages, identify_languages
from adgrain.llm.line_dedup import remove_repeated_lines
from adgrain.llm.near_duplicates import near_duplicate_groups
from adgrain.llm.packing import pack
from adgrain.llm.quality import fit_quality, grade_documents
from adgrain.llm.resampling import resample
from adgrain.llm.simhash import fingerprint_groups
from adgrain.llm.substring_dedup import remove_repeated_substrings
from adgrain.llm.token_counts import count_tokens
from adgrain.llm.vector_search import nearest_vectors

#: Chance of the top grade from which on a document is kept.
KEEP = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words earlier documents already hold in runs of 50, and a digest of the rest."""
    kept = remove_repeated_substrings(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its words inside benchmark passages and which benchmark items they come from."""
    found = benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches")["item_id"], lambda i: i.isNotNull())))
    counted = found.select("doc_id", "n_words", words_hit().alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack(table(spark, root, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the group of near-duplicates it belongs to and whether it stands for the group."""
    return near_duplicate_groups(table(spark, root, "documents"))


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents without long lines and runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(table(spark, root, "documents"))


def document_ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 2 for good and harmless documents, one less for each fault."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its expected grade, the chance of the top grade and whether that is enough to keep it."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(documents, document_ratings(table(spark, root, "labels")))
    graded = grade_documents(documents, model)
    return graded.select("doc_id", "expected_grade", "top_grade_chance", (F.col("top_grade_chance") >= KEEP).alias("kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents takes no part in the fit."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    predicted = identify_languages(documents, fit_languages(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = main_text(table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of largest inner product for one vector in twenty."""
    return nearest_vectors(table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def fingerprint_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of documents with nearly the same one."""
    return fingerprint_groups(table(spark, root, "documents"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much its word runs resemble the benchmark's, and its rank if it is among the 5% drawn."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
