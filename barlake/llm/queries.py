"""Text and embedding queries over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.collocations import find_collocations
from barlake.llm.decontamination import find_benchmark_items
from barlake.llm.html_extraction import extract_main_text
from barlake.llm.line_dedup import deduplicate_lines
from barlake.llm.neighbour_search import nearest_vectors
from barlake.llm.ngram_join import near_duplicates
from barlake.llm.packing import pack_documents
from barlake.llm.quality import score_quality
from barlake.llm.substring_dedup import remove_repeated_passages
from barlake.llm.toxicity import score_toxicity
from barlake.llm.vector_search import top_inner_products
from barlake.llm.whitening import whiten


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeated passages cover and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its class of near duplicates and the number of links it has."""
    return near_duplicates(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt without the quarter of labels held out."""
    docs = _table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = _table(spark, root, "labels").where(fold != 2).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return score_quality(docs, labels).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of labels held out."""
    docs = _table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = _table(spark, root, "labels").where(fold != 0).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return score_toxicity(docs, labels).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, root, "documents"), path)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with one occurrence of each line left in the corpus."""
    kept = deduplicate_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "text", "n_lines", "n_lines_removed")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item."""
    return find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _whole(x: Column) -> Column:
    """256 times a component as a whole number, null if it is not finite."""
    return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by whole-number inner product, of every fiftieth embedding."""
    vectors = _table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", _whole).alias("embedding"))
    found = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearby_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding, as whole numbers, along the eight directions of greatest variance."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    return whiten(_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("embedding")), 8)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return find_collocations(_table(spark, root, "documents"))
