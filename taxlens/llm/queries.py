"""The corpus operators applied to whole tables: each function takes (spark, folder of <table>.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxlens.llm.block_naming import exact_copies
from taxlens.llm.mixing import mix_sources
from taxlens.llm.packing import pack_documents
from taxlens.llm.page_text import extract_pages
from taxlens.llm.passage_dedup import repeated_passages
from taxlens.llm.quality_rules import judge_quality
from taxlens.llm.secret_scan import scan_secrets
from taxlens.llm.sharding import balanced_shards
from taxlens.llm.shingle_join import similar_documents
from taxlens.llm.toxicity import toxicity_scores
from taxlens.llm.turn_repair import damage_turns, repair_turns
from taxlens.llm.vector_codes import compress_vectors
from taxlens.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return exact_copies(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document."""
    return balanced_shards(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with target source shares takes."""
    return mix_sources(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Basic counts of every document and whether it reads like ordinary prose."""
    return judge_quality(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold keys, tokens and other credentials."""
    return scan_secrets(_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack_documents(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_documents(_table(spark, root, "documents"), words=3, percent=90)


def passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document repeats of earlier ones, in strings of 50 bytes or more."""
    return repeated_passages(_table(spark, root, "documents"))


def conversation_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Faults and cheapest repair of every conversation after known damage to its rows."""
    return repair_turns(damage_turns(_table(spark, root, "conversations")))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code of every vector, with codebooks learned from all of them."""
    return compress_vectors(_table(spark, root, "embeddings"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
