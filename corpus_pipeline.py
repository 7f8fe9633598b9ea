"""From raw documents to packed training sequences, in stages that each write their result.

Toxic documents go first, then exact copies, then near copies. What is left is mixed to
target source shares and packed into sequences. A row is found again by its id and text,
so null or repeated ids do no harm; repeated rows count as copies. An empty table passes
through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.block_naming import exact_copies, normal_bytes
from taxlens.llm.mixing import mix_sources
from taxlens.llm.packing import pack_documents
from taxlens.llm.shingle_join import similar_documents
from taxlens.llm.toxicity import toxicity_scores
from taxlens.session import materialize


def _found(docs: DataFrame, decisions: DataFrame, key: Column, how: str) -> DataFrame:
    """Rows of ``docs`` joined to decisions (doc_id, key) by id and text, null-safe."""
    named = decisions.withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    keyed = docs.withColumn("_text", key)
    return keyed.join(named, keyed["doc_id"].eqNullSafe(named["_id"]) & (keyed["_text"] == named["_key"]), how)


def _only_kept(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Rows of ``docs`` whose decision (doc_id, key, kept) is to stay; repeated rows once."""
    kept = decisions.groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept")).filter("kept")
    kept = materialize(kept, "kept")
    rows = _found(docs, kept.select("doc_id", "key"), key, "left_semi")
    return (rows if kept.filter("rows > 1").isEmpty() else rows.dropDuplicates(["doc_id", "_text"])).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{root}/labels.parquet"))
    toxic = scores.filter("predicted = 1").select("doc_id", F.col("content").alias("key")).distinct()
    return _found(docs, toxic, F.xxhash64("text"), "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    copies = exact_copies(docs).select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return _only_kept(docs, copies, F.sha2(normal_bytes("text"), 256))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    near = similar_documents(docs).select("doc_id", F.col("content").alias("key"), "kept")
    return _only_kept(docs, near, F.xxhash64("text"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Whole documents, each as often as the mix takes its words, to the nearest number."""
    taken = mix_sources(docs).filter("taken > 0").groupBy("doc_id", F.col("content").alias("key")).agg(
        F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("_times")).filter("_times > 0")
    rows = _found(docs, taken, F.xxhash64("text"), "inner")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each stage reads what the last one wrote."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
