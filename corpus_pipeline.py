"""From raw documents to training blocks, stage by stage.

Toxic documents, documents in no known language, near duplicates and documents
with benchmark passages go; what is left is mixed into blocks.  ``run`` writes
every stage's result to the shared folder, so a later stage never repeats an
earlier one, whatever executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import decontamination, language_id, mixing, near_duplicates, toxicity
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are unlikely to be toxic; null and empty texts stay."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.toxicity(docs, model, name="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go.  Without any
    ``lang`` to learn from, all texts with a letter stay."""
    network = language_id.learn(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(docs, network, name="_language")
    return found.where(F.col("_language.lang") != language_id.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the row with the smallest id, once even if
    it is repeated.  Rows are told apart by all their columns, so rows that share
    an id, or have none, are decided on their own."""
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicates.near_duplicates(keyed, id="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = decontamination.benchmark_passages(docs, benchmark, name="_passages")
    return found.where("_passages.n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training blocks in which every source has its target share."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training blocks made from the folder's documents."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{place}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{place}")
    return docs
