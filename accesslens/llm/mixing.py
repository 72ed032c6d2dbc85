"""Mixing the documents of several sources to target weights.

The words of each source form one long stream, cut into blocks of a fixed
length.  A source is owed as many blocks as its target asks for.  Each of them
is thrown into an output shard at random, so a shard's counts per source are a
multinomial draw whose totals still meet the targets.  The n-th block owed comes
from a pseudorandom permutation of the source's block numbers, a new one for
every pass over the source, and is joined with the packed blocks by number.

A source's stream has no single reader: documents are spread over about as many
groups as a group has documents, summed up within each, and the groups' totals
give every group its place in the stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

BLOCK_WORDS = 256
SHARD_BLOCKS = 1024
MOST_PASSES = 3

_WORD = r"[^\x20\x09-\x0D]+"
# Draws made by one row when the blocks owed are numbered.
_DRAWS = 4096
# Factors of the permutations; none divides a source's number of blocks unless
# that is a multiple of it, and then the next one is taken.
_PRIMES = (1000003, 1000033, 1000037, 1000039)


def _source_key(source: str) -> Column:
    """Sources in code-point order with null last, as a string without nulls."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """(source_key, source_size, target): all words shared out by weight, but no
    source gets more than ``most`` times its own; what it cannot take goes to
    the others by weight."""
    shares = sizes.join(weights, "source_key").select(
        "source_key", "source_size", "weight", (F.col("source_size") * most).alias("limit")
    )
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("limit") <= F.col("weight") * level
        count, held, weight = shares.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
        ).first()
        if count == full or not weight:
            break
        full, level = count, (total - held) / weight
    target = F.least("limit", F.col("weight") * level).cast("double")
    return shares.select("source_key", "source_size", target.alias("target"))


def _streamed(documents: DataFrame, size: Column, keep: list[str]) -> DataFrame:
    """``documents`` with size, source_key and start, the number of words before
    them in their source's stream (null for wordless texts)."""
    groups = max(1, math.isqrt(documents.count()))
    rows = documents.select(
        *keep, _source_key("source").alias("source_key"), size.cast("bigint").alias("size"),
        F.xxhash64("doc_id", "content").alias("order"),
    ).withColumn("group", F.pmod("order", F.lit(groups)))
    within = Window.partitionBy("source_key", "group").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_key", "group").agg(F.sum("size").alias("total"))
    totals = totals.select("source_key", "group", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    start = F.when(F.col("size") > 0, F.col("offset") + F.col("inside"))
    return placed.join(totals, ["source_key", "group"]).withColumn("start", start).drop(
        "offset", "inside", "group", "order"
    )


def _draws(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """(source_key, block, shard, slot) for every block that the mix takes."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("bigint")
    owed = targets.where("source_size > 0").select(
        "source_key", blocks.alias("blocks"),
        F.round(blocks * F.col("target") / F.col("source_size")).cast("bigint").alias("owed"),
    )
    shards = max(1, -(-(owed.agg(F.sum("owed")).first()[0] or 0) // shard_blocks))
    runs = owed.where("owed > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("owed") - 1) / _DRAWS))))
    last = F.least((F.col("run") + 1) * _DRAWS, "owed") - 1
    drawn = runs.repartition("source_key", "run").withColumn("slot", F.explode(F.sequence(F.col("run") * _DRAWS, last)))
    turn, number = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    pick = F.pmod(F.xxhash64(F.lit(seed), "source_key", turn), F.lit(1 << 40))
    primes = F.array(*map(F.lit, _PRIMES))
    factor = primes[(pick % len(_PRIMES)).cast("int")]
    factor = F.when(F.col("blocks") % factor == 0, primes[((pick + 1) % len(_PRIMES)).cast("int")]).otherwise(factor)
    return drawn.select(
        "source_key",
        ((number * factor + pick) % F.col("blocks")).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), F.lit(shards)).alias("shard"),
        "slot",
    )


def _pieces(streamed: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block it has words in: ``skip`` words into the
    document, ``length`` words long."""
    first, end = F.col("start"), F.col("start") + F.col("size")
    numbers = F.sequence(F.floor(first / block_words), F.floor((end - 1) / block_words))
    cut = streamed.where("size > 0").withColumn("block", F.explode(numbers))
    start = F.greatest("start", F.col("block") * block_words)
    length = F.least(end, (F.col("block") + 1) * block_words) - start
    return cut.withColumn("skip", start - first).withColumn("length", length)


def repeating_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the ordered sources.  The
    order spans one row per source."""
    place = F.row_number().over(Window.orderBy("source_key"))
    return sizes.select("source_key", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def _plan(documents: DataFrame, size: Column, keep: list[str], weights) -> tuple[DataFrame, DataFrame]:
    spark = documents.sparkSession
    streamed = _streamed(documents, size, keep)
    sizes = documents.groupBy(_source_key("source").alias("source_key")).agg(F.sum(size).cast("bigint").alias("source_size"))
    path = fresh_dir(spark, "source-sizes")
    sizes.write.parquet(path)
    sizes = spark.read.schema("source_key string, source_size bigint").parquet(path)
    return streamed, source_targets(sizes, weights(sizes))


def taken_words(
    documents: DataFrame, weights=repeating_weights, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents``:
    how many of its words the mix takes, repeats counted.

    ``weights`` makes (source_key, weight) rows from the sources' sizes.  Null
    and wordless texts have size 0 and nothing taken; a null source is a source
    of its own; repeated rows are separate documents.  The same table always
    gives the same mix."""
    spark = documents.sparkSession
    counted = documents.select(
        "doc_id", "source", F.xxhash64("text").alias("content"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"),
    )
    path = fresh_dir(spark, "document-sizes")
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    streamed, targets = _plan(counted, F.col("n_words"), ["doc_id"], weights)
    draws = _draws(targets, block_words, SHARD_BLOCKS, seed).groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times"))
    # Spark's size estimate misses that draws are many, and would broadcast them.
    taken = _pieces(streamed, block_words).join(draws.hint("merge"), ["source_key", "block"])
    taken = taken.groupBy("source_key", "start").agg(F.sum(F.col("length") * F.col("times")).alias("taken"))
    return streamed.join(taken, ["source_key", "start"], "left").join(targets, "source_key").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_blocks(
    documents: DataFrame, weights=repeating_weights, block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS, seed: int = 0,
) -> DataFrame:
    """(shard, slot, source, n_words, doc_ids, text): the mix as training blocks.

    Words are joined by single spaces; a block holds ``block_words`` words, the
    last of a source's stream possibly fewer.  ``slot`` numbers a source's
    blocks in the mix."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD), F.lit(0))
    spelled = documents.select("doc_id", "source", F.xxhash64("text").alias("content"), words.alias("words"))
    streamed, targets = _plan(spelled, F.size("words"), ["doc_id", "source", "words"], weights)
    part = F.array_join(F.slice("words", (F.col("skip") + 1).cast("int"), F.col("length").cast("int")), " ")
    pieces = _pieces(streamed, block_words).select("source_key", "block", "source", "start", "doc_id", "length", part.alias("part"))
    # A block has at most as many pieces as words.
    blocks = pieces.groupBy("source_key", "block").agg(
        F.first("source").alias("source"), F.sum("length").alias("n_words"),
        F.array_sort(F.collect_list(F.struct("start", "doc_id", "part"))).alias("pieces"),
    )
    draws = _draws(targets, block_words, shard_blocks, seed).hint("merge")
    return draws.join(blocks, ["source_key", "block"]).select(
        "shard", "slot", "source", "n_words", F.col("pieces.doc_id").alias("doc_ids"),
        F.array_join("pieces.part", " ").alias("text"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return taken_words(read_table(spark, folder, "documents"))
