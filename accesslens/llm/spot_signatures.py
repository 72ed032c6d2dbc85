"""Document fingerprints from the words that follow common words (SpotSigs).

Common words such as "the" or "und" are anchors.  The content words after an
anchor form a chain, and a document's signature is its set of chains.  Running
text is full of anchors while menus and lists have few, so the signature holds
what a page says.  Two signatures are compared by Jaccard similarity; sets
whose sizes differ too much are ruled out before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on that the this to was were with
als auf das dem den der des die ein eine im ist mit nicht und von zu
au dans des du elle est et il la le les pour que qui sur un une
con de del el en las los no para por se su una y
""".split()
CHAIN_WORDS = 3
# Words after an anchor among which its chain is sought.
REACH = 8
SIMILARITY = 0.75
# Documents that are put in order together; more groups than this are not made.
ORDERED_ROWS, MOST_GROUPS = 256, 1 << 15


def spots(words: Column) -> Column:
    """Sorted distinct 24-bit hashes of the chains in an array of words; where
    no anchor is, every word counts as one.  Empty for an array without words.

    ``words`` must be a plain column, as it is read for every word."""
    def chain(place: Column) -> Column:
        near = F.slice(words, place + 2, F.lit(REACH))
        content = F.slice(F.filter(near, lambda word: ~word.isin(ANCHORS)), 1, CHAIN_WORDS)
        return F.pmod(F.xxhash64(content), F.lit(1 << 24)).cast("int")

    anchored = F.transform(words, lambda word, place: F.when(word.isin(ANCHORS), chain(place)))
    found = F.array_sort(F.array_distinct(F.array_compact(anchored)))
    every = F.transform(words, lambda word, place: F.pmod(
        F.xxhash64(F.slice(words, place + 1, F.lit(CHAIN_WORDS))), F.lit(1 << 24)).cast("int"))
    return F.when(F.size(found) > 0, found).otherwise(F.array_sort(F.array_distinct(every)))


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def as_text(signature: Column) -> Column:
    """A signature as a string: four characters per chain."""
    return F.base64(F.unhex(F.array_join(F.transform(signature, lambda spot: F.lpad(F.hex(spot), 6, "0")), "")))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signatures; two empty ones are alike."""
    shared = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - shared
    return F.when(union > 0, shared / union).otherwise(1.0)


def fingerprints(documents: DataFrame, text: str = "text", name: str = "spots") -> DataFrame:
    """``documents`` with their signatures in the column ``name``; a null text
    counts as empty, and equal texts have equal signatures."""
    words = documents.withColumn("_words", words_of(F.coalesce(text, F.lit(""))))
    return words.withColumn(name, spots(F.col("_words"))).drop("_words")


def similar_fingerprints(signed: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """(classes, pairs) of rows (doc_id, spots): each document's class, and the
    pairs of classes whose Jaccard similarity reaches ``similarity``.

    Documents with equal signatures form a class, named by a hash.  Classes are
    partitioned by set length so that similar sets lie in the same or in
    neighbouring partitions.  Within them a pair must share one of its rarest
    chains: two sets that have none of those in common cannot be similar."""
    classes = signed.select("doc_id", F.xxhash64("spots").alias("class"), "spots")
    distinct = classes.where(F.size("spots") > 0).groupBy("class").agg(F.any_value("spots").alias("spots"))
    distinct = distinct.withColumn("length", F.size("spots"))
    spread = distinct.select("class", "length", F.explode("spots").alias("spot"))
    frequency = spread.groupBy("spot").agg(F.count(F.lit(1)).alias("frequency"))
    ordered = spread.join(frequency, "spot").withColumn(
        "place", F.row_number().over(Window.partitionBy("class").orderBy("frequency", "spot"))
    )
    rare = ordered.where(F.col("place") <= F.col("length") - F.ceil(F.col("length") * similarity) + 1)
    part = F.floor(F.log("length") / F.lit(-math.log(similarity)) + 1e-9)
    rare = rare.select("class", "length", "spot", part.alias("part"))
    left = rare.select(F.col("class").alias("a"), F.col("length").alias("length_a"), "spot", "part")
    right = rare.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") - 1))).select(
        F.col("class").alias("b"), F.col("length").alias("length_b"), "spot", "part"
    )
    smaller = (F.col("length_a") < F.col("length_b")) | ((F.col("length_a") == F.col("length_b")) & (F.col("a") < F.col("b")))
    fits = F.col("length_a") >= F.col("length_b") * similarity
    pairs = left.join(right, ["spot", "part"]).where(smaller & fits).select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(distinct.select(F.col("class").alias(side), F.col("spots").alias(f"spots_{side}")), side)
    pairs = pairs.withColumn("similarity", likeness(F.col("spots_a"), F.col("spots_b")))
    return classes.drop("spots"), pairs.where(F.col("similarity") >= similarity).select("a", "b", "similarity")


def _group_of(id: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` do not exceed ``id``, by bisection."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    given = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    step = lambda low, size: F.when(F.get(given, low + size - 1) <= id, low + size).otherwise(low)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def with_following(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` (doc_id, text, ...) with ``next_<column>`` of the document
    that follows in descending order of doc_id; the first follows the last.

    Rows are ordered within ranges of ids; only the first row of each range
    meets another range.  Equal ids are ordered by a hash of their text; rows
    without an id come last."""
    rows = documents.count()
    groups = min(MOST_GROUPS, rows // ORDERED_ROWS + 1)
    shares = [place / groups for place in range(1, groups)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares, 20 * groups)).first()[0] if shares else []
    grouped = documents.withColumn("_group", _group_of(F.col("doc_id"), sorted(set(bounds or []))))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    window = Window.partitionBy("_group").orderBy(*order)
    packed = F.struct(*columns)
    numbered = grouped.withColumn("_next", F.lead(packed).over(window)).withColumn("_place", F.row_number().over(window))
    firsts = numbered.where("_place = 1").select("_group", packed.alias("_first"))
    # One short row per range: which range follows, the last meeting the first.
    follows = grouped.select("_group").distinct().withColumn(
        "_after", F.coalesce(
            F.lead("_group").over(Window.orderBy(F.desc("_group"))), F.max("_group").over(Window.partitionBy(F.lit(0)))
        )
    )
    meeting = follows.join(firsts.withColumnRenamed("_group", "_after"), "_after").select("_group", "_first")
    joined = numbered.join(meeting, "_group").withColumn("_next", F.coalesce("_next", "_first"))
    return joined.select(*documents.columns, *[F.col(f"_next.{column}").alias(f"next_{column}") for column in columns])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when the last third
    of a text is replaced by the beginning of the next document."""
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_following(fingerprints(documents), ["text", "spots"])
    size = F.length("text")
    changed = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - changed), F.substring("next_text", F.lit(1), changed))
    rows = rows.select("doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    rows = fingerprints(rows, "edited", "edited_spots")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("spots")).alias("fingerprint"), as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
