"""Allowing or blocking pages by their urls.

Rules name a host with its subdomains and the start of a path; the longest
fitting rule decides.  The urls that rules decide are the labelled examples of
gradient-boosted trees, which judge the rest by how a url is spelled: lengths,
depth, digits, entropy, parameters and how often its host's suffix is blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table

# (verdict, host/path) rules of the page crawl.
CRAWL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Labelled urls that train the trees, picked by a hash.
TRAINING_URLS = 20_000
TREES, DEPTH = 20, 4
# Urls of a host suffix that outweigh the overall share of blocked ones.
PRIOR_URLS = 20.0

FEATURES = [
    "length", "host_length", "labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_blocked",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host runs from the first ``://`` to ``/ ? #`` or the
    end, in lower case; the path from there to ``? #`` or the end.  Both are
    empty for null urls and urls without ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule; null when none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda given: len(given[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character over letters, digits and punctuation of urls."""
    total = F.greatest(F.length(text), F.lit(1))
    parts = []
    for letter in "abcdefghijklmnopqrstuvwxyz0123456789./-_?=&:%#":
        share = (F.length(text) - F.length(F.replace(text, F.lit(letter)))) / total
        parts.append(F.when(share > 0, -share * F.log2(share)).otherwise(0.0))
    return reduce(Column.__add__, parts)


def _with_features(urls: DataFrame, suffixes: DataFrame, overall: float) -> DataFrame:
    """Lexical features of ``urls`` (url, host, path); ``suffixes`` has the share
    of blocked urls by the host's last label."""
    url = F.coalesce("url", F.lit(""))
    without = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return urls.withColumn("suffix", F.substring_index("host", ".", -1)).join(suffixes, "suffix", "left").select(
        *urls.columns,
        F.length(url).alias("length"),
        F.length("host").alias("host_length"),
        without("host", r"\.").alias("labels"),
        without("path", "/").alias("depth"),
        (without(url, "[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        without("host", "-").alias("hyphens"),
        _entropy(F.lower(url)).alias("entropy"),
        without(url, "=").alias("parameters"),
        F.coalesce("suffix_blocked", F.lit(overall)).alias("suffix_blocked"),
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = CRAWL_RULES, id: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked) for every row of ``pages``.

    ``blocked`` is the trees' probability that the url should be blocked; it
    decides where no rule fits.  Without urls of both verdicts to learn from,
    it is the share of blocked ones (0 without any).  Repeated rows and rows
    without an id or url are judged like the others."""
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id).alias("page_id"), "url", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled"))
    blocked = (F.col("ruled") == "block").cast("double")
    labelled = urls.where("ruled is not null")
    share, kinds = labelled.agg(F.avg(blocked), F.count_distinct("ruled")).first()
    if kinds < 2:
        judged = urls.withColumn("blocked", F.lit(share or 0.0))
    else:
        suffixes = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            ((F.sum(blocked) + PRIOR_URLS * share) / (F.count(F.lit(1)) + PRIOR_URLS)).alias("suffix_blocked")
        )
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        chosen = labelled.orderBy(F.xxhash64("url"), "page_id").limit(TRAINING_URLS)
        training = assembler.transform(_with_features(chosen, suffixes, share)).select("features", blocked.alias("label"))
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
        judged = trees.transform(assembler.transform(_with_features(urls, suffixes, share)))
        judged = judged.withColumn("blocked", vector_to_array("probability")[1])
    decided = F.coalesce("ruled", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", decided.alias("verdict"), "blocked")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, by their urls."""
    return judge_urls(read_table(spark, folder, "pages"))
