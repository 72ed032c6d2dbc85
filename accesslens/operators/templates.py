"""The template behind each url, such as ``/story/{}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.hot_keys import SHARE, look_up
from accesslens.workspace import fresh_dir

ANY = "{}"


def url_templates(urls: DataFrame, min_paths: int = 10) -> DataFrame:
    """(url, template) for every distinct, non-null ``url``.

    A url's path ends at the first '?'.  Templates grow from the first segment of
    the path on: a segment stays if it is empty or if at least ``min_paths``
    distinct paths have it there after the same template so far; any other becomes
    '{}'.  As segments that become '{}' bring paths together, each level needs the
    one before it; a level counts and replaces the segments of all paths at once,
    and paths that end there are done.
    """
    spark = urls.sparkSession
    folder = fresh_dir(spark, "url-templates")
    urls = urls.where(F.col("url").isNotNull()).select("url").distinct().withColumn("path", F.substring_index("url", "?", 1))
    paths = urls.groupBy("path").agg(F.count(F.lit(1)).alias("urls")).withColumn("segments", F.split("path", "/"))
    grown = paths.withColumn("template", F.lit(None).cast("string"))
    schema = "path STRING, urls BIGINT, segments ARRAY<STRING>, template STRING, level INT, done BOOLEAN"
    left, level = paths.count(), 0
    templates = spark.createDataFrame([], "path STRING, urls BIGINT, template STRING")
    while left:
        # The segments that stay: those of enough paths with the same template so far.
        grown = grown.withColumn("group", F.struct("template", F.col("segments")[level].alias("segment")))
        common = grown.where("group.segment <> ''").groupBy("group").agg(F.count(F.lit(1)).alias("paths"))
        common = common.where(F.col("paths") >= min_paths)
        found = look_up(grown, common, "group", F.col("paths") * SHARE > left, "path")
        segment = F.when((F.col("group.segment") == "") | F.col("paths").isNotNull(), F.col("group.segment")).otherwise(ANY)
        found = found.select("path", "urls", "segments", F.concat_ws("/", "template", segment).alias("template"),
                             (F.size("segments") == level + 1).alias("done"))
        found.write.partitionBy("done").parquet(f"{folder}/level={level}")
        written = spark.read.schema(schema).parquet(folder)
        grown = written.where((F.col("level") == level) & ~F.col("done")).drop("level", "done")
        templates = written.where("done").select("path", "urls", "template")
        left, level = grown.count(), level + 1
    total = templates.agg(F.sum("urls")).first()[0] or 0
    return look_up(urls, templates, "path", F.col("urls") * SHARE > total, "url").select("url", "template")
