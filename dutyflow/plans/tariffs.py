"""Suggests tariff chapters for declaration lines without a tariff code, from their goods descriptions.

A naive Bayes model: chapters are scored by how often they occur and how often their lines use the words
of a description. All coded lines count, and nothing but two numbers per chapter reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.operators.joins import broadcast_if_small
from dutyflow.plans.cleaning import clean_import_lines
from dutyflow.plans.trade import tariff_chapter

SAME_SCORE = 1e-9


def words_of(text: Column) -> Column:
    """The runs of letters in a text, in capitals."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.upper)


def suggested_chapters(lines: DataFrame) -> DataFrame:
    """For each line without a chapter: the likeliest one, its score (a log probability up to a constant)
    and the number of its words that lines with a chapter use.

    Lines without such a word get no suggestion. Of chapters with the same score the smallest is taken."""
    described = lines.select("row_no", tariff_chapter(F.col("hs_code")).alias("chapter"), F.col("goods_description").alias("goods"))
    # equal descriptions are counted, or scored, once
    coded = described.where("chapter IS NOT NULL").groupBy("chapter", "goods").agg(F.count("*").alias("n"))
    coded = coded.withColumn("words", words_of(F.col("goods"))).where(F.size("words") > 0)
    uses = coded.select("chapter", "n", F.explode("words").alias("word")).groupBy("word", "chapter").agg(F.sum("n").alias("uses"))
    vocabulary = uses.groupBy("word").agg(F.collect_list(F.struct("chapter", "uses")).alias("chapters"))

    # two digits make a chapter, so there are at most 100
    chapters = coded.groupBy("chapter").agg(F.sum("n").alias("lines"), F.sum(F.col("n") * F.size("words")).alias("words")).collect()
    all_lines, all_words = sum(c.lines for c in chapters), vocabulary.count()
    model = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in c.asDict().items())) for c in chapters))

    open_lines = described.where("chapter IS NULL")
    asked = open_lines.select("goods").distinct().select("goods", F.explode(words_of(F.col("goods"))).alias("word"))
    found = asked.groupBy("goods", "word").agg(F.count("*").alias("times")).join(broadcast_if_small(vocabulary), "word")
    # the entry without a chapter counts the known words themselves
    counted = F.array_append("chapters", F.struct(F.lit(None).cast("string").alias("chapter"), F.lit(0).cast("long").alias("uses")))
    gains = (
        found.select("goods", "times", F.inline(counted))
        .groupBy("goods", "chapter")
        .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log(F.col("uses") + 1)).alias("gain"))
        .groupBy("goods")
        .agg(
            F.max(F.when(F.col("chapter").isNull(), F.col("times"))).cast("int").alias("known_words"),
            F.map_from_entries(F.collect_list(F.when(F.col("chapter").isNotNull(), F.struct("chapter", "gain")))).alias("gains"),
        )
    )

    def score(chapter: Column) -> Column:
        gain = F.coalesce(F.try_element_at("gains", chapter["chapter"]), F.lit(0.0))
        value = F.log(chapter["lines"] / F.lit(all_lines)) + gain - F.col("known_words") * F.log(chapter["words"] + F.lit(all_words))
        return F.struct(value.alias("score"), chapter["chapter"].alias("chapter"))

    if not chapters:
        return open_lines.where("false").select("row_no", "chapter", F.lit(0.0).alias("score"), F.lit(0).alias("known_words"))
    scored = gains.select("goods", "known_words", F.transform(model, score).alias("scores"))
    best = scored.withColumn("score", F.array_max("scores")["score"])
    likeliest = F.array_min(F.transform(F.filter("scores", lambda s: s["score"] >= F.col("score") - SAME_SCORE), lambda s: s["chapter"]))
    answers = best.select("goods", likeliest.alias("chapter"), "score", "known_words")
    return open_lines.select("row_no", "goods").join(broadcast_if_small(answers), "goods").select("row_no", "chapter", "score", "known_words")


def suggest_tariff_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tariff chapter for each line of the cleaned extract that lacks a tariff code."""
    return suggested_chapters(clean_import_lines(spark, tables_dir))
