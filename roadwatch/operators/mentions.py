"""Gazetteer places named in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.operators.places import usable_places
from roadwatch.operators.sizing import spread_rows
from roadwatch.session import kept

# A letter or digit with the letters, accents and digits that follow it.
NAME_WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def name_words(text: str) -> Column:
    """The words of a text or name, each in lower case."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NAME_WORD), F.lit(0)), F.lower)


def place_names(gazetteer: DataFrame) -> DataFrame:
    """One row per distinct name (``phrase``, its words joined by spaces) with
    the place it stands for: the most populous, then the lowest id."""
    named = usable_places(gazetteer).select(
        name_words("name").alias("words"), F.struct(
            F.coalesce("population", F.lit(0)).alias("population"), (-F.col("place_id")).alias("order"), "place_id",
            F.col("name").alias("place"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("row"))
    return named.filter(F.size("words") > 0).groupBy("words").agg(F.max("row").alias("row"), F.count("*").alias("candidates")).select(
        F.array_join("words", " ").alias("phrase"), F.col("words")[0].alias("word"), F.size("words").alias("length"),
        "row.place_id", "row.place", "row.lat", "row.lon", "candidates")


def places_named(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The places that each text names, one row per ``post_id`` and place.

    ``texts`` has ``post_id`` and ``text``.  A name occurs where all its words
    stand in a row; inside the occurrence of a longer name it does not count.
    Texts are first looked up by single words, so only stretches that begin
    like a name, and are as long as one, are compared with names.
    """
    names = kept(place_names(gazetteer), "place-names")
    begins = names.groupBy(F.col("word").alias("begin")).agg(F.collect_set("length").alias("lengths"))
    split = spread_rows(texts.select("post_id", "text").distinct()).select(
        "post_id", F.xxhash64("text").alias("text_id"), name_words("text").alias("words"))
    at = split.select("*", F.posexplode("words").alias("start", "begin")).join(begins, "begin")
    stretches = at.select("post_id", "text_id", "start", "words", F.explode("lengths").alias("length")).filter(
        F.col("start") + F.col("length") <= F.size("words")).select(
        "post_id", "text_id", "start", (F.col("start") + F.col("length")).alias("end"),
        F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("phrase"))
    found = stretches.join(names.drop("word", "length"), "phrase")
    # In this order, whatever encloses an occurrence comes before it.
    before = Window.partitionBy("post_id", "text_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    free = found.withColumn("reach", F.max("end").over(before)).filter("reach IS NULL OR reach < end")
    return free.select("post_id", "place_id", "place", "lat", "lon", "candidates").distinct()
