"""Words in review comments."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions import ratio
from marketlens.operators.facts import dedup_reviews


@F.arrow_udf(StringType())
def composed_lower(texts: pa.Array) -> pa.Array:
    """Lower case, with each letter and its accents as one character where there is one. Spark has no function for it."""
    return pa.array([t and unicodedata.normalize("NFC", t.lower()) for t in texts.to_pylist()], pa.string())


def complaint_words(stg_reviews: DataFrame, low_score: int = 3) -> DataFrame:
    """For each word of the comments: ``word, reviews, low_reviews, lift``.

    Takes staged reviews with ``review_comment_message`` and uses one row per
    review id. Words are runs of letters, whatever their case and the encoding of
    accents. A review counts once per word, if it has a score; low ones have
    ``low_score`` or less. ``lift`` is how much more often than usual a review
    with the word is low, NULL if none is low.
    """
    reviews = dedup_reviews(stg_reviews, "review_comment_message").where("score IS NOT NULL AND review_comment_message IS NOT NULL")
    words = F.array_distinct(F.regexp_extract_all(composed_lower("review_comment_message"), F.lit(r"\p{L}+"), F.lit(0)))
    worded = reviews.select((F.col("score") <= low_score).alias("low"), words.alias("words")).where("size(words) > 0")
    usual = worded.agg(ratio(F.count_if("low"), F.count("*"))).scalar()
    counts = worded.select("low", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
    return counts.withColumn("lift", F.try_divide(ratio("low_reviews", "reviews"), usual))
