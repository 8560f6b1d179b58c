"""Extract recurring themes from reviews and measure their impact on restaurant ratings.

Reviews are split into clauses, and each clause is normalized to its content words and a negation
flag, ignoring word order and filler words. A normalized clause that meets the minimum support
becomes a theme. Any other clause is assigned to the most specific theme whose words it contains and
whose negation flag matches. A theme is labelled with its most frequent full clause, with ties going
to the shortest. No predefined topic list is used.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    rank,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    translate,
    trim,
)

from orderhouse.functions.measures import valid_rating
from orderhouse.functions.text import all_non_blank
from orderhouse.operators.keys import assign_row_keys
from orderhouse.operators.skew import join_aggregate
from orderhouse.session import ScratchSpace, materialize

_CLAUSE_DELIMITER = r"[.,;:!?\r\n]|\s[-–—]\s|\b(?:but|though|although|however)\b"
_NEGATION = (
    r"\b(?:no|not|never|nor|hardly|barely|cannot|cant|wont|nt|"
    r"(?:is|are|was|were|do|does|did|has|have|had|could|would|should)nt)\b"
)
# Intensifiers, hedges and framing words that do not change a clause's meaning.
_FILLER_WORDS = """absolutely actually also bit clearly completely found frankly honestly must pretty
    quite rather really say seemed seems simply tbh today tonight totally usual yesterday""".split()
# Stop words that are retained because they affect meaning.
_STOP_WORD_EXCEPTIONS = {"too", "again", "out", "off", "well", "ill"}


def review_themes(
    facts: DataFrame, support_divisor: int = 1000, min_mentions: int = 3
) -> DataFrame:
    """Return one row per restaurant and theme, with its mention count and rating impact.

    A theme must occur at least once per ``support_divisor`` reviews and ``min_mentions`` times.
    ``facts`` must have ``restaurant_id``, ``review`` and ``rating``. ``rating_impact`` is the
    restaurant's mean rating minus its mean rating excluding rows that mention the theme.
    ``impact_rank`` is 1 for the theme with the most negative impact.
    """
    reviews = facts.groupBy("restaurant_id", "review").agg(
        count("*").alias("orders"),
        count(valid_rating()).alias("ratings"),
        F.sum(valid_rating()).alias("stars"),
    )
    reviews = materialize(assign_row_keys(reviews, "review_key"))
    text_reviews = reviews.filter(all_non_blank("review"))
    review_count = text_reviews.agg(F.sum("orders")).first()[0] or 0

    parts = split(translate(lower("review"), "’", "'"), _CLAUSE_DELIMITER)
    cleaned_parts = transform(
        parts, lambda part: trim(regexp_replace(part, r"(?U)[^\w']+", " "))
    )
    clauses = text_reviews.withColumn(
        "clause", explode(array_distinct(cleaned_parts))
    ).drop("review")
    themes = _assign_clause_themes(
        clauses, max(min_mentions, review_count / support_divisor)
    )
    mentions = (
        join_aggregate(clauses, themes, ["clause"])
        .drop("clause")
        .distinct()
        .groupBy("restaurant_id", "theme")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "ratings", "stars")))
    )
    totals = reviews.groupBy("restaurant_id").agg(
        F.sum("ratings").alias("all_ratings"), F.sum("stars").alias("all_stars")
    )
    overall_rating = "try_divide(double(all_stars), all_ratings)"
    rating_without_theme = (
        "try_divide(double(all_stars - coalesce(stars, 0)), all_ratings - ratings)"
    )
    impact_window = Window.partitionBy("restaurant_id").orderBy(
        asc_nulls_last("rating_impact")
    )
    return (
        mentions.join(totals, "restaurant_id")
        .selectExpr(
            "restaurant_id",
            "theme",
            "orders AS mentions",
            "try_divide(double(stars), ratings) AS theme_rating",
            f"{overall_rating} AS restaurant_rating",
            f"{overall_rating} - {rating_without_theme} AS rating_impact",
        )
        .withColumn("impact_rank", rank().over(impact_window))
    )


def _assign_clause_themes(clauses: DataFrame, min_support: float) -> DataFrame:
    """Map each distinct ``clause`` to its ``theme``, dropping unmatched clauses."""
    with ScratchSpace(clauses.sparkSession) as scratch:
        features = scratch.keep(
            _with_clause_features(
                clauses.groupBy("clause").agg(F.sum("orders").alias("uses"))
            )
        )
        label = expr("min(struct(-uses, length(clause), clause)).clause AS theme")
        themes = (
            features.groupBy("denies", col("words").alias("core"))
            .agg(F.sum("uses").alias("support"), label)
            .filter(col("support") >= min_support)
            .withColumn("word", col("core")[0])
        )
        # Use each theme's first word as a blocking key to limit candidate matches.
        return materialize(
            features.withColumn("word", explode("words"))
            .join(themes, ["denies", "word"])
            .filter("size(array_except(core, words)) = 0")
            .groupBy("clause")
            .agg(expr("max(struct(size(core), support, theme)).theme AS theme"))
        )


def _with_clause_features(clauses: DataFrame) -> DataFrame:
    """Add a negation flag (``denies``) and the sorted, singularized content ``words``."""
    english_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = {word.replace("'", "") for word in english_stop_words}
    ignored_words = split(
        lit(" ".join(sorted(stop_words.union(_FILLER_WORDS) - _STOP_WORD_EXCEPTIONS))),
        " ",
    )
    normalized = replace("clause", lit("'"))
    tokens = regexp_extract_all(
        regexp_replace(normalized, _NEGATION, ""), lit(r"\S+"), 0
    )
    words = array_except(tokens, ignored_words)
    singular_words = transform(
        words, lambda word: regexp_replace(word, r"(?<=\w\w[^sui])s$", "")
    )
    return clauses.select(
        "*",
        normalized.rlike(_NEGATION).alias("denies"),
        sort_array(array_distinct(singular_words)).alias("words"),
    ).filter("size(words) > 0")
