"""Unsupervised extraction of recurring root causes from resolution notes.

Notes mix a root cause with incidental remarks, such as how it was confirmed. Two signals separate them: causes
correlate with break type while remarks do not, and causes tend to appear in the first clause. Every phrase (bigram) is
scored on both, notes are grouped by their top-scoring phrase, and each theme is named after its most frequent clause.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    log,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tieout.functions.ratios import percent
from tieout.labels import ESCALATION_MARK
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.skew import salted_lookup_join

# Fallback theme for notes that share no phrase with another note.
OTHER = "(other)"

# Pseudocount that smooths each phrase's break type distribution towards the overall distribution.
_PRIOR_NOTES = 5

_CLAUSE_DELIMITER = r"[,;:.!?()\[\]\r\n]+"
_WORD = r"[\p{L}\p{M}]+"


def _extract_phrases(log_df: DataFrame) -> DataFrame:
    """Return one row per note and phrase, with the earliest clause containing it and whether that starts the note."""
    note = lower(replace("resolution_note", lit(ESCALATION_MARK), lit("")))
    clauses = transform(
        split(note, _CLAUSE_DELIMITER),
        lambda text: regexp_extract_all(text, lit(_WORD), 0),
    )
    clauses = array_distinct(F.filter(clauses, lambda words: size(words) > 0))
    clauses_df = log_df.select(
        "break_id", "break_type", posexplode(clauses).alias("place", "words")
    )
    clauses_df = StopWordsRemover(
        inputCol="words", outputCol="content", caseSensitive=True, locale="en_US"
    ).transform(clauses_df)

    content = when(size("content") > 0, col("content")).otherwise(col("words"))
    start_positions = sequence(lit(1), greatest(size("content") - 1, lit(1)))
    phrases = transform(
        start_positions, lambda start: array_join(F.slice("content", start, 2), " ")
    )
    return (
        clauses_df.withColumns({"content": content, "clause": array_join("words", " ")})
        .withColumn("phrase", explode(phrases))
        .groupBy("break_id", "break_type", "phrase")
        .agg(
            min_by("clause", "place").alias("clause"),
            (F.min("place") == 0).alias("opens"),
        )
    )


def _score_phrases(phrases_df: DataFrame, type_counts_df: DataFrame) -> DataFrame:
    """Score each phrase that appears in at least two notes by how strongly it indicates a root cause."""
    phrase_counts_df = checkpoint_to_storage(
        phrases_df.groupBy("phrase", "break_type").agg(
            count("*").alias("n"), count_if("opens").alias("opens")
        )
    )
    phrase_totals_df = (
        phrase_counts_df.groupBy("phrase")
        .agg(F.sum("n").alias("notes"))
        .filter(col("notes") > 1)
    )
    base_rate = col("type_notes") / col("all_notes")
    # Use a leave-one-out estimate so that a rare phrase cannot appear predictive by chance.
    smoothed_rate = (col("n") - 1 + _PRIOR_NOTES * base_rate) / (
        col("notes") - 1 + _PRIOR_NOTES
    )
    score = F.sum(col("n") * log(smoothed_rate / base_rate) + col("opens")) / (
        F.sum("n") + 1
    )
    by_phrase = (
        salted_lookup_join(phrase_counts_df, type_counts_df, ["break_type"])
        .join(phrase_totals_df, "phrase")
        .groupBy("phrase")
    )
    # Round so that floating-point summation order cannot break ties between phrases.
    return by_phrase.agg(F.round(score, 6).alias("score"))


def summarise_note_themes(log_df: DataFrame) -> DataFrame:
    """Return the note count, share of the break type's notes and an example break for each theme and break type."""
    phrases_df = checkpoint_to_storage(_extract_phrases(log_df))
    type_counts_df = checkpoint_to_storage(
        phrases_df.groupBy("break_type").agg(
            count_distinct("break_id").alias("type_notes")
        )
    )
    type_counts_df = type_counts_df.withColumn(
        "all_notes",
        lit(type_counts_df.agg(F.sum("type_notes")).first()[0]).cast("long"),
    )

    top_phrase = F.max(struct("score", "phrase", "clause"))
    notes_df = (
        salted_lookup_join(
            phrases_df, _score_phrases(phrases_df, type_counts_df), ["phrase"], "left"
        )
        .groupBy("break_id", "break_type")
        .agg(top_phrase.alias("best"))
        .withColumn("best", when(col("best.score").isNotNull(), col("best")))
    )
    grouped_notes = notes_df.groupBy("best.phrase", "best.clause", "break_type")
    note_counts_df = checkpoint_to_storage(
        grouped_notes.agg(count("*").alias("n"), F.min("break_id").alias("example"))
    )
    theme_names_df = (
        note_counts_df.groupBy("phrase", "clause")
        .agg(F.sum("n").alias("n"))
        .groupBy("phrase")
        .agg(min_by("clause", struct(-col("n"), "clause")).alias("theme"))
    )
    themes_df = (
        salted_lookup_join(
            salted_lookup_join(note_counts_df, type_counts_df, ["break_type"]),
            theme_names_df,
            ["phrase"],
            "left",
        )
        .groupBy(
            coalesce("theme", lit(OTHER)).alias("theme"), "break_type", "type_notes"
        )
        .agg(F.sum("n").alias("note_count"), F.min("example").alias("example_break_id"))
    )
    share_pct = percent(col("note_count"), col("type_notes"))
    return themes_df.select(
        "theme",
        "break_type",
        "note_count",
        share_pct.alias("share_of_type_pct"),
        "example_break_id",
    )
