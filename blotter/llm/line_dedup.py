"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

Identical lines are reduced to one token set before the similarity join, so a line may occur any number of
times. Only lines that are duplicated or have a candidate match are then looked up in the texts.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.documents import document_key, split_lines
from blotter.llm.expressions import (
    get_stashed_column,
    bind,
    restore_columns,
    stash_columns,
)
from blotter.llm.similarity_join import (
    Sketcher,
    find_candidate_entries,
    column_sketches,
    explode_lines,
    find_duplicate_ids,
)
from blotter.operators.joins import broadcast_if_small
from blotter.operators.versions import get_first_row_per_key
from blotter.scratch import store

SIMILARITY = 0.8


def remove_repeated_lines(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    sketcher: Sketcher = column_sketches,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add or replace `removed_lines` with their zero-based line numbers.

    Two lines match if their word sets have a Jaccard similarity of at least `similarity`. A line is removed if it
    matches any earlier line, even one that is also removed. Lines are ordered by `doc_id` (nulls last), then by
    line number; documents that share an id are ordered by text hash. Rows with the same id and text count as
    one document and get the same result. Lines without words are kept, and null or empty texts are unchanged.
    Every row is returned with all its columns, even if its text ends up empty. The choice of `sketcher`
    affects performance but not the result.
    """
    duplicate_lines = _find_duplicate_lines(documents, similarity, sketcher)
    keyed = documents.select(
        document_key().alias("document"), *stash_columns(documents)
    )
    original_text = get_stashed_column(documents, "text")
    joined = keyed.join(
        broadcast_if_small(duplicate_lines, 64 + 4 * F.size("numbers")),
        "document",
        "left",
    )

    def drop_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    text = F.when(F.isnull("numbers"), original_text).otherwise(
        bind(split_lines(original_text), drop_lines)
    )
    return joined.select(
        restore_columns(
            documents, text=text, removed_lines=F.coalesce("numbers", F.array())
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, similarity: float, sketcher: Sketcher
) -> DataFrame:
    """Return each `document` (its `document_key`) that has duplicate lines, with their sorted line `numbers`."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    spark = documents.sparkSession
    threshold = Fraction(similarity).limit_denominator()
    entries = find_candidate_entries(sketcher(documents, threshold), threshold)
    candidate_ids = broadcast_if_small(entries.select("id").distinct(), F.lit(8))
    _clean_up_shuffle_files(spark)
    # Compute the document key before exploding lines, and flatten it because plain columns are cheaper than a struct.
    keyed = documents.select(document_key().alias("document"), "text").select(
        "document.*", "text"
    )
    key_cols = keyed.drop("text").columns
    candidates = store(
        explode_lines(keyed, *key_cols).join(candidate_ids, "id", "left_semi")
    )
    sort_order = [F.asc_nulls_last("doc_id"), F.col("text_hash"), F.col("number")]
    first_occurrences = store(
        get_first_row_per_key(candidates, ["id", "text"], *sort_order)
    )
    _clean_up_shuffle_files(spark)
    duplicate_ids = broadcast_if_small(
        find_duplicate_ids(entries, first_occurrences, sort_order, threshold), F.lit(8)
    )
    join_keys = ["id", *key_cols, "number"]
    retained = broadcast_if_small(
        first_occurrences.join(duplicate_ids, "id", "left_anti").select(join_keys),
        F.lit(8 * len(join_keys)),
    )
    duplicates = candidates.join(
        retained,
        [candidates[name].eqNullSafe(retained[name]) for name in join_keys],
        "left_anti",
    )
    line_numbers = duplicates.groupBy(*key_cols).agg(
        F.sort_array(F.array_distinct(F.collect_list("number"))).alias("numbers")
    )
    return line_numbers.select(F.struct(*key_cols).alias("document"), "numbers")


def _clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC. Spark deletes a step's shuffle files only on GC, and only after the next step has run."""
    spark._jvm.System.gc()
