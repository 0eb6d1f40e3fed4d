"""Document readers, word splitting and document keys shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.expressions import get_stashed_column, restore_columns, stash_columns
from blotter.operators.versions import get_first_row_per_key

# Words are separated by spaces and by these other ASCII whitespace characters.
_SEPARATORS = r"[\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_FRACTION_BITS = 53


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    # Splitting on a single literal character is several times faster than splitting on a regex.
    normalised = F.when(
        text.rlike(_SEPARATORS), F.regexp_replace(text, _SEPARATORS, " ")
    ).otherwise(text)
    return F.array_remove(F.split(normalised, " "), "")


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    return text.rlike(_WORD_CHARACTER)


def document_key() -> Column:
    """Build a compact key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return named_struct(
        unnamed=F.isnull("doc_id"), doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )


def select_one_per_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of `documents`, with all columns, for each `key` value in the single-column `keys_df`."""
    keyed_df = documents.select(key.alias("key"), *stash_columns(documents))
    # Use the other columns as a tiebreaker for rows with the same id and text, so the result is deterministic.
    tiebreaker = F.struct(keyed_df.drop(get_stashed_column(documents, "text")).columns)
    deduplicated_df = get_first_row_per_key(
        keyed_df, ["key"], F.xxhash64(tiebreaker.cast("string"))
    )
    return deduplicated_df.join(keys_df.toDF("key"), "key", "left_semi").select(
        restore_columns(documents)
    )


def apply_preserving_columns(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply `operator` and return its rows and texts with exactly the columns of `documents`.

    The operator receives `doc_id`, `text` and `input_cols`. The original columns pass through under
    temporary names, so the columns it adds cannot overwrite them.
    """
    result_df = operator(
        documents.select("doc_id", "text", *input_cols, *stash_columns(documents)).drop(
            get_stashed_column(documents, "text")
        )
    )
    return result_df.select(restore_columns(documents, text=F.col("text")))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seeds`, so task retries get the same value."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )
