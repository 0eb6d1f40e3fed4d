"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing, tokenisation.

Each stage takes (spark, documents, data directory) and processes the full output of the previous stage. All but the
last preserve the input columns. Null texts are treated as empty, rows with null or duplicate ids get no special
handling, and empty input produces empty output. See each operator's docstring for details.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.documents import read_documents, read_labels, apply_preserving_columns
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.mixing import mix
from blotter.llm.quality_classifier import score_quality
from blotter.llm.queries import (
    SOURCE_WEIGHTS,
    encode_and_decode,
    train_quality_classifier,
)
from blotter.llm.simhash import drop_near_duplicates
from blotter.scratch import store
from blotter.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and the `labels` table, and keep the predicted positives."""
    model = train_quality_classifier(docs, read_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match earlier lines and recompute `n_chars`. No documents are dropped."""
    return apply_preserving_columns(docs, remove_repeated_lines).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Documents with no words form a single group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, then shuffle. Upsampled copies keep their id."""
    return apply_preserving_columns(docs, lambda df: mix(df, SOURCE_WEIGHTS), "source")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including copies, with digests for verifying encoding and decoding."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a folder's raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
