"""Queries that run each operator with its production parameters on the `documents` table of a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe
from blotter.llm.documents import in_fold, read_documents, read_labels
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.language_id import fit_language_model, identify_languages
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.merges import Vocabulary
from blotter.llm.mixing import mix, tempered_weights
from blotter.llm.pseudonyms import pseudonymise
from blotter.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from blotter.llm.quality_rules import apply_rules, with_text_statistics, learn_rules
from blotter.llm.simhash import find_near_duplicates
from blotter.llm.token_shards import TokenShards
from blotter.llm.tokenising import Encoding
from blotter.scratch import new_scratch_path, store

# Weight each source by the square root of its size so that the largest does not dominate.
SOURCE_WEIGHTS = tempered_weights(temperature=2.0)
# Spark config entry holding the pseudonymisation key. The fallback key is public and provides no protection.
KEY_SETTING = "spark.blotter.pseudonyms.secret"
DEMONSTRATION_KEY = "demonstration"
END_OF_DOCUMENT = 1
# Test folds held out from training, each as (remainder, divisor).
_QUALITY_TEST_FOLD = (0, 5)
_LANGUAGE_TEST_FOLD = (2, 4)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base filter and the rules learned from labels."""
    document_stats = store(
        with_text_statistics(
            read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    evaluated = apply_rules(
        document_stats, learn_rules(document_stats, read_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal identifiers in each document with pseudonyms."""
    key = spark.conf.get(KEY_SETTING, DEMONSTRATION_KEY)
    return pseudonymise(read_documents(spark, data_dir), key).select(
        "doc_id", "text", "replacements"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the representative to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, with each source at its target weight."""
    return mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        fit_language_model(documents.filter(~held_out)),
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(
        documents, train_quality_classifier(documents, read_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", in_fold(*_QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    shards = TokenShards(spark, new_scratch_path(spark, "tokens"))
    encoding = Encoding.from_file(
        _tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, by_word=True
    )
    shards.write(read_documents(spark, data_dir), encoding)
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on all but the held-out fold, using documents labelled good as positives. Other labels are ignored."""
    return fit_quality_model(
        documents.filter(~in_fold(*_QUALITY_TEST_FOLD)), labels.filter("quality = 1")
    )


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return each row's token `ids`, token count, and SHA-256 digests of the ids and the decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(_tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(F.col("ids"), vocabulary)
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias(
        "decoded_sha256"
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return byte_bpe.encode(documents, vocabulary).select(
        "doc_id", n_tokens, *digests, "ids"
    )


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
