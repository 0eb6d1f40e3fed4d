"""Evaluate the model-training queries on held-out documents from the sample corpus."""

import zlib

from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.documents import read_documents, read_labels


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


def test_language_accuracy_on_held_out_documents(spark, data_dirs):
    predictions_df = queries.document_languages(spark, data_dirs["sample"])
    rows = predictions_df.join(
        read_documents(spark, data_dirs["sample"]).select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 4) == 2) for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_classifier_meets_per_class_recall(spark, data_dirs):
    scores_df = queries.quality_scores(spark, data_dirs["sample"])
    rows = scores_df.join(read_labels(spark, data_dirs["sample"]), "doc_id").collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 5) == 0) for row in rows)
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.quality == quality and (row.held_out or not quality)
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_quality_rules_agree_with_labels(spark, data_dirs):
    verdicts_df = queries.quality_rule_verdicts(spark, data_dirs["sample"]).filter(
        "not base_failed"
    )
    accuracy = F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
    assert (
        verdicts_df.join(read_labels(spark, data_dirs["sample"]), "doc_id")
        .agg(accuracy)
        .first()[0]
        >= 0.98
    )
