"""Operators that number rows or write files give the same result when tasks fail partway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.token_shards import TokenShards
from blotter.llm.tokenising import Encoding
from tests.llm.corpora import collect_sorted


@pytest.fixture
def steady_and_failing(spark, configure):
    """Return two DataFrames of the same documents. In the second, each task's first attempt fails after some batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})

    @F.udf("string")
    def fail_first_attempt(doc_id, text):
        if doc_id % 300 == 250 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    baseline_df = spark.range(600, numPartitions=2).selectExpr(
        "id as doc_id", "concat('text ', id % 70) as text"
    )
    return baseline_df, baseline_df.withColumn(
        "text", fail_first_attempt("doc_id", "text")
    )


def test_exact_dedup_is_unaffected_by_task_retries(steady_and_failing):
    expected, actual = (
        collect_sorted(find_exact_duplicates(documents_df))
        for documents_df in steady_and_failing
    )
    assert actual == expected


def test_token_shards_are_unaffected_by_task_retries(
    spark, steady_and_failing, tokenizer_file, tmp_path
):
    shards = TokenShards(spark, str(tmp_path))
    results = []
    for documents_df in steady_and_failing:
        shards.write(
            documents_df, Encoding.from_file(tokenizer_file("word_bpe_49k.json"), 1)
        )
        results.append(collect_sorted(shards.documents()))
    assert results[0] == results[1] and len(results[0]) == 600
