import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from blotter.llm.mixing import (
    fixed_weights,
    mix,
    poisson_quantile,
    compute_sampling_rates,
    tempered_weights,
)
from tests.llm.corpora import EDGE_CASE_TEXTS


def reference_poisson_quantile(probability, mean):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        if cdf > probability:
            return k


def test_poisson_quantile_matches_reference_for_small_and_large_means(frame):
    cases = [
        (p, mean)
        for p in (1e-6, 0.2, 0.5, 0.9, 0.999999)
        for mean in (0.0, 0.01, 1.0, 7.5, 139.0, 900.0, 20_000.0)
    ]
    quantiles_df = frame("p double, mean double", cases).select(
        poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_mix_matches_weights_and_order_is_independent_of_partitioning(documents):
    rows = [
        (
            n,
            "x" * (10 + n % 7),
            "en",
            ["web", "web", "web", "books", None, "unwanted"][n % 6],
        )
        for n in range(12_000)
    ]
    weights = fixed_weights({"web": 2, "books": 5, None: 3, "absent": 9})
    mixed_rows = mix(documents(rows), weights, epochs=2).collect()
    source_fractions = Counter()
    target_size = 2 * sum(len(row[1]) for row in rows)
    for row in mixed_rows:
        source_fractions[row.source] += len(row.text) / target_size
    assert source_fractions == pytest.approx(
        {"web": 0.2, "books": 0.5, None: 0.3}, rel=0.04
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)
    assert (
        sum(
            previous.doc_id == current.doc_id
            for previous, current in zip(mixed_rows, mixed_rows[1:])
        )
        < 20
    )
    assert (
        mix(documents(rows).repartition(7), weights, epochs=2).collect() == mixed_rows
    )


def test_document_can_be_upsampled_thousands_of_times(documents):
    rows = [(0, "x", "en", "tiny"), (1, "y" * 9_999, "en", "large")]
    mixed_df = mix(documents(rows), fixed_weights({"tiny": 1, "large": 1}))
    copy_indices = [row["copy"] for row in mixed_df.filter("doc_id = 0").collect()]
    assert sorted(copy_indices) == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(5_000, rel=0.06)


def test_sampling_rates_follow_temperature_and_are_zero_for_empty_sources(documents):
    rows = [(0, "x" * 900, None, "a"), (1, "x" * 100, None, "b"), (2, None, None, "c")]
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(
            documents(rows), tempered_weights(2)
        ).collect()
    }
    assert rates == pytest.approx({"a": 750 / 900, "b": 2.5, "c": 0})


def test_handles_edge_case_rows(cluttered):
    input_df = cluttered(EDGE_CASE_TEXTS)
    mixed_df = mix(input_df, tempered_weights(1), epochs=20)
    assert mixed_df.columns == input_df.columns
    copy_counts = Counter((row.doc_id, row.text) for row in mixed_df.collect())
    assert (
        copy_counts.keys() == set(EDGE_CASE_TEXTS)
        and copy_counts[6, "the same row twice"] % 2 == 0
    )


def test_empty_input_or_weights_return_no_rows(documents):
    assert mix(documents([]), tempered_weights(2)).collect() == []
    assert mix(documents(EDGE_CASE_TEXTS), fixed_weights({})).collect() == []
