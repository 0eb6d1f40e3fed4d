import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blotter.llm import queries, similarity_join
from blotter.llm.array_sketches import array_sketches
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.operators import joins
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, split_words

parametrize_sketchers = pytest.mark.parametrize(
    "sketcher", [similarity_join.column_sketches, array_sketches]
)


def brute_force(rows, similarity="0.8"):
    seen_word_sets = []
    results = {}
    threshold = Fraction(similarity)
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = set(split_words(line))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def collect_results(df):
    return collect_sorted(df.select("doc_id", "text", "removed_lines"))


@parametrize_sketchers
def test_handles_edge_case_rows_and_threshold_boundary(cluttered, sketcher):
    boundary_rows = [
        (20, "a b c d\n\nq r s"),
        (21, "d c\tb a e e\n\nq r s t"),
        (22, "a b c d e f\nown line\nline  own"),
        (23, "q r s"),
    ]
    input_df = cluttered(EDGE_CASE_TEXTS + boundary_rows)
    result_df = remove_repeated_lines(input_df, sketcher=sketcher)
    assert result_df.columns == input_df.columns
    actual = collect_results(result_df)
    assert actual == collect_sorted(brute_force(EDGE_CASE_TEXTS + boundary_rows))
    # Jaccard similarity 4/5 meets the threshold and 3/4 does not. Later lines are also matched against removed lines.
    expected = [(21, "\nq r s t", [0]), (22, "own line", [0, 2]), (23, "", [0])]
    assert [row for row in actual if row[0] in (21, 22, 23)] == expected


@parametrize_sketchers
@pytest.mark.parametrize("similarity", ["0.6", "0.8"])
def test_matches_brute_force_on_near_duplicate_clusters(
    documents, monkeypatch, similarity, sketcher
):
    # Degrade the word frequency ordering with few hash buckets, and disable broadcasts. Neither should affect the result.
    monkeypatch.setattr(similarity_join, "RARITY_CELLS", 64)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(900)]
    originals = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 20, 20, 60, 300)
    ]

    def generate_line():
        original = originals[6] if rng.random() < 0.4 else rng.choice(originals)
        noise_rate = rng.choice([0, 0.05, 0.1, 0.2, 0.3])
        return " ".join(
            rng.choice([*vocabulary[:40], ""]) if rng.random() < noise_rate else word
            for word in original
        )

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 6))))
        for n in range(200)
    ]
    actual = collect_results(
        remove_repeated_lines(documents(rows), float(similarity), sketcher)
    )
    assert actual == collect_sorted(brute_force(rows, similarity))


@parametrize_sketchers
@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_empty_or_blank_input_is_unchanged(documents, rows, sketcher):
    assert collect_results(
        remove_repeated_lines(documents(rows), sketcher=sketcher)
    ) == [(*row, []) for row in rows]


def test_rejects_invalid_similarity_threshold(documents):
    with pytest.raises(ValueError):
        remove_repeated_lines(documents([]), 0)


def test_query_runs_without_python_workers(
    spark, documents, tmp_path, monkeypatch, capsys
):
    rows = [(1, "a b c d e\nf g"), (2, "e  d\x0bc b\r\nh"), (3, "f g")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    monkeypatch.setattr(type(documents([])), "write", property(explain_and_get_writer))
    result_df = queries.deduplicated_lines(spark, str(tmp_path))
    result_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.findall("InArrow|InPandas|EvalPython", plans)
    assert collect_results(result_df) == collect_sorted(brute_force(rows))


def test_word_frequencies_include_every_occurrence(documents, frame):
    words_df = frame(
        "word string",
        [(word,) for _, text in EDGE_CASE_TEXTS for word in split_words(text)],
    )
    expected_df = words_df.groupBy(
        F.pmod(F.xxhash64("word"), similarity_join.RARITY_CELLS)
    ).count()
    assert collect_sorted(
        similarity_join._count_words_by_cell(documents(EDGE_CASE_TEXTS))
    ) == collect_sorted(expected_df)


def test_counting_and_sketching_share_a_single_scan(spark, documents):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text, "string")
    corpus_df = documents([(1, "a b a\nc"), (2, "d e f g h")]).withColumn(
        "text", counting_udf("text")
    )
    sketches_df = similarity_join.column_sketches(corpus_df, Fraction("0.8"))
    assert collect_sorted(sketches_df.select("size", F.size("prefix"))) == [
        (1, 1),
        (2, 1),
        (5, 2),
    ]
    assert read_count.value == 2
    assert not similarity_join._build_token_sets(corpus_df).storageLevel.useDisk


def test_near_duplicates_of_first_line_are_each_verified_once(documents, monkeypatch):
    original_verify = similarity_join._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity_join, "_verified", count_and_verify)
    common_prefix = " ".join(f"w{n}" for n in range(30))
    rows = [(n, f"{common_prefix} own{n}") for n in range(25)]
    assert collect_results(remove_repeated_lines(documents(rows))) == collect_sorted(
        brute_force(rows)
    )
    assert sum(pair_counts) == len(rows) - 1
