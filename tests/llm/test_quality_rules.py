import random
import re
from collections import Counter

from blotter.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_rules,
    with_text_statistics,
    learn_rules,
)
from blotter.llm.text_statistics import FEATURES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_labelled_texts,
    collect_sorted,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
FEATURE_SCHEMA = ", ".join(["doc_id bigint", *[f"{name} double" for name in FEATURES]])


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
        not failed,
    )


def test_text_statistics_and_base_filter_match_reference(cluttered):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a\n", "é#\t", " ", "\n", "b\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    padding = " ".join(f"w{n}" for n in range(39))
    texts += [
        "a a a a a",
        "a a a a a a",
        f"a b c d e {padding} a b c d e",
        f"a b c d e {padding} x a b c d e",
    ]
    rows = EDGE_CASE_TEXTS + list(enumerate(texts, 100))
    result_df = apply_rules(with_text_statistics(cluttered(rows)), DecisionList())
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert collect_sorted(result_df.select(*columns)) == collect_sorted(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_learned_rules_generalize_to_held_out_documents(documents, frame):
    labelled_rows = generate_labelled_texts(450)
    features_df = with_text_statistics(
        documents([row[:2] for row in labelled_rows])
    ).cache()
    labels = [(doc_id, quality) for doc_id, _, quality in labelled_rows[:300]]
    rules = learn_rules(
        features_df,
        frame(LABEL_SCHEMA, [*labels, *labels[:9], (None, 0), (301, None), (10**6, 0)]),
    )
    predictions = dict(
        apply_rules(features_df, rules).select("doc_id", "kept").collect()
    )
    assert (
        sum(
            predictions[doc_id] != quality for doc_id, _, quality in labelled_rows[300:]
        )
        <= 2
    )


def test_learns_conjunction_and_prunes_label_noise(frame):
    rng = random.Random(4)
    rows = [
        {"doc_id": n} | {name: rng.random() for name in FEATURES} for n in range(3000)
    ]
    true_labels = [
        not (row["digit_share"] > 0.6 and row["log_words"] <= 0.4) for row in rows
    ]
    noisy_labels = [
        (n, int(label != (rng.random() < 0.02))) for n, label in enumerate(true_labels)
    ]
    rules = learn_rules(frame(FEATURE_SCHEMA, rows), frame(LABEL_SCHEMA, noisy_labels))
    directions = {(condition.feature, condition.above) for condition in rules.rules[0]}
    assert directions == {("digit_share", True), ("log_words", False)}
    predictions = (
        frame(FEATURE_SCHEMA, rows).select(rules.first_match().isNull()).collect()
    )
    assert sum(row[0] != label for row, label in zip(predictions, true_labels)) < 30


def test_first_match_returns_name_of_first_matching_rule(frame):
    rules = DecisionList(
        ((Condition("digit_share", True, 0.5),), (Condition("log_words", False, 2),))
    )
    df = frame(
        "digit_share double, log_words double", [(0.6, 1.0), (0.5, 2.0), (0.5, 2.1)]
    )
    rule_names = [row[0] for row in df.select(rules.first_match()).collect()]
    assert rule_names == ["digit_share > 0.5", "log_words <= 2", None]


def test_learns_no_rules_from_empty_input_or_only_positive_labels(
    documents, cluttered, frame
):
    assert (
        learn_rules(with_text_statistics(documents([])), frame(LABEL_SCHEMA, []))
        == DecisionList()
    )
    assert (
        learn_rules(
            with_text_statistics(cluttered(EDGE_CASE_TEXTS)),
            frame(LABEL_SCHEMA, [(1, 1), (6, 1), (7, None)]),
        )
        == DecisionList()
    )
    assert (
        apply_rules(with_text_statistics(documents([])), DecisionList()).collect() == []
    )
