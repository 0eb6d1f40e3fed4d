import numpy as np
import pytest

from blotter.llm.quality_classifier import (
    QualityModel,
    estimate_prior,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_labelled_texts, collect_sorted

LABELLED_TEXTS = generate_labelled_texts(1500)


@pytest.fixture(scope="module")
def model(cluttered, frame):
    positive_ids = [
        (doc_id,)
        for doc_id, _, quality in LABELLED_TEXTS[:1000]
        if quality and doc_id % 3
    ]
    corpus_df = cluttered(
        [row[:2] for row in LABELLED_TEXTS[:1000]] + [(None, None), (None, "")]
    )
    return fit_quality_model(
        corpus_df,
        frame("doc_id bigint", [*positive_ids, *positive_ids[:5], (None,), (-1,)]),
        sample_rows=600,
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_positive_class_prior(prior):
    rng = np.random.default_rng(0)
    positives, unlabelled = rng.normal(size=(2, 6000, 3))
    unlabelled[rng.random(6000) > prior, 1] += 5
    positives[:, 0] = unlabelled[:, 0] = 1
    assert estimate_prior(positives, unlabelled) == pytest.approx(prior, abs=0.03)


def test_rejects_held_out_low_quality_texts_without_negative_labels(documents, model):
    assert model.prior == pytest.approx(0.8, abs=0.06)
    scored_df = score_quality(
        documents([row[:2] for row in LABELLED_TEXTS[1000:]]), model
    )
    assert (
        sum(
            row.predicted != quality
            for row, (_, _, quality) in zip(scored_df.collect(), LABELLED_TEXTS[1000:])
        )
        <= 2
    )


def test_edge_case_scores_depend_only_on_text(cluttered, model):
    scored_rows = score_quality(cluttered(EDGE_CASE_TEXTS), model).collect()
    assert collect_sorted(
        (row.doc_id, row.text) for row in scored_rows
    ) == collect_sorted(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in EDGE_CASE_TEXTS}
    )


def test_scores_default_to_one_half_without_training_examples(documents, frame):
    empty_labels_df = frame("doc_id bigint", [])
    assert (
        fit_quality_model(documents([]), empty_labels_df)
        == fit_quality_model(documents(EDGE_CASE_TEXTS), empty_labels_df)
        == QualityModel()
    )
    assert {
        row.score
        for row in score_quality(documents(EDGE_CASE_TEXTS), QualityModel()).collect()
    } == {0.5}
    assert score_quality(documents([]), QualityModel()).collect() == []
