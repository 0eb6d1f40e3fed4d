import random

import numpy as np
import pytest

from blotter.llm import language_id
from blotter.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_prose, collect_sorted


def texts(count, num_words, seed):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (doc_id, generate_prose(rng, num_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(cluttered):
    unusable_rows = [(900, "123 ...", "xx"), (901, None, "xx"), *EDGE_CASE_TEXTS]
    return fit_language_model(
        cluttered(texts(600, 60, 0) + unusable_rows), sample_rows=150
    )


def test_identifies_held_out_texts_including_rare_languages(documents, model):
    predictions = identify_languages(documents(texts(300, 15, 1)), model).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in predictions
    )


def test_single_word_scores_are_calibrated(model):
    rng = random.Random(2)
    cases = [
        (model.predict(generate_prose(rng, 1, lang).encode()), lang)
        for lang in list(SYLLABLES) * 300
    ]
    accuracy = np.mean([predicted == lang for (predicted, _, _), lang in cases])
    assert np.mean([score for (_, score, _), _ in cases]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_unknown_script_is_assigned_a_known_language_but_rejected(model):
    language, score, rejected = model.predict(
        "これは日本語で書かれた文章であり学習した言語ではありません".encode()
    )
    assert language in SYLLABLES and score < 0.9 and rejected


def test_prediction_uses_the_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_prose(rng, 4000, 'en')} {generate_prose(rng, 16_000, 'fr')}".encode()
        )[0]
        == "fr"
    )


def test_chunking_preserves_subwords(model, monkeypatch):
    text = generate_prose(random.Random(4), 50, "de").encode()
    unchunked_buckets = np.concatenate(list(model.subwords.buckets(text)))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert sorted(np.concatenate(list(model.subwords.buckets(text)))) == sorted(
        unchunked_buckets
    )
    assert sum(map(len, model.subwords.buckets(b"Ab!"))) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )


def test_handles_edge_case_rows(cluttered, model):
    rows = [*EDGE_CASE_TEXTS, (50, "12 + 3 😀 ́")]
    predictions = identify_languages(cluttered(rows), model).collect()
    assert model.languages == ("de", "en", "fr")
    assert collect_sorted(
        (row.doc_id, row.text) for row in predictions
    ) == collect_sorted(rows)
    undetermined_ids = {
        row.doc_id
        for row in predictions
        if (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    }
    assert undetermined_ids == {1, 2, 3, 50}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_empty_training_or_prediction_input(documents, model):
    untrained_model = fit_language_model(documents([]))
    assert {
        row.lang_pred
        for row in identify_languages(
            documents(EDGE_CASE_TEXTS), untrained_model
        ).collect()
    } == {"und"}
    assert identify_languages(documents([]), model).collect() == []
