"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its features
are the character n-grams of words, hashed into a fixed number of buckets. It is trained by stochastic
gradient descent on a bounded sample and calibrated on a held-out part of that sample.
Inference is a single pass over the full texts, with no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import uniform, text_or_empty
from blotter.llm.expressions import with_struct_fields

UNDETERMINED = "und"
SAMPLE_ROWS = 4_000
MIN_SCORE = 0.8
BUCKET_BITS = 16
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

_CHARACTERS_AT_ONCE = 2**14
# An odd multiplier with well-mixed bits, 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")
_EPOCHS = 8
_LEAST_STEPS = 8_000
_LEARNING_RATE = 1.0
_CALIBRATION_FOLDS, _CALIBRATION_DRAWS = 5, 4_000
# Number of subwords sampled per document in training and calibration, ranging from about a word to a page.
_SUBSAMPLE_SIZES = 2 ** np.arange(3, 10)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


class SubwordHasher:
    """Splits texts into hashed n-grams of lower-case letters and marks. Any other character is a word boundary."""

    def __init__(self):
        categories = np.array(
            [unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)]
        )
        self._in_words = np.isin(categories, ["L", "M"])

    def buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the bucket ids of all subwords in bounded chunks. Yield nothing if the text has no letters."""
        lowered = text.decode(errors="replace").lower()
        if not any(map(str.isalpha, lowered)):
            return
        padded = f" {lowered} "
        for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
            chunk = padded[start : start + _CHARACTERS_AT_ONCE + MAX_SUBWORD_LENGTH - 1]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            word_mask = self._in_words[code_points]
            yield self._hash(np.where(word_mask, code_points, _BOUNDARY), word_mask)

    @staticmethod
    def _hash(code_points: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
        """Hash subwords into buckets. A subword must contain a letter and may have a boundary only at either end."""
        hashes = code_points * _HASH_MULTIPLIER
        valid = word_mask
        subword_hashes = []
        for length in range(1, MAX_SUBWORD_LENGTH + 1):
            subword_hashes.append(
                hashes[:_CHARACTERS_AT_ONCE][valid[:_CHARACTERS_AT_ONCE]]
            )
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length:]
            ) * _HASH_MULTIPLIER
            valid = (
                word_mask[:-1] | word_mask[1:]
                if length == 1
                else valid[:-1] & word_mask[length - 1 : -1]
            )
        return np.concatenate(subword_hashes) >> (32 - BUCKET_BITS)


class TrainingExample(NamedTuple):
    """A labelled text, represented by its distinct bucket ids and their cumulative counts."""

    language: int
    buckets: np.ndarray
    totals: np.ndarray

    def draw(self, rng: np.random.Generator) -> np.ndarray:
        """Sample a random number of subwords. Their mean embedding is an unbiased estimate of the full text's."""
        size = min(
            _SUBSAMPLE_SIZES[rng.integers(len(_SUBSAMPLE_SIZES))], self.totals[-1]
        )
        return self.buckets[
            np.searchsorted(
                self.totals, rng.integers(self.totals[-1], size=size), "right"
            )
        ]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier with length-dependent temperature scaling.

    Logits are divided by `temperature` * sqrt(1 + `short_text` / subword count), as a mean of few subwords is noisy.
    """

    languages: tuple[str, ...]
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    short_text: float = 0.0
    least_score: float = MIN_SCORE

    def probabilities(
        self, mean_embeddings: np.ndarray, num_subwords: np.ndarray | int
    ) -> np.ndarray:
        return _softmax(
            mean_embeddings
            @ self.output
            / (self.temperature * np.sqrt(1 + self.short_text / num_subwords))
        )

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected for low confidence."""
        embedding_sum = np.zeros(DIMENSIONS)
        num_subwords = 0
        for buckets in self.subwords.buckets(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        if not num_subwords or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = self.probabilities(embedding_sum / num_subwords, num_subwords)
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.least_score


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, its calibrated probability `score`, and the low-confidence flag `rejected`.

    Predictions depend only on the full text, so null ids and duplicate rows pass through. Texts that are null or
    have no letters are labelled `und` with score 0 and rejected, as are all texts if the model has no languages.
    Ties resolve to the language that sorts first.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text.as_py()) for text in texts], _PREDICTION_TYPE
        )

    return with_struct_fields(documents, predict(text_or_empty().cast("binary")))


def fit_language_model(
    documents: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    least_score: float = MIN_SCORE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on at most `sample_rows` documents, roughly balanced by language.

    Rows with a null `lang` or no letters are ignored. Scores are calibrated to the probability of being correct
    for texts of any length, and predictions scoring below `least_score` are rejected.
    """
    hasher = SubwordHasher()
    rng = np.random.default_rng(seed)
    sample = _stratified_sample(documents, hasher, sample_rows, seed)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    training_set, calibration_set = [], []
    for label, language in enumerate(languages):
        language_sample = sample.filter(
            pa.array([lang == language for lang in sample["lang"].to_pylist()])
        )
        for row_number, (buckets, counts) in enumerate(
            zip(language_sample["buckets"], language_sample["counts"]), 1
        ):
            example = TrainingExample(
                label, buckets.values.to_numpy(), counts.values.to_numpy().cumsum()
            )
            (
                training_set if row_number % _CALIBRATION_FOLDS else calibration_set
            ).append(example)
    model = LanguageModel(
        languages,
        hasher,
        *_train(training_set, len(languages), rng),
        least_score=least_score,
    )
    return _calibrate(model, calibration_set, rng) if calibration_set else model


def _stratified_sample(
    documents: DataFrame, hasher: SubwordHasher, max_rows: int, seed: int
) -> pa.Table:
    """Return `lang`, `buckets` and `counts` per sampled document. Each bucket is listed once, however long the text."""
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = (
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").take(max_rows)
    )
    sampling_rate = F.when(F.lit(False), 0.0)
    for lang, row_count in language_counts:
        sampling_rate = sampling_rate.when(
            F.col("lang") == lang, max_rows / len(language_counts) / row_count
        )
    sampling_key = uniform(F.lit(seed), F.col("doc_id"), F.col("text")) / sampling_rate

    @F.arrow_udf("buckets array<int>, counts array<int>")
    def count_subwords(texts: pa.Array) -> pa.Array:
        buckets, counts = [], []
        for text in texts:
            histogram = np.zeros(2**BUCKET_BITS, np.int32)
            for chunk_buckets in hasher.buckets(text.as_py()):
                np.add.at(histogram, chunk_buckets, np.int32(1))
            buckets.append(np.flatnonzero(histogram).astype(np.int32))
            counts.append(histogram[buckets[-1]])
        columns = [
            pa.array(column, pa.list_(pa.int32())) for column in (buckets, counts)
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "counts"])

    sampled = labelled.select("lang", "text", sampling_key.alias("draw")).filter(
        "draw < 1"
    )
    features = with_struct_fields(
        sampled, count_subwords(F.col("text").cast("binary"))
    ).drop("text")
    return (
        features.filter("size(buckets) > 0")
        .orderBy("draw", "lang")
        .limit(max_rows)
        .toArrow()
    )


def _train(
    examples: Sequence[TrainingExample], num_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output weights. Embeddings start at zero, so unseen subwords favour no language."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(DIMENSIONS, num_languages)).astype(np.float32)
    num_steps = max(_EPOCHS * len(examples), _LEAST_STEPS) if examples else 0
    for step in range(num_steps):
        example = examples[rng.integers(len(examples))]
        buckets, counts = np.unique(example.draw(rng), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        gradient = _softmax(mean_embedding @ output_weights)
        gradient[example.language] -= 1
        gradient *= _LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] -= np.outer(frequencies, output_weights @ gradient)
        output_weights -= np.outer(mean_embedding, gradient)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, examples: Sequence[TrainingExample], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the logit scaling that maximises the likelihood of held-out examples of all lengths."""
    batch = [examples[i % len(examples)] for i in range(_CALIBRATION_DRAWS)]
    samples = [example.draw(rng) for example in batch]
    mean_embeddings = np.array(
        [model.embeddings[buckets].mean(axis=0) for buckets in samples], float
    )
    sizes = np.array([[len(buckets)] for buckets in samples])
    labels = np.array([example.language for example in batch])

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(mean_embeddings, sizes)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    grid = product(np.geomspace(1 / 32, 8, 17), (0, 8, 32, 128, 512))
    return max(
        (
            replace(model, temperature=temp, short_text=penalty)
            for temp, penalty in grid
        ),
        key=log_likelihood,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
