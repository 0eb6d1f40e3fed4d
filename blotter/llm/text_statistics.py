"""Language-agnostic text quality counts and ratios, as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.documents import has_word, split_lines, words
from blotter.llm.expressions import bind

WINDOW_WORDS = 5
_SYMBOLS = "[#*$%&|<>]"
# Ratio features for model training, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "lines_per_word": ("n_lines", "n_words"),
}
FEATURES = (*_RATIOS, "log_words")


def compute_text_statistics(text: Column) -> Column:
    """Return a struct with the `counts` of a non-null text, followed by its `FEATURES`. 0 / 0 is treated as 0."""

    def with_features(text_counts: Column) -> Column:
        stats = text_counts
        for name, (numerator, denominator) in _RATIOS.items():
            stats = stats.withField(
                name,
                text_counts[numerator] / F.greatest(text_counts[denominator], F.lit(1)),
            )
        return stats.withField("log_words", F.log1p(text_counts.n_words))

    return bind(counts(text), with_features)


def counts(text: Column) -> Column:
    """Return a struct of counts over the whole text.

    - `n_words`, `n_distinct_words`, and `n_doubled_words` (words equal to the previous word)
    - `word_chars` (code points in words), and among them `n_symbols`, `n_capitals` and `n_digits`
    - `n_lines` (lines that contain a word), and among them `n_dup_lines` (duplicates of an earlier line)
    - `n_repeat_words` (words covered by a 5-gram that occurs at least twice, including its first occurrence)
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_doubled_words": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return named_struct(
            **{name: metric.cast("bigint") for name, metric in metrics.items()}
        )

    parsed = named_struct(
        found=words(text), filled=F.filter(split_lines(text), has_word)
    )
    return bind(parsed, lambda fields: build_counts(fields.found, fields.filled))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated 5-grams, matching first by hash (packed with the start offset), then word by word.

    The last four n-grams are shorter than five words and differ in length, so they never match another.
    """

    def hash_ngram(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            word, *[F.get(tokens, start + offset) for offset in range(1, WINDOW_WORDS)]
        )
        return F.shiftleft(ngram_hash.cast("bigint"), 32) + start

    def extract_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return named_struct(
            window=F.concat_ws(" ", F.slice(tokens, start + 1, WINDOW_WORDS)),
            start=start,
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    candidates = _find_duplicates_by_key(
        F.transform(tokens, hash_ngram), lambda packed: F.shiftright(packed, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, extract_ngram), lambda ngram: ngram.window
    )
    return bind(F.sort_array(repeated.start), count_covered_words)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` is not unique. Items must sort by that key, so that duplicates end up adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return bind(F.sort_array(items), keep_duplicates)
