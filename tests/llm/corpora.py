"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "en": "th er on an re he in ed nd ing sh wh".split(),
    "de": "sch ung keit ein ber tz pf ach ü ö ß zu".split(),
    "fr": "eau aux oi que ment elle é è ç ou ier tre".split(),
}

# Null, empty, whitespace-only, unusual Unicode and very long texts; null and duplicate ids; a duplicate row.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (
        5,
        "Ünï ÇÖDÉ words with ΟΔΟΣ İ é ́x 漢字 😀\u0085\x1c\x00 it's 12345 <|endoftext|>\r\n\r\n  end  ",
    ),
    (6, "the same row twice"),
    (6, "the same row twice"),
    (7, "one id for"),
    (7, "two different texts"),
    (None, "a text without an id"),
    (None, "another of that kind here"),
    (None, "the same row twice"),
    (
        -8,
        "\n".join(
            " ".join(f"w{(line * 31 + n * n) % 9973}" for n in range(50))
            for line in range(600)
        ),
    ),
    (2**62, "x" * 30_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]).capitalize() + "."
        for start in range(0, num_words, 20)
    )


def generate_junk_text(rng: random.Random, corruption_type: int) -> str:
    """Generate low-quality text by appending symbols to, uppercasing or repeating every word."""
    words = generate_prose(rng, rng.randint(30, 90)).split()
    return " ".join(
        [f"{word}###", word.upper(), f"{word} {word}"][corruption_type % 3]
        for word in words
    )


def generate_labelled_texts(count: int, seed: int = 0) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, quality) rows in which every fifth text is low quality."""
    rng = random.Random(seed)
    return [
        (
            (n, generate_prose(rng, rng.randint(30, 180)), 1)
            if n % 5
            else (n, generate_junk_text(rng, n), 0)
        )
        for n in range(count)
    ]


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
