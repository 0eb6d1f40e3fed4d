import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import _PreTokenizer, decode, encode
from blotter.llm.merges import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(cluttered, tokenizer_file, name):
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(name))
    reference_encoding = tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rng = random.Random(5)
    texts = [generate_prose(rng, 80, lang) for lang in ("en", "de", "fr")]
    texts += [
        fragment * repeats
        for fragment in ("a", " ", "=", "0", "ab", "\n", "é", "😀")
        for repeats in (2, 3, 5, 126, 127, 1001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("acgt", "etaoinsr", "a 's\t\n1.É漢", "01")
    ]
    texts += [
        "".join(rng.choices("   a'.\n\x1c\x85\xa0\u1680\u2003\u3000€", k=length))
        for length in range(100)
    ]
    rows = EDGE_CASE_TEXTS + list(enumerate(texts, 100))
    result_df = encode(cluttered(rows), vocabulary, block_bytes=2000).select(
        "*", decode(F.col("ids"), vocabulary)
    )
    for (doc_id, text), row in zip(rows, result_df.collect(), strict=True):
        expected = reference_encoding.encode_ordinary(text or "")
        assert tuple(row) == (
            doc_id,
            expected,
            np.array(expected, "<u4").tobytes(),
            (text or "").encode(),
        )


def test_merges_apply_by_rank_then_left_to_right(documents):
    vocabulary = Vocabulary((*BYTE_TOKENS, b"bc", b"ab", b"aa", b"abc"))
    actual = encode(
        documents([(1, "abc"), (2, "aaa"), (3, "aab")]), vocabulary
    ).collect()
    assert [row.ids for row in actual] == [[259], [258, ord("a")], [ord("a"), 257]]


def test_rejects_vocabulary_with_unreachable_token(documents):
    with pytest.raises(ValueError, match="no BPE vocabulary"):
        encode(documents([]), Vocabulary((*BYTE_TOKENS, b"abc")))


def test_empty_input_returns_no_rows(documents):
    assert encode(documents([]), Vocabulary(BYTE_TOKENS)).collect() == []


def get_document_words(texts, vocabulary):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    (block,) = _PreTokenizer(vocabulary).block(batch).to_pylist()
    words = [np.array(word, np.int8).tobytes() for word in block["words"]]
    return [
        [words[index] for index in document["words"]] for document in block["documents"]
    ]


def test_splits_words_where_earlier_merges_preempt_a_token():
    # "bc" is in the vocabulary, but the higher-priority merges "ab" and "cd" consume its bytes first.
    vocabulary = Vocabulary((*BYTE_TOKENS, b"ab", b"cd", b"bc"))
    actual = get_document_words(["abcd", "abc", "bcd", "a", "bc", "d"], vocabulary)
    assert actual == [
        [b"ab", b"cd"],
        [b"ab", b"c"],
        [b"b", b"cd"],
        [b"a"],
        [b"bc"],
        [b"d"],
    ]
    assert get_document_words(["abcd"], Vocabulary((*vocabulary.pieces, b"abcd"))) == [
        [b"abcd"]
    ]


@pytest.mark.parametrize("letters", ["abc", "\0!?", "aéè"])
def test_splitting_preserves_tokens_for_all_short_words(letters):
    rng = random.Random(3)
    texts = [
        "".join(word) for length in range(7) for word in product(letters, repeat=length)
    ]

    def apply_bpe(word, ranks):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    for num_merges in range(1, 30):
        vocabulary = Vocabulary(BYTE_TOKENS)
        while len(vocabulary.pieces) < len(BYTE_TOKENS) + num_merges:
            if pairs := list(
                pairwise(apply_bpe(rng.choice(texts).encode(), vocabulary.ranks))
            ):
                vocabulary = Vocabulary(
                    (*vocabulary.pieces, b"".join(rng.choice(pairs)))
                )
        for text, parts in zip(
            texts, get_document_words(texts, vocabulary), strict=True
        ):
            actual = [
                token for part in parts for token in apply_bpe(part, vocabulary.ranks)
            ]
            assert actual == apply_bpe(text.encode(), vocabulary.ranks)
