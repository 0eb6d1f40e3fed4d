import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import token_shards, tokenising
from blotter.llm.token_shards import TokenShards
from blotter.llm.tokenising import Encoder, Encoding
from blotter.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, collect_sorted

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
ROWS = EDGE_CASE_TEXTS + [
    (n, generate_prose(random.Random(n), 40, "fr")) for n in range(200, 100, -1)
]


@settings(deadline=None, max_examples=60, database=None)
@given(
    length=st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    limit=st.sampled_from([1, 2, 3, 256, 50_000, 2**32]),
    seed=st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_plain_array(length, limit, seed):
    values = np.random.default_rng(seed).integers(limit, size=length, dtype=np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert np.array_equal(matrix.values(), values) and np.array_equal(
        matrix.access(np.arange(length)), values
    )
    for value in (0, 1, limit, *values[:3].tolist()):
        assert np.array_equal(
            matrix.occurrences(value), np.flatnonzero(values.astype(np.int64) == value)
        )
        assert matrix.count(value, length // 3, length // 2) == values[
            length // 3 : length // 2
        ].tolist().count(value)


def test_wavelet_matrix_rejects_truncated_bytes():
    with pytest.raises(ValueError):
        WaveletMatrix.from_bytes(WaveletMatrix.build(np.arange(9)).to_bytes()[:-1])


def test_word_encoding_matches_full_text_encoding_after_cache_eviction(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr(tokenising, "_MEMORY_BYTES", 9000)
    encoder = Encoder(Encoding.from_file(tokenizer_file(WORD_BPE), 1, by_word=True))
    for start in range(0, len(ROWS), 5):
        texts = pa.array([text or "" for _, text in ROWS[start : start + 5]])
        assert encoder.word_by_word(texts) == encoder.text_by_text(texts)


def test_word_encoding_matches_full_text_encoding_on_random_characters(tokenizer_file):
    encoder = Encoder(Encoding.from_file(tokenizer_file(WORD_BPE), 1, by_word=True))
    rng = random.Random(6)
    fragments = [
        *"aJsStT'.,<|É1 \n\x00\x1c\xa0Σ\u030c\u0338",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    )
    assert encoder.word_by_word(texts) == encoder.text_by_text(texts)


def test_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(tokenizer_file(BYTE_BPE), 1, by_word=True)


@pytest.mark.parametrize("name, by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_shards_store_all_rows_in_order_and_support_lookups(
    spark, cluttered, frame, tokenizer_file, tmp_path, name, by_word
):
    shards = TokenShards(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    shard_count = shards.write(
        cluttered(ROWS),
        Encoding.from_file(tokenizer_file(name), 1, by_word),
        shard_bytes=3000,
    )
    assert shard_count == len(list(tmp_path.glob("*.zstd.parquet"))) > 8

    stored_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ROWS
    ]
    assert collect_sorted(
        (row.doc_id, doc_tokens) for row, doc_tokens in zip(stored_rows, token_ids)
    ) == collect_sorted(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in ROWS), key=lambda n: (n is None, n or 0)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, token_ids))
    ).tolist()

    stream = [
        (token, row.doc_id)
        for row, doc_tokens in zip(stored_rows, token_ids)
        for token in doc_tokens
    ]
    token = token_ids[20][3]
    occurrences = [
        (position, doc_id)
        for position, (token_id, doc_id) in enumerate(stream)
        if token_id == token
    ]
    assert collect_sorted(shards.occurrences(token)) == collect_sorted(occurrences)
    assert dict(shards.counts([token, token, 10**6]).collect()) == {
        token: len(occurrences),
        10**6: 0,
    }
    valid_positions = [
        0,
        777,
        stored_rows[50].start - 1,
        stored_rows[50].start,
        len(stream) - 1,
    ]
    positions_df = frame(
        "position bigint", zip([*valid_positions, 0, -1, None, len(stream)])
    )
    assert collect_sorted(shards.tokens_at(positions_df)) == collect_sorted(
        (position, stream[position][0]) for position in valid_positions
    )


def test_empty_input_writes_no_shards(spark, documents, tokenizer_file, tmp_path):
    shards = TokenShards(spark, str(tmp_path))
    assert (
        shards.write(documents([]), Encoding.from_file(tokenizer_file(WORD_BPE), 1))
        == 0
    )
    assert shards.documents().collect() == []


def test_worker_receives_one_arrow_batch_per_shard(
    spark, documents, tokenizer_file, tmp_path, monkeypatch
):
    batch_count = spark.sparkContext.accumulator(0)
    original_build = token_shards._build_shards

    def build_and_count_batches(batches, **options):
        return original_build(
            (batch_count.add(1) or batch for batch in batches), **options
        )

    monkeypatch.setattr(token_shards, "_build_shards", build_and_count_batches)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    encoding = Encoding.from_file(tokenizer_file(WORD_BPE), 1, by_word=True)
    shard_count = TokenShards(spark, str(tmp_path)).write(
        documents(ROWS), encoding, shard_bytes=2000
    )
    assert batch_count.value == shard_count > 8
    assert spark.conf.get(conf_key) == original_value


def test_encoders_in_same_process_share_tokenizer(tokenizer_file):
    first, second = (
        Encoder(Encoding.from_file(tokenizer_file(WORD_BPE), 1)) for _ in range(2)
    )
    assert first._tokenizer is second._tokenizer
