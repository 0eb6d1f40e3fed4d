import hashlib
import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from blotter.llm import exact_dedup, queries
from blotter.llm.exact_dedup import (
    TextHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_hash_collisions_are_resolved_by_content():
    table = TextHashTable(10_000)
    assert [table.number(text, 7) for text in (b"a", b"b", b"a", b"", b"b", b"ab")] == [
        0,
        1,
        0,
        2,
        1,
        3,
    ]


def test_full_hash_table_rejects_new_texts_but_finds_existing_ones():
    table = TextHashTable(1)
    oversized_text = b"longer than the table"
    assert [
        table.number(text, len(text)) for text in (oversized_text, b"b", oversized_text)
    ] == [0, None, 0]


def test_handles_edge_case_rows(cluttered):
    assert collect_sorted(
        find_exact_duplicates(cluttered(EDGE_CASE_TEXTS))
    ) == collect_sorted(brute_force(EDGE_CASE_TEXTS))


def test_oversized_buckets_are_repartitioned(documents, monkeypatch):
    rng = random.Random(0)
    rows = [
        (n, f"text {rng.randrange(150)}" if n % 3 else "a third of all rows")
        for n in range(600)
    ]
    levels, original_settle = [], exact_dedup._settle

    def force_too_few_buckets(records, size, table_bytes, level=0):
        levels.append(level)
        return original_settle(records, 0, table_bytes, level)

    monkeypatch.setattr(exact_dedup, "_settle", force_too_few_buckets)
    assert collect_sorted(
        find_exact_duplicates(documents(rows).repartition(5), table_bytes=4000)
    ) == collect_sorted(brute_force(rows))
    assert max(levels) >= 2


@pytest.mark.parametrize("batch_rows", [1, 4])
def test_text_spanning_many_batches_is_deduplicated_in_stages(
    documents, configure, monkeypatch, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr(exact_dedup, "RECORDS_PER_TEXT", 8)
    rows = [
        (
            None if n % 7 == 0 else n % 150,
            f"text {n}" if n % 3 else "a third of all rows",
        )
        for n in range(200)
    ]
    assert collect_sorted(find_exact_duplicates(documents(rows))) == collect_sorted(
        brute_force(rows)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(cluttered):
    input_df = cluttered(EDGE_CASE_TEXTS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == collect_sorted(
        [row[:1] for row in brute_force(EDGE_CASE_TEXTS) if row[3]]
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).collect() == []


def test_query_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dirs['sample']}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            Path(queries.__file__).with_name("exact_copy_groups.sql").read_text()
        ).fetchall()
    assert collect_sorted(
        queries.exact_copy_groups(spark, data_dirs["sample"])
    ) == collect_sorted(expected)
