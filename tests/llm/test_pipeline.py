import hashlib

import corpus_pipeline
from blotter.scratch import store
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_labelled_texts

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_processes_previous_stage_output(spark, cluttered, frame, tmp_path):
    labelled_rows = [
        (doc_id + 100, text, quality)
        for doc_id, text, quality in generate_labelled_texts(400)
    ]
    positives = {doc_id: text for doc_id, text, quality in labelled_rows if quality}
    duplicates = [
        (900, positives[101]),
        (901, positives[102]),
        (101, positives[101]),
        (902, f"{positives[103]}\nA last line of its own."),
    ]
    rows = [
        (doc_id, text, None, "web" if doc_id % 4 else None)
        for doc_id, text, *_ in labelled_rows + duplicates
    ]
    frame(LABEL_SCHEMA, [(doc_id, 1) for doc_id in positives]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_dfs = [cluttered(rows + EDGE_CASE_TEXTS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} & {row[0] for row in rows} == {
        *positives,
        900,
        901,
        902,
    }
    text_by_id = {row.doc_id: row.text for row in line_deduped}
    assert len(line_deduped) == len(filtered)
    assert all(
        row.n_chars == len(row.text) for row in line_deduped if row.text is not None
    )
    assert [text_by_id[n] for n in (101, 900, 901, 902)] == [
        positives[101],
        "",
        "",
        "A last line of its own.",
    ]
    deduped_ids = [row.doc_id for row in doc_deduped]
    assert (
        deduped_ids.count(101) == 1
        and 901 not in deduped_ids
        and positives.keys() <= set(deduped_ids)
    )
    assert set(mixed) < set(doc_deduped) and len(set(mixed)) < len(mixed)
    expected_digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    ]
    assert sorted(expected_digests, key=repr) == sorted(
        ((row.doc_id, row.decoded_sha256) for row in encoded), key=repr
    )


def test_empty_input_returns_no_rows(spark, documents, frame, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    frame(LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
