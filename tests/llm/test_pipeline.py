from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from driftline.execution import stored
from driftline.llm.queries import read
from tests.llm.corpus import (
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_prose(500, 60)
QUESTION = generate_prose(501, 30)
JUNK, COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING = range(1000, 1006)

ROWS = [
    *((doc_id, generate_prose(doc_id, 60)) for doc_id in range(100)),
    *((doc_id, generate_junk_text(doc_id, 60)) for doc_id in range(100, 140)),
    (200, generate_prose(200, 3000)),
    (201, f"{generate_prose(201, 200)} {PASSAGE}"),
    (JUNK, generate_junk_text(999, 90)),
    (COPY, generate_prose(7, 60)),
    (NEAR_COPY, f"{generate_prose(200, 3000)} Indeed."),
    (QUOTING, f"{PASSAGE}\n{generate_prose(502, 200)}"),
    (EXCERPT, PASSAGE),
    (LEAKING, f"{generate_prose(503, 100)} {QUESTION}"),
    *make_edge_case_rows(),
]


def write_corpus(output_dir, rows: list) -> str:
    tables = {
        "documents": make_arrow_table(
            [(doc_id, text, None, "test", len(text or "")) for doc_id, text in rows],
            DOCUMENTS_SCHEMA,
        ),
        "labels": make_arrow_table(
            [(doc_id, int(doc_id < 100)) for doc_id in range(140)],
            "doc_id bigint, quality int",
        ),
        "benchmark": make_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ROWS)
    stage_dfs = [with_conflicting_columns(read(spark, data_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids_by_stage = [
        {
            doc_id
            for (doc_id,) in collect_rows(df.select("doc_id"))
            if doc_id in range(2000)
        }
        for df in stage_dfs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {*range(100, 140), JUNK},
        {COPY, NEAR_COPY},
        {EXCERPT},
        {LEAKING},
        set(),
    ]
    remaining_text = f"\n{generate_prose(502, 200)}"
    changed_rows = set(collect_rows(stage_dfs[4])) - set(collect_rows(stage_dfs[0]))
    assert [row[:5] for row in changed_rows if row[0] < 2000] == [
        (QUOTING, remaining_text, None, "test", len(remaining_text))
    ]
    pieces = corpus_pipeline.run(spark, data_dir).drop("sequence_id", "offset")
    assert_same_rows(pieces, stage_dfs[5].select(pieces.columns))


@pytest.mark.parametrize(("rows", "pieces"), [([], 0), ([(None, None)] * 2, 1)])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows, pieces):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).count() == pieces
