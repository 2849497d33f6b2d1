"""Test that the packed sequences reflect every stage of the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)


def write_dataset(data_dir, rows: list[tuple], items: list[str]) -> str:
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    tables = {
        "documents": docs.append_column("lang", pa.nulls(len(docs), pa.string())),
        "benchmark": pa.table(
            {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
        ),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32()}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_packs_only_clean_deduplicated_text(spark, tmp_path):
    expected = {
        1: f"{generate_text(10, 90)}\n{PASSAGE}",
        2: generate_text(11, 1500),
        None: generate_text(12, 60),
    }
    rows = [
        *expected.items(),
        (0, " | ".join(words(13, 60) + PASSAGE.split())),
        (2, expected[2]),
        (3, f"{expected[2]} One more word."),
        (4, f"{PASSAGE}\n{generate_text(14, 90)}"),
        (5, f"{generate_text(15, 90)}\n{ITEM}"),
        (6, PASSAGE),
        (7, None),
    ]
    pieces = corpus_pipeline.run(spark, write_dataset(tmp_path, rows, [ITEM]))

    expected[4] = generate_text(14, 90)
    packed = {}
    for piece in pieces.orderBy("piece").collect():
        packed[piece.doc_id] = packed.get(piece.doc_id, b"") + piece.ids
    assert packed == dict(zip(expected, reference_token_ids(expected.values(), 0)))


def test_passage_removal_preserves_schema_and_updates_n_chars(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, PASSAGE), (2, f"{PASSAGE} é!"), (3, None)])
    )
    docs = docs.selectExpr("*", "CAST(-1 AS long) AS n_chars")
    result = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert Counter(
        (row.text, row.n_chars, row.n_words) for row in result.collect()
    ) == Counter([(PASSAGE, -1, "mine"), ("é!", 2, "mine"), (None, -1, "mine")])


def test_empty_input_yields_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path, [], [ITEM])).isEmpty()
