"""Test the built-in queries on sample data against SQL, held-out labels and Python references."""

import zlib
from itertools import accumulate

import duckdb
import pandas as pd
import pytest

from gustline.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_token_ids


@pytest.fixture
def beside(spark, medium_dataset):
    """Return a helper that left-joins a source table with a query's result and sorts by key."""

    def run_and_join(
        query, table: str = "documents", join_key: str = "doc_id"
    ) -> pd.DataFrame:
        source = pd.read_parquet(f"{medium_dataset}/{table}.parquet")
        result = query(spark, medium_dataset).toArrow().to_pandas()
        return source.merge(result, "left", join_key, validate="1:1").sort_values(
            join_key
        )

    return run_and_join


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
        (queries.repeated_passage_removal, queries.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["quality", "passages"],
)
def test_exact_queries_match_reference_sql(spark, small_dataset, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dataset}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, small_dataset).select(expected.column_names), expected
    )


def test_token_file_round_trip_preserves_offsets_and_checksums(beside):
    df = beside(queries.token_file_round_trip)
    token_ids = reference_token_ids(df["text"], 2)
    assert df["ids_crc32"].tolist() == list(map(zlib.crc32, token_ids))
    assert df["start"].tolist() == [
        0,
        *accumulate(len(ids) // 4 for ids in token_ids[:-1]),
    ]


def test_sequences_are_nearly_full(spark, medium_dataset):
    pieces = queries.sequence_packing(spark, medium_dataset).toArrow().to_pandas()
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_language_accuracy_on_held_out_documents(beside):
    df = beside(queries.language_predictions)
    assert df["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in df["doc_id"]
    ]
    assert (df["lang"] == df["lang_pred"])[df["held_out"]].mean() > 0.98


def test_toxicity_accuracy_on_held_out_documents(beside):
    df = beside(queries.toxicity_scores, "labels")
    assert df["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in df["doc_id"]
    ]
    assert (df["toxic"] == df["predicted"])[df["held_out"]].mean() > 0.94


def test_contamination_flags_match_benchmark_substring_search(beside, medium_dataset):
    df = beside(queries.benchmark_contamination)
    items = pd.read_parquet(f"{medium_dataset}/benchmark.parquet")["text"]
    assert df["contaminated"].tolist() == [
        any(i in text for i in items) for text in df["text"]
    ]


def test_extracts_article_without_boilerplate_from_every_page(beside):
    df = beside(queries.page_main_texts, "pages", "page_id")
    assert (df["n_chars"] > 0).all() and not df["text"].str.contains(
        "©|track\\(|<p>"
    ).any()
