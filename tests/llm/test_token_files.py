"""Round-trip tests for token IDs stored in patched frame-of-reference (PFOR) files."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gustline.llm import pfor, tokenizer
from gustline.llm.queries import WORD_TOKENIZER, load_word_encoder
from gustline.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from gustline.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

VALUES = st.integers(0, 40) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1)


@given(st.lists(VALUES, min_size=1, max_size=300), st.sampled_from([0.1, 50, 90, 100]))
def test_pfor_round_trip(values, percentile):
    data, block_offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(data, block_offsets)[: len(values)].tolist() == values


def test_pfor_packs_at_percentile_bit_width_and_patches_outlier():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[5] = 1000 + (0x0102 << 2) + 1
    header = [232, 3, 0, 0, 2, 1, 2]
    packed = [0b11100100] * 32
    exception = [5, 0x02, 0x01]
    assert pfor.encode(values)[0].tolist() == header + packed + exception


def test_pfor_decodes_single_block_by_offset():
    values = np.random.default_rng(0).zipf(1.3, 1000).astype(np.uint32)
    data, block_offsets = pfor.encode(values)
    assert (pfor.decode(data, block_offsets[3:4]) == values[3 * 128 : 4 * 128]).all()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_regardless_of_cache_state(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 50)
    encoder = tokenizer.DocumentEncoder.from_file(
        tokenizer.resolve_tokenizer_path(name), 2
    )
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["a ́b 's x\x85y"]
    for _ in range(2):
        assert encoder.encode(pa.array(texts))[0].tobytes() == b"".join(
            reference_token_ids(texts, 2, name)
        )


@given(st.lists(st.text(st.characters(max_codepoint=0x4FF), max_size=8), max_size=30))
@example([f"{chr(codepoint)}b{chr(codepoint)}." for codepoint in range(0x500)])
def test_word_encoder_matches_reference_tokenizer(words):
    text = " ".join(words)
    assert (
        load_word_encoder(2).encode(pa.array([text]))[0].tobytes()
        == reference_token_ids([text], 2)[0]
    )


def test_edge_case_rows_are_sorted_by_doc_id_across_shards(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 40)) for n in range(60)]
    path = str(tmp_path / "corpus")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(documents(spark, rows)), path, load_word_encoder(2)
        )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    assert len(list(tmp_path.glob("corpus/segments/*.parquet"))) > 4

    doc_ids, texts = zip(*rows)
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        zip(doc_ids, reference_token_ids(texts, 2))
    )
    assert [row.doc_id for row in stored_rows] == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    chunks = read_token_range(spark, path, 130, 9000).orderBy("start").collect()
    token_stream = b"".join(row.ids for row in stored_rows)
    assert chunks[0].start == 130
    assert b"".join(row.ids for row in chunks) == token_stream[4 * 130 : 4 * 9000]


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), load_word_encoder(2))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), load_word_encoder(2))
