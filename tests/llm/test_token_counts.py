"""Test that trie-based token counts match reference unigram tokenization."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from gustline.llm.queries import PIECE_MODEL
from gustline.llm.token_counts import (
    _UnigramTokenCounter,
    count_tokens,
    read_piece_scores,
)
from gustline.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

# Integer scores make ties common.
VOCABULARIES = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=4), st.integers(-6, -1)
)
TEXTS = st.lists(
    st.text("ab é😀", max_size=12) | st.just("ab" * 90), min_size=1, max_size=8
)


def add_space_markers(text: str | None) -> str:
    return f" {text}".replace(" ", "▁") if text else ""


def reference_token_count(text: str, scores: dict[str, float]) -> int:
    best = [(0, 0)]
    for end, character in enumerate(text, 1):
        cost, count = best[-1]
        candidates = [
            (
                cost + 10 - min(scores.values(), default=0),
                count + len(character.encode()),
            )
        ]
        for start, (cost, count) in enumerate(best):
            if text[start:end] in scores:
                candidates.append((cost - scores[text[start:end]], count + 1))
        best.append(min(candidates))
    return best[-1][1]


@given(VOCABULARIES, TEXTS)
def test_token_counts_match_viterbi_reference(scores, texts):
    counts = _UnigramTokenCounter(scores).count(pa.array(texts))["n_tokens"]
    assert counts.tolist() == [
        reference_token_count(add_space_markers(text), scores) for text in texts
    ]


def test_token_counts_match_unigram_tokenizer_on_edge_cases(spark):
    scores = read_piece_scores(resolve_tokenizer_path(PIECE_MODEL))
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *byte_fallbacks, *scores.items()], 0, True)
    )
    rows = [*EDGE_CASE_ROWS, (1, "The    quick brown fox,\njumping 1234 times.")]
    results = count_tokens(
        with_conflicting_columns(documents(spark, rows)), scores
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (
            row.n_tokens
            == len(tokenizer.encode(add_space_markers(row.text)).ids)
            >= row.n_pretokens
        )


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).isEmpty()
