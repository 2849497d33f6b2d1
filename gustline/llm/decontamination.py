"""Detect and remove training documents that contain benchmark items.

The items are indexed with BM25, and every passage of every document is run as a query. All items
above the threshold are retrieved. BM25 ignores word order, so each candidate is then verified by
the n-gram overlap of its question and answer with the document.

Matching ignores case and punctuation. The index is broadcast and each document is checked within
its partition, so a corpus of any size needs one scan and no shuffle. A benchmark too large for one
broadcast is sharded. Each additional shard needs another scan, whose leaks are joined back in.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm.arrays import (
    window_coverage_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from gustline.llm.bm25 import Bm25Index
from gustline.llm.chunks import Columns, doc_id, sanitize_text, with_text_results
from gustline.llm.words import WHITE_SPACE, Words, window_hashes
from gustline.sources.scratch import materialize, materialize_with_metrics

# Maximum words per index entry, and the stride between passages. Passages are twice this long,
# so a leaked entry is fully contained in at least one passage.
STRIDE_WORDS = 64
NGRAM_WORDS = 4

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_LEAKS_SCHEMA = """leaks array<struct<item_id: long, score: double, overlap: double,
    question_overlap: double, answer_overlap: double>>"""


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item is retrieved if a passage reaches ``min_score`` times the item's BM25 against itself.
    *Overlap* is the fraction of words covered by 4-grams that also occur in the document. A leak
    requires ``min_overlap`` of the whole item, ``min_question_overlap`` of a question with at least
    ``min_question_words``, or ``min_excerpt_words`` consecutive words of an item of any length.
    ``shard_bytes`` is the target size of the benchmark text in each broadcast index.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_question_words: int = 10
    min_excerpt_words: int = STRIDE_WORDS
    shard_bytes: int = 8 * 2**20

    def __post_init__(self):
        if (
            min(
                self.min_score,
                self.min_overlap,
                self.min_question_overlap,
                self.shard_bytes,
            )
            <= 0
        ):
            raise UsageError("The thresholds and the shard size must be positive")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping ``item_id``.

    The question ends at the last question mark. An item without one is treated as a completion
    task, with the last third of its words as the answer.
    """
    text = sanitize_text()
    words = F.split(F.trim(text), r"\s+")
    n_question_words = F.size(words) - F.floor(F.size(words) / 3).cast("int")
    suffix = F.substring_index(text, "?", -1)
    has_question_mark = text.contains("?")
    question = F.when(
        has_question_mark, F.left(text, F.length(text) - F.length(suffix))
    )
    question = question.otherwise(
        F.array_join(F.slice(words, 1, n_question_words), " ")
    )
    answer = F.when(has_question_mark, suffix)
    answer = answer.otherwise(
        F.array_join(F.slice(words, n_question_words + 1, F.size(words)), " ")
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, test: LeakDetectionConfig = LeakDetectionConfig()
) -> DataFrame:
    """Return one row of match metrics for each row of ``docs`` and each item it contains.

    ``items`` has ``item_id``, ``question`` and ``answer``; null text is treated as empty, and items
    are deduplicated. Returns ``doc_id``, ``item_id``, the best passage ``score``, ``overlap``,
    ``question_overlap`` and ``answer_overlap``. A question or answer with no words has a null
    overlap. Items under four words never match, as they could occur by chance. Null ids are
    reported like any other, and the result is empty if either input is empty.
    """
    results = _with_leaks(docs.select(doc_id(), "text"), items, test)
    return results.select("doc_id", F.inline("leaks"))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, test: LeakDetectionConfig = LeakDetectionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the matched item count ``n_items`` per input row.

    ``score``, ``question_overlap`` and ``answer_overlap`` are maxima over its leaks, or 0 if none.
    """
    metric_names = ("score", "question_overlap", "answer_overlap")
    return _with_leaks(docs.select(doc_id(), "text"), items, test).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        *(
            F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name)
            for name in metric_names
        ),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, test: LeakDetectionConfig = LeakDetectionConfig()
) -> DataFrame:
    """Drop rows that contain an item, keeping all columns. Each row is checked independently."""
    packed_docs = docs.select(F.struct("*").alias("row"), doc_id(), "text")
    return (
        _with_leaks(packed_docs, items, test)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, test: LeakDetectionConfig
) -> DataFrame:
    """Add a ``leaks`` array column to a DataFrame with ``doc_id`` and ``text``."""
    first_result, *other_results = (
        with_text_results(docs, partial(_find_chunk_leaks, index), _LEAKS_SCHEMA)
        for index in _broadcast_index_shards(items, test)
    )
    if not other_results:
        return first_result

    # The join key distinguishes texts that share an id, and matches even if the id is null.
    join_key = F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "identity"
    )
    shard_leaks = (
        df.where(F.size("leaks") > 0).select(join_key, "leaks") for df in other_results
    )
    deduplicated = reduce(
        DataFrame.union, (df.dropDuplicates(["identity"]) for df in shard_leaks)
    )
    extra_leaks = deduplicated.groupBy("identity").agg(
        F.flatten(F.collect_list("leaks")).alias("more")
    )
    joined = first_result.select("*", join_key).join(
        materialize(extra_leaks, "leaks"), "identity", "left"
    )
    return joined.withColumn("leaks", F.coalesce(F.concat("leaks", "more"), "leaks"))


def _broadcast_index_shards(
    items: DataFrame, test: LeakDetectionConfig
) -> Iterator[Broadcast]:
    """Split the benchmark into shards of about ``shard_bytes`` and broadcast an index of each."""
    items = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    )
    item_bytes = F.octet_length("question").cast("long") + F.octet_length("answer") + 8
    items, metrics = materialize_with_metrics(
        items.distinct(), bytes=F.zeroifnull(F.sum(item_bytes))
    )
    n_shards = max(math.ceil(metrics["bytes"] / test.shard_bytes), 1)
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard
        )
        yield items.sparkSession.sparkContext.broadcast(
            _ItemIndex(shard_items.toArrow(), test)
        )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return Words.of(normalized, _SEPARATORS)


class _ItemIndex:
    """The BM25 index of one benchmark shard, with n-gram hashes for verifying candidates."""

    def __init__(self, items: pa.Table, test: LeakDetectionConfig):
        words = _tokenize(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        self._test = test
        self._ids = items["item_id"].to_pylist()
        self._offsets = words.offsets
        self._question_words = _tokenize(items["question"]).counts
        self._runs = window_hashes(words.hashes, NGRAM_WORDS)

        # Also index a question separately if it makes up less than half of its item.
        full_items = np.flatnonzero(words.counts >= NGRAM_WORDS)
        is_long_enough = self._question_words >= max(
            test.min_question_words, NGRAM_WORDS
        )
        question_items = np.flatnonzero(
            is_long_enough & (2 * self._question_words < words.counts)
        )
        item_idx = np.concatenate((full_items, question_items))
        lengths = np.concatenate(
            (words.counts[full_items], self._question_words[question_items])
        )

        n_entries = -(-lengths // STRIDE_WORDS)
        text_idx = parent_indices(n_entries)
        entry_idx = concat_ranges(0, n_entries)
        terms = words.hashes[concat_ranges(words.offsets[item_idx], lengths)]
        self._entry_items = item_idx[text_idx]
        entry_lengths = (lengths[text_idx] + entry_idx) // n_entries[text_idx]
        self._bm25 = Bm25Index(terms, entry_lengths) if len(terms) else None

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the items found in each text, with their match metrics."""
        words = _tokenize(texts)
        leaks = [[] for _ in range(len(texts))]
        for row, scores in self._retrieve(words).items():
            doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            doc_ngrams = np.sort(window_hashes(doc_words, NGRAM_WORDS))
            for item, score in scores.items():
                if overlaps := self._verify(item, doc_ngrams):
                    leaks[row].append(
                        {"item_id": self._ids[item], "score": score, **overlaps}
                    )
        return leaks

    def _retrieve(self, words: Words) -> dict[int, dict[int, float]]:
        """Return the candidate items for each text, with their best passage scores."""
        best_scores = defaultdict(dict)
        if not self._bm25:
            return best_scores
        terms = self._bm25.term_numbers(words.hashes)
        known_positions = np.flatnonzero(terms >= 0)
        rows = words.rows[known_positions]
        n_passages = np.maximum((words.counts - 1) // STRIDE_WORDS, 1)
        stride_idx = (known_positions - words.offsets[rows]) // STRIDE_WORDS
        # Each word belongs to the passage that starts in its stride and to the previous passage.
        local_passages = np.clip([stride_idx, stride_idx - 1], 0, n_passages[rows] - 1)
        passages = lengths_to_offsets(n_passages)[rows] + local_passages
        passage_rows = parent_indices(n_passages)
        queries = (passages.ravel(), np.tile(terms[known_positions], 2))
        for passage, entry, scores in self._bm25.search(*queries, self._test.min_score):
            for row, item, score in zip(
                passage_rows[passage], self._entry_items[entry], scores
            ):
                best_scores[row][item] = max(
                    round(score, 9), best_scores[row].get(item, 0)
                )
        return best_scores

    def _verify(self, item: int, doc_ngrams: np.ndarray) -> dict | None:
        start, end = self._offsets[item : item + 2]
        item_ngrams = self._runs[start : end - NGRAM_WORDS + 1]
        matched = np.searchsorted(doc_ngrams, item_ngrams, "right") > np.searchsorted(
            doc_ngrams, item_ngrams
        )
        covered = window_coverage_mask(
            np.flatnonzero(matched), NGRAM_WORDS, end - start
        )
        question_mask, answer_mask = np.split(covered, [self._question_words[item]])
        overlaps = {
            "overlap": covered.mean(),
            "question_overlap": question_mask.mean() if len(question_mask) else None,
            "answer_overlap": answer_mask.mean() if len(answer_mask) else None,
        }
        is_question_leak = (
            len(question_mask) >= max(self._test.min_question_words, 1)
            and overlaps["question_overlap"] >= self._test.min_question_overlap
        )
        longest_run = np.diff(np.flatnonzero(~np.pad(matched, 1))).max() - 1
        is_excerpt = longest_run > max(self._test.min_excerpt_words - NGRAM_WORDS, 0)
        is_leak = (
            is_question_leak
            or is_excerpt
            or overlaps["overlap"] >= self._test.min_overlap
        )
        return overlaps if is_leak else None


def _find_chunk_leaks(index: Broadcast, texts: pa.Array) -> Columns:
    return {"leaks": index.value.leaks(texts)}
