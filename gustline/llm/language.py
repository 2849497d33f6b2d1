"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A *profile* ranks the most frequent n-grams of one to three characters. N-grams are extracted from
lowercased words padded with a space on each side; any non-letter is a word separator. A text is
assigned the language whose profile has the smallest *out-of-place distance* from its own: the sum
of the absolute differences between each n-gram's rank in the two profiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm.arrays import concat_ranges, find_runs
from gustline.llm.chunks import Columns, map_chunks, sanitize_text, with_text_results
from gustline.llm.words import code_points, distinct
from gustline.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"

# Each n-gram is packed into an integer as three code points of this bit width, padded with zeros.
_CODE_POINT_BITS = 21
_CHUNKS_PER_AGGREGATION = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first. A missing n-gram has a distance of ``size``."""

    ngrams: dict[str, np.ndarray]
    size: int


def fit_language_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Build profiles of the top ``size`` n-grams per language from rows with a non-null ``lang``.

    Ties are broken by n-gram sort order, and duplicate rows are all counted. The profiles are sent
    to every executor, so more than ``max_languages`` labels raise :class:`UsageError`.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna()
    counts_df = map_chunks(
        labelled_df, _count_by_language, "lang string, ngram long, count long"
    )
    totals_df = counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    top_ngrams_df = totals_df.withColumn("rank", rank).where(F.col("rank") <= size)
    top_ngrams_df, metrics = materialize_with_metrics(
        top_ngrams_df, languages=F.count_if(F.col("rank") == 1)
    )
    if metrics["languages"] > max_languages:
        raise UsageError(
            f"{metrics['languages']} languages exceed max_languages={max_languages}"
        )
    ngrams_by_lang = (
        top_ngrams_df.toArrow().to_pandas().sort_values("rank").groupby("lang")["ngram"]
    )
    return LanguageProfiles(
        {lang: ngrams.to_numpy() for lang, ngrams in ngrams_by_lang}, size
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_ngrams: int = 300
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` of ``1 - distance / max_distance``.

    Compares the ``text_ngrams`` most frequent n-grams of the full text. Ties are broken by language
    sort order. Texts that are null or contain no letters get ``und`` and a score of 0, as do all
    texts if there are no profiles. Each row's result depends only on its text.
    """
    identify = partial(
        _identify_chunk_languages, profiles, min(text_ngrams, profiles.size)
    )
    return with_text_results(docs, identify, "lang_pred string, score double")


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count each distinct n-gram per group of texts, returning group id, n-gram and count arrays."""
    codepoints, lengths = code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    char_counts = np.bincount(codepoints)
    alphabet = np.array(
        [ord(" "), *(p for p in np.flatnonzero(char_counts) if chr(p).isalpha())]
    )
    base = len(alphabet)
    char_to_id = np.zeros(len(char_counts), np.int64)
    char_to_id[alphabet] = np.arange(base)
    char_ids = np.append(char_to_id[codepoints], (0, 0))

    # One trigram starts at each position. Sorting makes trigrams with a common prefix contiguous.
    keys = (
        (np.repeat(group_ids * base, lengths) + char_ids[:-2]) * base + char_ids[1:-1]
    ) * base
    keys += char_ids[2:]
    keys.sort()
    run_starts, counts = find_runs(keys)
    keys, results = keys[run_starts], []
    for length in (3, 2, 1):
        ngram_groups, *digits = np.unravel_index(
            keys, (group_ids.max() + 1, *[base] * length)
        )
        within_word = digits[1] > 0 if length == 3 else sum(digits) > 0
        ngrams = sum(
            alphabet[digit] << _CODE_POINT_BITS * (2 - i)
            for i, digit in enumerate(digits)
        )
        results.append(
            (ngram_groups[within_word], ngrams[within_word], counts[within_word])
        )
        run_starts, _ = find_runs(keys := keys // base)
        keys = keys[run_starts]
        counts = np.add.reduceat(counts, run_starts)
    return tuple(map(np.concatenate, zip(*results)))


def _count_by_language(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_chunk_ngrams(chunk: pa.RecordBatch) -> pa.Table:
        group_ids, languages = distinct(chunk["lang"])
        ngram_groups, ngrams, counts = _count_ngrams(chunk["text"], group_ids)
        return pa.table(
            {"lang": languages.take(ngram_groups), "ngram": ngrams, "count": counts}
        )

    for tables in batched(map(count_chunk_ngrams, chunks), _CHUNKS_PER_AGGREGATION):
        grouped = pa.concat_tables(tables).group_by(
            ["lang", "ngram"], use_threads=False
        )
        partial_counts = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from partial_counts.to_batches()


def _identify_chunk_languages(
    profiles: LanguageProfiles, text_ngrams: int, texts: pa.Array
) -> Columns:
    row_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    codes, ngrams = pd.factorize(ngrams, sort=True)
    shape = (len(texts), counts.max(initial=0) + 1, len(ngrams) + 1)
    ranked_keys = np.sort(
        np.ravel_multi_index((row_indices, shape[1] - 1 - counts, codes), shape)
    )
    n_ngrams = np.bincount(row_indices, minlength=len(texts))
    n_top = np.minimum(n_ngrams, text_ngrams)
    row_indices, _, codes = np.unravel_index(
        ranked_keys[concat_ranges(np.cumsum(n_ngrams) - n_ngrams, n_top)], shape
    )
    ranks = concat_ranges(0, n_top)

    best_languages = np.full(len(texts), UNDETERMINED, object)
    best_scores = np.full(len(texts), -1.0)
    for language, profile in sorted(profiles.ngrams.items()):
        profile_ranks = pd.Index(profile).get_indexer(ngrams)[codes]
        out_of_place = np.where(
            profile_ranks < 0, profiles.size, np.abs(profile_ranks - ranks)
        )
        distance = np.bincount(row_indices, out_of_place, len(texts))
        score = 1 - distance / (np.maximum(n_top, 1) * profiles.size)
        is_better = (score > best_scores) & (n_top > 0)
        best_languages[is_better], best_scores[is_better] = language, score[is_better]
    return {"lang_pred": best_languages, "score": np.maximum(best_scores, 0)}
