"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Vocabularies are read from the directory set by ``TOKENIZER_DIR``. The ``*_SQL``
constants are DuckDB reference queries that the tests compare against the Spark results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import (
    decontamination,
    extraction,
    language,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_counts,
    token_files,
    toxicity,
)
from gustline.llm.chunks import sanitize_text
from gustline.llm.tokenizer import DocumentEncoder, resolve_tokenizer_path
from gustline.llm.training import assign_fold
from gustline.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STREAM_END_ID, SEQUENCE_END_ID = 2, 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder(end_id: int) -> DocumentEncoder:
    return DocumentEncoder.from_file(resolve_tokenizer_path(WORD_TOKENIZER), end_id)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, load_word_encoder(STREAM_END_ID))
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(assign_fold(5) != 0)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "n_hits", "n_quoted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and pass/fail flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.assess_quality(docs, model).drop("text", "boilerplate_lines")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds when fitting the profiles."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.fit_language_profiles(docs.where(assign_fold(4) != 2))
    predictions_df = language.identify_language(docs.select("doc_id", "text"), profiles)
    held_out = assign_fold(4).eqNullSafe(2).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match evidence."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"), items
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = token_counts.read_piece_scores(resolve_tokenizer_path(PIECE_MODEL))
    return token_counts.count_tokens(docs, scores).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    tree = extraction.fit_block_tree(extraction.load_example_pages(spark))
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return texts.select("page_id", "url", "text", "n_chars")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of its remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return substrings.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(docs, load_word_encoder(SEQUENCE_END_ID))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

QUALITY_MEASURES_SQL = rf"""
    WITH docs AS ({_WORDS_SQL}),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
        GROUP BY doc_id),
    lines AS (
        SELECT *, [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM docs)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lines LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
    WITH docs AS ({_WORDS_SQL}),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER w = 13 THEN string_agg(word, ' ') OVER w END AS run
        FROM words
        WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
        FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
