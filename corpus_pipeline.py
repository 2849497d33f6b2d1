"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Every
stage except the last preserves its input columns.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or likewise with ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import decontamination, near_duplicates, packing, quality, substrings
from gustline.llm.queries import SEQUENCE_END_ID, read_table, load_word_encoder
from gustline.session import build_session
from gustline.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or mostly boilerplate."""
    model = quality.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping any document this empties."""
    # Nest the input columns in a struct so that they are preserved regardless of their names.
    nested = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "doc_id", "text"
    )
    deduped = substrings.remove_repeated_passages(nested).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduped.select(row.alias("row")).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum and sequence position."""
    pieces = packing.split_into_pieces(docs, load_word_encoder(SEQUENCE_END_ID))
    packed_pieces = packing.pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))
    return packed_pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed pieces.

    Each stage's output is written to the shared folder as Parquet and read back, so losing an
    executor never recomputes an earlier stage. A stage's scratch data is removed when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "output_dir", help="a new folder for the sequences, one row each"
    )
    arguments = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), arguments.data_dir)
    packing.assemble_sequences(packed).write.parquet(arguments.output_dir)
