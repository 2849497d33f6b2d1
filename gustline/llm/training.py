"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.chunks import doc_id, sanitize_text
from gustline.sources.scratch import lookup_table


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold: CRC-32 of the document ID as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return the ``text`` and binary ``label`` (0 or 1) of at most ``max_documents`` documents.

    Sampling uses a hash of the document ID, so it is deterministic. Null IDs, null labels and IDs
    with conflicting labels are dropped. Documents are deduplicated to one text per ID.
    """
    non_null_labels = labels.select(
        doc_id(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    consistent_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where((F.col("label") == F.col("highest")) & F.col("label").isin(0, 1))
    )
    sampled_labels = (
        consistent_labels.orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
        .select("doc_id", "label")
    )
    labelled_docs = docs.select(doc_id(), sanitize_text()).join(
        lookup_table(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
