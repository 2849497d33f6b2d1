"""Text corpus preprocessing for language model training.

A *document* is a row with an integer ``doc_id`` and a string ``text``. Both are nullable, duplicate
ids and rows are allowed, and other columns may have any name. Unless documented otherwise, null
text is treated as empty, and a result column replaces an input column of the same name.

Spark handles partitioning, shuffles and joins. Each task processes text in chunks of a few
megabytes with NumPy and Arrow, so memory is bounded by the chunk size and the longest single text.
"""
