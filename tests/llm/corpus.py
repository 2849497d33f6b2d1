"""Small test corpora. All words and documents are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.queries import WORD_TOKENIZER
from gustline.llm.tokenizer import resolve_tokenizer_path

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SYLLABLES = "ka lo mi nu pe ra si to vu an el or un ber dan fel gor hin".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """score kept n_words length offset row block bucket digest node label piece
    place size start ids blocks page identity""".split()
)


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    tokens = words(seed, count, syllables)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


EDGE_CASE_ROWS = [
    (None, None),
    (None, generate_text(901, 60)),
    (-7, ""),
    (900, None),
    (901, " \t\n\v\f\r "),
    (902, "one"),
    (
        903,
        "naïve é İSTANBUL ΟΔΟΣ 東京都 😀\x00\x1c it's 3.14 <|endoftext|>\r\n\r\nend ",
    ),
    (904, generate_text(904, 70)),
    (904, generate_text(904, 70)),
    (904, generate_text(905, 55)),
    (905, generate_text(906, 30_000)),
    (906, "x" * 20_000),
    (2**62, "again " * 500),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def make_label_table(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    texts: Iterable[str | None], eos_id: int, name: str = WORD_TOKENIZER
) -> list[bytes]:
    """Tokenize each full text directly and return its IDs plus EOS as little-endian uint32."""
    tokenizer = plain_tokenizer(name)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]
