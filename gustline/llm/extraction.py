"""Extract the main text of web pages by classifying flat text blocks.

Each block is classified using shallow text features (Kohlschütter et al., 2010): the word count and
link density of the block and its two neighbours, and the type of its enclosing element. A decision
tree trained on a small table of labelled pages separates article content from boilerplate.

Only HTML parsing runs in Python. Feature extraction, prediction and concatenation are column
expressions over each page's array of blocks, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.chunks import (
    Columns,
    columns_except,
    sanitize_text,
    with_text_results,
)
from gustline.llm.decision_tree import Tree, fit_tree, verdict
from gustline.llm.examples import load_labelled_examples
from gustline.llm.html_blocks import ARTICLE, ASIDE, FRAME, PLAIN, parse_text_blocks
from gustline.llm.quality import BOILERPLATE_PATTERN

BLOCK_SEPARATOR = "\n\n"

_BLOCKS_SCHEMA = """marks_article boolean, blocks array<
    struct<text: string, words: int, link_density: double, zone: int, heading: boolean>>"""


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add the article ``text`` extracted from each full ``html`` page, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Null pages, empty pages and pages with no article produce an
    empty string. Malformed markup never raises. Each row's result depends only on its ``html``.
    """
    passthrough = F.struct(columns_except(pages, ["text", "n_chars"])).alias("page")
    blocks_df = with_text_results(
        pages.select(passthrough, "html"), _split_into_blocks, _BLOCKS_SCHEMA, "html"
    )
    content_blocks = F.filter(
        "blocks", lambda block, index: verdict(tree, _features(block, index))
    )
    texts_df = blocks_df.select(
        "page", F.array_join(content_blocks["text"], BLOCK_SEPARATOR).alias("text")
    )
    return texts_df.select(
        "page.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def fit_block_tree(
    labelled_pages: DataFrame, max_blocks: int = 50_000, max_depth: int = 9
) -> Tree:
    """Train the block classifier on pages with ``html`` and the expected extracted ``text``.

    Samples at most ``max_blocks`` blocks by hash. With no training data, the tree keeps every block.
    """
    blocks_df = with_text_results(
        labelled_pages.select("html", sanitize_text()),
        _split_into_blocks,
        _BLOCKS_SCHEMA,
        "html",
    )
    expected_blocks = F.split("text", BLOCK_SEPARATOR)

    def build_example(block: Column, index: Column) -> Column:
        features = [
            value.alias(name) for name, value in _features(block, index).items()
        ]
        label = F.array_contains(expected_blocks, block["text"]).alias("label")
        return F.struct(*features, label, F.xxhash64(block, index).alias("order"))

    examples_df = blocks_df.select(F.inline(F.transform("blocks", build_example)))
    training_pdf = (
        examples_df.orderBy("order")
        .limit(max_blocks)
        .drop("order")
        .toArrow()
        .to_pandas()
    )
    return fit_tree(
        training_pdf.drop(columns="label"),
        training_pdf["label"].to_numpy(bool),
        max_depth,
    )


def load_example_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages as a DataFrame with ``html`` and ``text`` columns."""
    pages = {"html": [], "text": []}
    for example in load_labelled_examples("pages.txt"):
        content_html = "\n".join(line for is_content, line in example if is_content)
        pages["html"].append("\n".join(line for _, line in example))
        pages["text"].append(
            BLOCK_SEPARATOR.join(
                block.text for block in parse_text_blocks(content_html)
            )
        )
    return spark.createDataFrame(pa.table(pages))


def _split_into_blocks(pages: pa.Array) -> Columns:
    blocks = [parse_text_blocks(page) for page in pages.to_pylist()]
    has_article_markup = [
        any(block.zone == ARTICLE for block in page) for page in blocks
    ]
    return {"marks_article": has_article_markup, "blocks": blocks}


def _features(block: Column, index: Column) -> dict[str, Column]:
    previous_block = F.get("blocks", index - 1)
    next_block = F.get("blocks", index + 1)
    flags = {
        "in_furniture": block["zone"].isin(FRAME, ASIDE),
        "in_article": block["zone"] == ARTICLE,
        "beside_article": (block["zone"] == PLAIN) & F.col("marks_article"),
        "heading": block["heading"],
        "stock_phrase": F.lower(block["text"]).rlike(BOILERPLATE_PATTERN),
        "ends_sentence": F.right(block["text"], F.lit(1)).isin(*".!?。"),
    }
    return {
        **{name: flag.cast("int") for name, flag in flags.items()},
        "link_density": block["link_density"],
        "words": block["words"],
        "previous_link_density": F.zeroifnull(previous_block["link_density"]),
        "previous_words": F.zeroifnull(previous_block["words"]),
        "next_link_density": F.zeroifnull(next_block["link_density"]),
        "next_words": F.zeroifnull(next_block["words"]),
    }
