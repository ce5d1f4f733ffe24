"""Extract the main text of web pages with a decision tree over flat text blocks.

Following Kohlschuetter, Fankhauser and Nejdl (2010), each block is classified by its word count and link density
and by those of its two neighbours. Hints from the enclosing markup, when present, are additional features.
Only HTML parsing runs in Python. The features and the trained tree are evaluated as native Spark expressions
on each page's array of blocks, so there is no shuffle.

Pages are never truncated. A feature equal to a split threshold takes the left branch. Empty input produces
empty output, and extra columns not listed in `carry` are ignored regardless of name.
"""

import csv
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from curbside.errors import CurbsideError
from curbside.execution import collect_bounded, create_local_dataframe, union_all
from curbside.llm.arrays import bind
from curbside.llm.html_blocks import extract_text_blocks
from curbside.llm.html_hints import ARTICLE, MAIN, UNMARKED
from curbside.llm.workers import map_texts
from curbside.sources.scratch import materialize, new_scratch_path

LABELLED_SCHEMA = (
    "page string, position int, words int, link_words int, heading boolean, furniture boolean, marking int, "
    "content boolean"
)

_MIN_MARKED_SHARE = 0.15

_BLOCKS_SCHEMA = """blocks array<struct<
    text: string, words: int, link_words: int, heading: boolean, furniture: boolean, marking: int>>"""


@dataclass(frozen=True)
class BlockDecisionTree:
    """A trained decision tree, stored as MLlib nodes keyed by node ID."""

    nodes: Mapping[int, Row]

    def is_content(self, features: list[Column], node_id: int = 0) -> Column:
        node = self.nodes[node_id]
        if node.leftChild < 0:
            return lit(node.prediction == 1)
        goes_left = (
            features[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        left = self.is_content(features, node.leftChild)
        right = self.is_content(features, node.rightChild)
        return when(goes_left, left).otherwise(right)


def extract_main_text(
    pages: DataFrame,
    tree: BlockDecisionTree | None = None,
    carry: tuple[str, ...] = ("page_id",),
    html_col: str = "html",
) -> DataFrame:
    """Return each row's `carry` columns and a `text` column of its content blocks, separated by blank lines.

    If `tree` is omitted, one is trained on the bundled dataset. `text` is empty for pages that are null, empty
    or have no content blocks. Malformed markup is parsed on a best-effort basis, and duplicate rows are preserved.
    """
    tree = tree or train_block_tree(load_labelled_blocks(pages.sparkSession))
    html_df = pages.select(struct(*carry).alias("carried"), col(html_col).alias("text"))
    blocks_df = map_texts(
        html_df,
        lambda chunk: ((extract_text_blocks(html),) for html in chunk),
        _BLOCKS_SCHEMA,
    )
    content = _map_blocks(
        col("blocks"),
        lambda block, features: when(tree.is_content(features), block["text"]),
    )
    return blocks_df.select("carried.*", array_join(content, "\n\n").alias("text"))


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of hand-labelled blocks from typical page layouts.

    With so few pages, the tree would overfit to block order and length. Each page is therefore augmented with two
    variants: one that is entirely boilerplate, and one that is an article containing only its link-free blocks.
    """
    records = csv.DictReader(
        files(__package__)
        .joinpath("labelled_blocks.csv")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [
        (
            block["page"],
            position,
            int(block["words"]),
            int(block["link_words"]),
            block["heading"] == "1",
            block["furniture"] == "1",
            int(block["marking"]),
            block["content"] == "1",
        )
        for position, block in enumerate(records)
    ]
    base_df = create_local_dataframe(spark, rows, LABELLED_SCHEMA)

    def build_variant(
        blocks_df: DataFrame, name: str, **overrides: bool | int
    ) -> DataFrame:
        renamed_df = blocks_df.withColumn("page", concat("page", lit(f" as {name}")))
        return renamed_df.withColumns(
            {column: lit(value) for column, value in overrides.items()}
        )

    boilerplate_df = build_variant(base_df, "furniture", furniture=True, content=False)
    article_df = build_variant(
        base_df.filter("link_words = 0"),
        "an article",
        furniture=False,
        marking=ARTICLE,
        content=True,
    )
    return union_all([base_df, boilerplate_df, article_df])


def train_block_tree(labelled_df: DataFrame, max_depth: int = 8) -> BlockDecisionTree:
    """Train a block classifier on complete pages in `LABELLED_SCHEMA` format. Rows containing nulls are dropped."""
    spark = labelled_df.sparkSession
    fields = [
        "position",
        "words",
        "link_words",
        "heading",
        "furniture",
        "marking",
        "content",
    ]
    non_null_df = labelled_df.select("page", *fields).dropna()
    pages_df = non_null_df.groupBy("page").agg(
        sort_array(collect_list(struct(*fields))).alias("blocks")
    )

    def build_example(block: Column, features: list[Column]) -> Column:
        return struct(
            array(*features).alias("values"),
            block["content"].cast("double").alias("label"),
        )

    training_df = materialize(
        pages_df.select(inline(_map_blocks(col("blocks"), build_example))),
        "block-examples",
    )
    if training_df.isEmpty():
        raise CurbsideError("There are no labelled blocks to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, impurity="entropy", seed=42
    )
    model = classifier.fit(
        training_df.select(array_to_vector(col("values")).alias("features"), "label")
    )
    model_path = new_scratch_path(spark, "block-tree")
    model.save(model_path)
    return BlockDecisionTree(
        {
            node.id: node
            for node in collect_bounded(
                spark.read.parquet(f"{model_path}/data"), "tree nodes"
            )
        }
    )


def _map_blocks(
    blocks: Column, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply `func` to each block of a page and its features."""

    def map_block(block: Column, index: Column, best_marking: Column) -> Column:
        prev_block = get(blocks, index - 1)
        next_block = get(blocks, index + 1)
        is_content_heading = (
            block["heading"] & ~next_block["heading"] & ~next_block["furniture"]
        )
        in_marked_section = _is_marked(block, best_marking) | (
            is_content_heading & _is_marked(next_block, best_marking)
        )
        # 1 for the most specifically marked section and its heading, -1 outside it, and 0 if the page is unmarked.
        placement = (
            when(best_marking == UNMARKED, 0).when(in_marked_section, 1).otherwise(-1)
        )
        features = [block["furniture"], placement, block["heading"]]
        for context_block in (block, prev_block, next_block):
            features += [
                context_block["words"],
                try_divide(context_block["link_words"], context_block["words"]),
            ]
        return func(
            block, [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
        )

    return bind(
        _select_best_marking(blocks),
        lambda marking: transform(
            blocks, lambda block, index: map_block(block, index, marking)
        ),
    )


def _select_best_marking(blocks: Column) -> Column:
    """Return the most specific marking that covers more than `_MIN_MARKED_SHARE` of a page's body text.

    The threshold is needed because sites also mark teasers as articles.
    """

    def count_body_words(marking: int) -> Column:
        marked_blocks = F.filter(
            blocks, lambda block: ~block["furniture"] & _is_marked(block, marking)
        )
        return aggregate(
            marked_blocks,
            lit(0.0),
            lambda total, block: total + block["words"] - block["link_words"],
        )

    threshold = _MIN_MARKED_SHARE * count_body_words(UNMARKED)
    return (
        when(count_body_words(ARTICLE) > threshold, ARTICLE)
        .when(count_body_words(MAIN) > threshold, MAIN)
        .otherwise(UNMARKED)
    )


def _is_marked(block: Column, marking: Column | int) -> Column:
    return block["marking"].bitwiseAND(marking) == marking
