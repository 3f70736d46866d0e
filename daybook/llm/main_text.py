"""Extract the main text of web pages.

Each page is split into blocks, and a decision tree classifies each block by its word count and link
density and those of its neighbours, as in Kohlschütter et al., "Boilerplate Detection using Shallow
Text Features" (2010). The tree also uses the block's location in the markup, which distinguishes a
one-word paragraph from a menu entry and a reader's comment from the article.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence
from enum import IntEnum
from importlib import resources
from itertools import compress, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.arrays import with_slicing, lengths_to_offsets
from daybook.llm.corpus import sanitize_text
from daybook.llm.decision_tree import Tree, fit_tree, predict
from daybook.llm.html_blocks import Block, BlockContext, extract_text_blocks
from daybook.llm.workers import map_values

FEATURES = (
    "zone",
    "link_density",
    "words",
    "is_heading",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
)

# Trust article markup only if it contains more than this fraction of the page's non-link content.
_MIN_ARTICLE_SHARE = 0.1


class Zone(IntEnum):
    """A block's location relative to the article element. FURNITURE means boilerplate."""

    FURNITURE = 0
    OUTSIDE = 1
    UNMARKED = 2
    INSIDE = 3


class BlockFeatures(NamedTuple):
    """Classifier features for a block. They exclude its text, so they are language-independent."""

    zone: Zone
    link_density: float
    words: int
    is_heading: bool


def load_labelled_blocks() -> list[dict[str, str]]:
    """Load the default classifier's training data: synthetic pages with common layouts."""
    csv_path = resources.files("daybook.llm").joinpath("labelled_blocks.csv")
    return list(csv.DictReader(csv_path.read_text().splitlines()))


def train_block_classifier(
    labelled_blocks: Iterable[Mapping[str, str]], max_depth: int = 6
) -> Tree:
    """Fit a decision tree on a small, page-ordered dataset in the `load_labelled_blocks` format."""
    return fit_tree(*build_training_data(labelled_blocks), max_depth)


def build_training_data(
    labelled_blocks: Iterable[Mapping[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `FEATURES` matrix and boolean labels marking which blocks are main text."""

    def parse_features(row: Mapping[str, str]) -> BlockFeatures:
        words = int(row["words"])
        link_words = int(row["link_words"])
        return BlockFeatures(
            Zone[row["zone"].upper()], link_words / words, words, row["heading"] == "1"
        )

    rows = list(labelled_blocks)
    pages = [
        list(map(parse_features, blocks))
        for _, blocks in groupby(rows, itemgetter("page"))
    ]
    return _build_feature_matrix(pages), np.array([row["main"] == "1" for row in rows])


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each row of `pages`.

    Main text blocks are joined with single spaces. Pages are never truncated, and no shuffle is
    needed. Null, empty or boilerplate-only pages yield an empty string. Duplicate rows and rows with
    null ids or URLs are preserved; other columns are ignored.
    """
    tree = (
        train_block_classifier(load_labelled_blocks())
        if classifier is None
        else classifier
    )

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            extract_texts_from_html(html_pages.to_pylist(), tree), pa.string()
        )

    text = map_values(sanitize_text("html"), with_slicing(extract_batch), "string")
    return pages.select("page_id", "url", text.alias("text"))


def extract_texts_from_html(html_pages: Sequence[str], tree: Tree) -> list[str]:
    """Return the main text of each HTML page."""
    pages = [extract_text_blocks(html) for html in html_pages]
    is_main = predict(
        tree, _build_feature_matrix(map(_to_block_features, pages))
    ).tolist()
    page_ranges = pairwise(lengths_to_offsets(np.array([len(page) for page in pages])))
    return [
        " ".join(block.text for block in compress(page, is_main[start:end]))
        for page, (start, end) in zip(pages, page_ranges)
    ]


def _to_block_features(blocks: Sequence[Block]) -> list[BlockFeatures]:
    def count_non_link_words(min_context: BlockContext) -> int:
        return sum(
            block.words - block.link_words
            for block in blocks
            if block.mark >= min_context
        )

    word_threshold = _MIN_ARTICLE_SHARE * count_non_link_words(BlockContext.NONE)
    article_context = next(
        (
            context
            for context in (BlockContext.ARTICLE, BlockContext.MAIN)
            if count_non_link_words(context) > word_threshold
        ),
        None,
    )

    def get_zone(context: BlockContext) -> Zone:
        if context < BlockContext.NONE:
            return Zone.FURNITURE
        if article_context is None:
            return Zone.UNMARKED
        return Zone.INSIDE if context >= article_context else Zone.OUTSIDE

    return [
        BlockFeatures(
            get_zone(block.mark),
            block.link_words / block.words,
            block.words,
            block.is_heading,
        )
        for block in blocks
    ]


def _build_feature_matrix(pages: Iterable[list[BlockFeatures]]) -> np.ndarray:
    padding = BlockFeatures(Zone.FURNITURE, link_density=0.0, words=0, is_heading=False)
    rows = [
        (
            *block,
            prev_block.link_density,
            prev_block.words,
            next_block.link_density,
            next_block.words,
        )
        for page in pages
        for prev_block, block, next_block in zip(
            [padding, *page], page, [*page[1:], padding]
        )
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))
