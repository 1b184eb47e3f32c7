"""Extract the main content of web pages with a tree-structured model trained on labelled pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import map_texts, text_of, with_struct_fields
from riskloom.llm.page_features import PageBatch
from riskloom.llm.practice_pages import generate_synthetic_pages
from riskloom.llm.tree_model import ARTICLE, BOILERPLATE, WRAPPER, TreeModel

# Lower bound on the factor that scales down the block threshold when a page may not contain an article.
_MIN_THRESHOLD = 0.4


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 1_000,
    penalty: float = 0.3,
    steps: int = 100,
    html_col: str = "html",
    text_col: str = "text",
) -> TreeModel:
    """Fit the model on a hash-based sample of at most ``max_pages`` pages labelled with their main text.

    The text has one block per line. A page block is labelled as content if it equals a line, and a block fragment
    if it is a substring of one. Nulls are treated as empty, so a page with null text is a boilerplate-only example.
    Raises ``ValueError`` if the input is empty.
    """
    pages = labelled_pages.select(
        text_of(html_col).alias("html"), text_of(text_col).alias("text")
    )
    sample = pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("There are no labelled pages to learn from")
    batch = PageBatch([row.html for row in sample])
    lines = [
        {" ".join(line.split()) for line in row.text.split("\n")} for row in sample
    ]
    is_content = batch.is_text & [
        text in lines[page] for text, page in zip(batch.texts, batch.page)
    ]
    for node in np.flatnonzero(batch.is_fragment):
        is_content[node] = any(
            batch.texts[node] in line for line in lines[batch.page[node]]
        )
    return TreeModel.fit(
        batch.forest,
        batch.features(),
        batch.extent,
        _label_node_states(batch, is_content),
        penalty,
        steps,
    )


def starter_extractor(spark: SparkSession, num_pages: int = 1_000) -> TreeModel:
    """Train a model on synthetic pages, for use when no labelled pages are available."""
    return train_extractor(generate_synthetic_pages(spark, range(num_pages)), num_pages)


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add the main ``text``, its length ``n_chars`` and ``confidence``, the mean probability of the block predictions.

    A block is kept if its content probability exceeds ``threshold`` times the highest block probability on the
    page. Kept blocks are output in page order, one per line. Character references are decoded and whitespace within
    a block is collapsed; ``<br>`` ends a block, but unknown tags do not. Inline ads and hidden elements are
    classified separately from the rest of their block.

    Each row is processed using only its full HTML, however long or malformed, so duplicate rows get the same result
    and nulls in other columns have no effect. A null or empty page yields empty text and null confidence. Existing
    columns with the same names are replaced, and empty input yields empty output. No shuffle is required.
    """

    def extract(htmls: pa.Array) -> list[tuple]:
        batch = PageBatch(htmls.to_pylist())
        probs = model.article_probabilities(
            batch.forest, batch.features(), batch.extent
        )
        all_blocks = np.flatnonzero(batch.is_text)
        results = []
        blocks_by_page = np.split(
            all_blocks, np.searchsorted(all_blocks, batch.bounds[1:-1])
        )
        for tree, root, blocks in zip(batch.trees, batch.bounds, blocks_by_page):
            is_content = probs[blocks] > threshold * probs[blocks].max(
                initial=_MIN_THRESHOLD
            )
            text = tree.text_of((blocks[is_content] - root).tolist())
            confidence = (
                round(np.where(is_content, probs[blocks], 1 - probs[blocks]).mean(), 4)
                if len(blocks)
                else None
            )
            results.append((text, len(text), confidence))
        return results

    return with_struct_fields(
        pages,
        map_texts(extract, html_col, "text string, n_chars long, confidence double"),
    )


def _label_node_states(batch: PageBatch, is_content: np.ndarray) -> np.ndarray:
    """Label each node. The article is the smallest subtree with all of a page's content; its ancestors are wrappers."""
    content_counts = batch.forest.subtree_sums(is_content)
    has_all_content = content_counts == content_counts[batch.bounds[batch.page]]
    article_blocks = batch.blocks[batch.bounds[:-1]]
    np.minimum.at(
        article_blocks, batch.page[has_all_content], batch.blocks[has_all_content]
    )
    return np.select(
        [content_counts == 0, batch.blocks > article_blocks[batch.page]],
        [BOILERPLATE, WRAPPER],
        ARTICLE,
    )
