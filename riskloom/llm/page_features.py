"""Per-node features for the content extraction model: markup, layout and text statistics, but no lexical features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
import pandas as pd

from riskloom.llm.batches import lengths_to_offsets, get_parent_indices
from riskloom.llm.page_names import NAME_GROUPS, TOPIC_WORDS, words_in
from riskloom.llm.page_tree import BLOCK_TAGS, PageTree
from riskloom.llm.tree_model import Forest

# Tags grouped by layout role.
TAG_GROUPS = (
    "html body",
    "article",
    "main",
    "section",
    "div center",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre",
    "figure figcaption",
    "header",
    "footer address",
    "nav menu",
    "aside dialog",
    "form fieldset",
)
# Tags that mark their content as separate from the main article.
ASIDE_TAGS = ("aside", "dialog", "footer", "form", "nav")
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_IS_ASIDE_NAME = [name not in ("article", "header") for name in NAME_GROUPS]
_PLAIN_ASIDE_WORDS = {
    word
    for words in compress(NAME_GROUPS.values(), _IS_ASIDE_NAME)
    for word in words.split()
}
_PLAIN_ASIDE_WORDS -= TOPIC_WORDS
_SENTENCE_ENDS = tuple('.!?…"”»。')


class PageBatch:
    """A batch of page trees combined into one forest, with one feature row per node."""

    def __init__(self, pages: Sequence[str]):
        trees = [PageTree(html) for html in pages]
        self.trees = trees
        sizes = [len(tree.tags) for tree in trees]
        self.bounds = lengths_to_offsets(sizes)
        self.page = get_parent_indices(sizes)
        self._root = self.bounds[self.page]

        parents = np.array(self._all("parents"))
        self.forest = Forest(
            np.where(parents < 0, -1, parents + self._root),
            np.array(self._all("depths")),
        )
        self._parent = np.maximum(parents, 0) + self._root
        self.texts = self._all("texts")
        self._own_chars = np.array(list(map(len, self.texts)))
        self.is_text = self._own_chars > 0
        # Flag text nodes that share a line with another text node.
        lines = pd.DataFrame(
            {"page": self.page, "line": self._all("lines"), "is_text": self.is_text}
        )
        self.is_fragment = self.is_text & lines.duplicated(keep=False).to_numpy()
        self.blocks = self.forest.subtree_sums(self.is_text)
        # Fraction of the page's text blocks in each node's subtree.
        self.extent = self.blocks / np.maximum(self.blocks[self._root], 1)

    def features(self) -> np.ndarray:
        tags = pd.Series(self._all("tags"))
        tag_groups = _encode_group_membership(tags, lambda tag: [tag], TAG_GROUPS)
        link_chars = np.array(self._all("link_chars"))
        is_content_tag = tags.isin(["article", "main"]).to_numpy()
        name_groups, id_groups = (
            _encode_group_membership(
                pd.Series(self._all(attr)), words_in, list(NAME_GROUPS.values())
            )
            for attr in ("names", "ids")
        )
        in_article = self.forest.inherited(
            is_content_tag | name_groups[:, 0] | id_groups[:, 0]
        )
        has_topic_id = id_groups[:, 1:].any(axis=1) & self._id_may_be_topic(
            tags, link_chars, in_article
        )
        name_groups = name_groups | id_groups & ~has_topic_id[:, None]
        is_aside = tags.isin(ASIDE_TAGS).to_numpy() | name_groups[
            :, _IS_ASIDE_NAME
        ].any(axis=1)
        markup = [
            np.ones(len(tags)),
            self.is_text,
            tag_groups,
            name_groups,
            is_aside,
            name_groups[:, 0] & ~is_aside,
        ]

        is_inline = ~tags.isin(BLOCK_TAGS).to_numpy() & ~self.is_text
        is_line_tag = tags.isin(["p", *HEADING_TAGS]).to_numpy()
        markup += [
            has_topic_id,
            is_inline & is_aside,
            is_line_tag & in_article & ~is_aside,
            self.is_fragment,
        ]
        markup += [
            self.is_text & is_line_tag[self._parent],
            self._over_children(self.is_fragment) > 0,
        ]

        is_headline = (tags == "h1").to_numpy() & (
            (self.forest.subtree_sums(link_chars) == 0) | in_article
        )
        columns = [
            *markup,
            *self._texture(link_chars),
            *self._weight_on_page(self._own_chars - link_chars, is_aside),
            *self._landmarks(is_headline, is_aside),
            *self._landmarks(is_content_tag, is_aside),
        ]
        return np.column_stack([column.astype(np.float32) for column in columns])

    def _all(self, attribute: str) -> list:
        return [value for tree in self.trees for value in getattr(tree, attribute)]

    def _id_may_be_topic(
        self, tags: pd.Series, link_chars: np.ndarray, in_article: np.ndarray
    ) -> np.ndarray:
        """Flag nodes whose id may be a topic anchor: headings and plain prose sections within an article."""
        subtree_sums = self.forest.subtree_sums
        is_prose = (3 * subtree_sums(link_chars) < subtree_sums(self._own_chars)) & (
            subtree_sums(np.array(self._all("controls"))) == 0
        )
        has_aside_id = _encode_group_membership(
            pd.Series(self._all("ids")), words_in, [" ".join(_PLAIN_ASIDE_WORDS)]
        )[:, 0]
        is_section = (
            tags == "section"
        ).to_numpy() & in_article | self.forest.inherited(
            (tags == "article").to_numpy()
        )
        return (
            tags.isin(HEADING_TAGS).to_numpy() | is_section & is_prose & ~has_aside_id
        )

    def _texture(self, link_chars: np.ndarray) -> list[np.ndarray]:
        """Encode text statistics for each subtree, such as length, block count and link density."""
        subtree_sums = self.forest.subtree_sums
        block_counts = np.maximum(self.blocks, 1)
        char_counts = subtree_sums(self._own_chars)
        return [
            _encode_thresholds(char_counts, 1, 20, 80, 320, 1280),
            _encode_thresholds(self.blocks, 2, 4, 8),
            _encode_thresholds(char_counts / block_counts, 30, 90),
            _encode_thresholds(
                subtree_sums(link_chars) / np.maximum(char_counts, 1),
                0.02,
                0.3,
                0.6,
                0.9,
            ),
            _encode_thresholds(
                subtree_sums(
                    np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
                )
                / block_counts,
                0.3,
                0.7,
            ),
            _encode_thresholds(self._over_children(self.blocks > 1), 1, 2, 4),
            subtree_sums(np.array(self._all("controls"))) > 0,
            subtree_sums(np.array(["©" in text for text in self.texts])) > 0,
        ]

    def _weight_on_page(
        self, prose_chars: np.ndarray, is_aside: np.ndarray
    ) -> list[np.ndarray]:
        """Encode each node's share of the page's prose, excluding subtrees marked as asides."""
        subtree_chars = self.forest.subtree_sums(prose_chars, is_aside)
        propagated_chars = subtree_chars * ~is_aside
        page_chars = subtree_chars[self._root]
        max_child_chars = np.zeros(len(subtree_chars))
        np.maximum.at(
            max_child_chars, self._parent, propagated_chars * (self.forest.parents >= 0)
        )
        # A form or "has-sidebar" element that contains nearly the whole page is a wrapper, not an aside.
        is_wrapper = is_aside & (subtree_chars > 8 * page_chars) & (self.extent > 0.9)
        return [
            _encode_thresholds(
                propagated_chars / np.maximum(page_chars, 1), 0.1, 0.3, 0.6, 0.85, 0.999
            ),
            _encode_thresholds(
                self._over_children(propagated_chars * (self.blocks == 1))
                / np.maximum(subtree_chars, 1),
                0.2,
                0.7,
            ),
            _encode_thresholds(
                self._over_children((propagated_chars > 0) & (self.blocks == 1)), 2, 4
            ),
            is_wrapper,
            self.forest.inherited(is_aside & ~is_wrapper),
            propagated_chars >= max_child_chars[self._parent],
            self.blocks == self.blocks[self._parent],
        ]

    def _landmarks(
        self, is_landmark: np.ndarray, is_aside: np.ndarray
    ) -> list[np.ndarray]:
        """Flag nodes that contain a landmark, have one as a child, or have or precede a sibling that contains one."""
        node_idx = np.arange(len(self.page))
        has_landmark = (
            (self.forest.subtree_sums(is_landmark, is_aside) > 0)
            & ~is_aside
            & (self.forest.parents >= 0)
        )
        first_landmark_child = np.full(len(node_idx), len(node_idx))
        np.minimum.at(
            first_landmark_child, self._parent[has_landmark], node_idx[has_landmark]
        )
        in_sibling = self._over_children(has_landmark)[self._parent] > has_landmark
        is_before = in_sibling & (node_idx < first_landmark_child[self._parent])
        return [
            has_landmark,
            self._over_children(is_landmark | has_landmark & (self.blocks <= 2)) > 0,
            in_sibling,
            is_before,
        ]

    def _over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._parent, values * (self.forest.parents >= 0), len(values)
        )


def _encode_group_membership(
    values: pd.Series, tokenize: Callable[[str], list[str]], groups: Sequence[str]
) -> np.ndarray:
    """Multi-hot encode each value by the keyword groups that its tokens belong to."""
    codes, uniques = values.factorize()
    word_sets = [frozenset(group.split()) for group in groups]
    token_lists = ([word.lower() for word in tokenize(value)] for value in uniques)
    return np.array(
        [
            [not group.isdisjoint(tokens) for group in word_sets]
            for tokens in token_lists
        ]
    )[codes]


def _encode_thresholds(values: np.ndarray, *thresholds: float) -> np.ndarray:
    return values[:, None] >= np.array(thresholds)
