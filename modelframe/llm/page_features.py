"""Extract markup, text and position features from DOM nodes for the content model."""

import zlib
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from modelframe.llm.dom import Page
from modelframe.llm.ragged import mix64, sizes_to_offsets, segment_ids
from modelframe.llm.tree_model import FEATURE_COUNT, NO_FEATURE, Forest

# Keywords in class, id and role attributes that indicate boilerplate or main content.
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside complementary widget rail related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog paywall disclaimer",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsbygoogle",
    "form": "newsletter subscribe signup login search form",
    "social": "share sharing social tags",
    "comments": "comment comments reply replies respond responses discussion",
}
CONTENT_NAMES = "article content main post entry story text body prose".split()

# HTML elements whose semantics indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label svg".split()
)

_BOILERPLATE_CATEGORY_BY_WORD = {
    word: category
    for category, words in BOILERPLATE_NAMES.items()
    for word in words.split()
}
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl figure".split())
_SENTENCE_ENDS = tuple('.!?。…"”')


class Nodes:
    """DOM nodes of a batch of pages in flat arrays, with subtree and ancestor aggregations."""

    def __init__(self, pages: Sequence[Page]):
        sizes = np.array([len(page.tags) for page in pages])
        leaf_counts = np.array([len(page.leaves) for page in pages])
        self.page = segment_ids(sizes)
        self.roots = sizes_to_offsets(sizes)[:-1]
        self.leaf_offsets = sizes_to_offsets(leaf_counts)
        self.parent = _flatten(page.parents for page in pages) + self.roots[self.page]
        depth = _flatten(page.depths for page in pages)
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(depth)))[1:-1]
        self.leaves = _flatten((leaf[0] for leaf in page.leaves) for page in pages)
        self.leaves += np.repeat(self.roots, leaf_counts)
        self.texts = [text.strip() for page in pages for _, _, text in page.leaves]
        self.chars = self.on_leaves(list(map(len, self.texts)))
        self.link_chars = self.on_leaves(_flatten(page.link_chars for page in pages))
        markup_features = [
            _markup_features(*node)
            for page in pages
            for node in zip(page.tags, page.names)
        ]
        labels, flags = np.split(np.array(markup_features, np.int64).T, [3])
        self.tag, self.kind, self.name = labels
        self.furniture, self.named_content, self.article = flags[:3] > 0
        self.title, self.heading, self.prose = flags[3:] > 0

    def on_leaves(self, values: Sequence[int]) -> np.ndarray:
        node_values = np.zeros(len(self.parent), np.int64)
        node_values[self.leaves] = values
        return node_values

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        total = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(total, self.parent[level], total[level])
        return total

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        total = values.astype(np.int64)
        for level in self.levels:
            total[level] += total[self.parent[level]]
        return total

    def in_furniture(self) -> np.ndarray:
        """Return a mask of nodes marked up as boilerplate, directly or through an ancestor.

        A layout wrapper may be named after a sidebar without being one. A node is therefore
        exempt if it contains all of the page's text, or most of it and the headline. An
        article's own header is also exempt.
        """
        chars = self.below(self.chars)
        text_fraction = chars / np.maximum(chars[self.roots][self.page], 1)
        is_outermost = self.parent[self.parent] == self.roots[self.page]
        is_article_header = (self.below(self.link_chars) == 0) & ~is_outermost
        is_exempt = (text_fraction == 1) | (self.below(self.title) > 0) & (
            (text_fraction > 0.5) | is_article_header
        )
        return self.above(self.furniture & ~is_exempt) > 0

    def forest(self) -> Forest:
        """Build the page trees with their features, each hashed with its column index."""
        is_leaf = self.on_leaves(1)
        chars = self.below(self.chars)
        link_chars = self.below(self.link_chars)
        non_link_chars = np.maximum(self.chars - self.link_chars, 0)
        length_bin = np.digitize(chars, [1, 12, 30, 70, 150, 400])
        link_density_bin = np.digitize(
            link_chars / np.maximum(chars, 1), [0.01, 0.25, 0.5, 0.8]
        )
        has_title = self.below(self.title) > 0
        in_boilerplate = self.in_furniture()
        content_chars = self.below(non_link_chars * ~in_boilerplate)
        content_fraction_bin = np.digitize(
            content_chars / np.maximum(content_chars[self.roots][self.page], 1),
            [0.01, 0.2, 0.5, 0.9],
        )
        is_body = self._body(
            non_link_chars * ~in_boilerplate,
            self.below(self.title & ~in_boilerplate) > 0,
        )
        body_relation = self._relation(is_body)
        article_relation = self._relation(self.article & ~in_boilerplate)
        named_content_relation = self._relation(self.named_content & ~in_boilerplate)
        after_body_start = np.arange(len(is_body)) > np.flatnonzero(is_body)[self.page]
        sentence_end_count = self.below(
            self.on_leaves([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        )
        element = np.where(is_leaf, self.tag[self.parent] + 1, self.tag)
        feature_crosses = [
            (is_leaf,),
            (element,),
            (self.kind, has_title),
            (self.furniture, has_title, self.named_content),
            (in_boilerplate, is_leaf),
            (in_boilerplate, element, article_relation),
            (self.tag, has_title, article_relation, in_boilerplate),
            (element, body_relation, in_boilerplate),
            (length_bin, link_density_bin, is_leaf),
            (self.tag, link_density_bin),
            (length_bin, sentence_end_count > 0, body_relation),
            (content_fraction_bin, is_leaf),
            (article_relation, is_leaf),
            (named_content_relation, body_relation),
            (body_relation, after_body_start, has_title, link_density_bin > 2),
            (body_relation, body_relation[self.parent], self.prose, in_boilerplate),
            (body_relation, in_boilerplate, after_body_start, link_density_bin > 2),
        ]
        # Names are high-cardinality, so give them half of the hash space to avoid collisions
        # with the other features.
        features = [
            _hash_feature_cross(index, components)
            for index, components in enumerate(feature_crosses)
        ]
        features.append(
            np.where(
                self.name,
                _hash_feature_cross(0, (self.name,)) + FEATURE_COUNT // 2,
                NO_FEATURE,
            )
        )
        return Forest(self.parent, self.levels, is_leaf, np.stack(features))

    def _is_headed(self) -> np.ndarray:
        """Return a mask of nodes whose first child is a heading or contains only a heading."""
        only_heading = (self.below(self.heading) > 0) & (
            self.below(self.on_leaves(1)) == 1
        )
        is_first_child = self.parent == np.arange(len(self.parent)) - 1
        return np.roll((self.heading | only_heading) & is_first_child, -1)

    def _body(self, content_chars: np.ndarray, has_title: np.ndarray) -> np.ndarray:
        """Return a mask of the node in each page that directly contains the most paragraph text.

        A node that begins with a heading is also credited with the text of its sections. Text is
        weighted higher in nodes that are marked up as an article or contain the headline.
        """
        # Skip wrappers around a single text run or a single paragraph.
        is_wrapper = self.prose | (self.below(self.on_leaves(1)) == 1)
        is_wrapper |= np.bincount(self.parent, minlength=len(content_chars)) == 1
        container = np.arange(len(content_chars))
        for level in self.levels:
            container[level] = np.where(
                is_wrapper[level], container[self.parent[level]], level
            )
        leaf_container = container[self.leaves]
        score = np.bincount(
            leaf_container, content_chars[self.leaves], len(content_chars)
        )
        child_score = np.bincount(
            self.parent,
            score * (self.parent != np.arange(len(content_chars))),
            len(content_chars),
        )
        score = (score + child_score * self._is_headed()) * (1 + 3 * has_title)
        score *= 1 + 3 * (self.above(self.article) > 0)
        is_body = np.zeros(len(content_chars), dtype=bool)
        is_body[np.lexsort((-score, self.page))[self.roots]] = True
        return is_body

    def _relation(self, is_target: np.ndarray) -> np.ndarray:
        """Encode each node's relation to a target: self, descendant, ancestor, same page, none."""
        contains_target = self.below(is_target) > 0
        cases = [
            is_target,
            self.above(is_target) > 0,
            contains_target,
            contains_target[self.roots][self.page],
        ]
        return np.select(cases, range(4), 4)


@lru_cache(maxsize=1 << 14)
def _markup_features(tag: str, names: tuple[str, ...]) -> tuple[int, ...]:
    category = next(
        (
            _BOILERPLATE_CATEGORY_BY_WORD[name]
            for name in names
            if name in _BOILERPLATE_CATEGORY_BY_WORD
        ),
        "",
    )
    category = "hidden" if "#hidden" in names else "" if tag == "body" else category
    has_content_name = any(name in CONTENT_NAMES for name in names)
    labels = (
        "h2" if tag in ("h3", "h4", "h5", "h6") else tag,
        category,
        " ".join(names[:2]),
    )
    return (
        *(zlib.crc32(label.encode()) for label in labels),
        bool(category) or tag in BOILERPLATE_TAGS or tag == "header",
        has_content_name,
        tag in ("article", "main"),
        tag == "h1",
        tag in ("h1", "h2"),
        tag in _TEXT_TAGS,
    )


def _flatten(lists) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _hash_feature_cross(index: int, components: tuple[np.ndarray, ...]) -> np.ndarray:
    hash_value = np.int64(index + 1)
    for component in components:
        hash_value = hash_value * 0x1_0000_01B3 + component
    return (mix64(hash_value) % np.uint64(FEATURE_COUNT // 2)).astype(np.int32)
