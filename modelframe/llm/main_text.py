"""Main text extraction for web pages, using a graphical model over the DOM tree.

The model propagates evidence along the tree, so nodes are classified in context: a short line
among an article's paragraphs is kept, while a long user comment is dropped based on its container.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelframe.llm.dom import Page, parse
from modelframe.llm.page_features import Nodes
from modelframe.llm.page_layouts import generate_layout_examples
from modelframe.llm.texts import utf8, with_text_results
from modelframe.llm.tree_model import BOILERPLATE, CONTENT, MIXED, Forest, TreeModel
from modelframe.plans.sizing import repartition_if_small

_TRAIN_BATCH_SIZE = 64


def extract_main_text(
    pages: DataFrame, model: TreeModel, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the text runs with content probability above 0.5, in page order.

    Character references are decoded, and whitespace and block boundaries collapse to single
    spaces. Pages that are null, empty or have no content yield an empty string. Malformed HTML is
    repaired, and nesting depth is unlimited. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> list:
        parsed = _parse_pages(batch.to_pylist())
        nodes = Nodes(parsed)
        content_probs = model.marginals(nodes.forest())[0][nodes.leaves, CONTENT]
        return [_texts(parsed, nodes, content_probs > 0.5)]

    return with_text_results(
        repartition_if_small(pages), html, extract_batch, "text string"
    )


def train_content_model(
    labelled: DataFrame,
    html: str = "html",
    text: str = "text",
    *,
    max_pages: int = 2000,
    max_bytes: int = 32 << 20,
    layouts: int = 1000,
    steps: int = 240,
) -> TreeModel:
    """Train on pages labelled with their main text, capped at ``max_pages`` and ``max_bytes``.

    A text run is labelled as content if it appears in the main text in the same order. Pages with
    null text are ignored, and duplicates count once. The sample is augmented with ``layouts``
    synthetic pages so the model generalizes to layouts missing from the labelled data. A model
    trained on no pages at all classifies nothing as content.
    """
    pairs = labelled.filter(F.col(text).isNotNull()).select(utf8(html), utf8(text))
    sample = sample_pages(pairs.toDF("html", "text"), max_pages, max_bytes)
    examples = sorted((bytes(row.html), bytes(row.text)) for row in sample.collect())
    examples += [
        (page.encode(), main_text.encode())
        for page, main_text in generate_layout_examples(layouts)
    ]
    n_batches = -(-len(examples) // _TRAIN_BATCH_SIZE)
    batches = [
        _build_labelled_forest(examples[start::n_batches]) for start in range(n_batches)
    ]
    return TreeModel.fit(batches, steps if batches else 0)


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` label for pages with exactly one ``article`` element, and null otherwise.

    These are weak labels, intended for crawls with no manually labelled pages.
    """

    def label_batch(batch: pa.Array) -> list:
        parsed = _parse_pages(batch.to_pylist())
        nodes = Nodes(parsed)
        in_boilerplate = nodes.in_furniture()
        is_article = np.array(
            [tag == "article" for page in parsed for tag in page.tags]
        )
        is_article &= ~in_boilerplate
        has_single_article = nodes.below(is_article)[nodes.roots][nodes.page] == 1
        is_content = (
            has_single_article & (nodes.above(is_article) > 0) & ~in_boilerplate
        )
        return [_texts(parsed, nodes, is_content[nodes.leaves])]

    labelled = with_text_results(pages, html, label_batch, "text string")
    return labelled.withColumn("text", F.nullif("text", F.lit("")))


def sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Sample distinct rows of text columns by hash, capped by row count and total byte size."""
    row_hash = F.xxhash64(*pages.columns).alias("_draw")
    row_size = sum(F.octet_length(utf8(column)) for column in pages.columns).alias(
        "size"
    )
    sizes = (
        pages.select(row_hash, row_size).filter(F.col("size") <= max_bytes).distinct()
    )
    candidates = sizes.orderBy("_draw").limit(max_pages)
    running_total = F.sum("size").over(
        Window.partitionBy(F.col("size") >= 0).orderBy("_draw")
    )
    selected = candidates.select("_draw", running_total.alias("total")).filter(
        F.col("total") <= max_bytes
    )
    sample = pages.select("*", row_hash).join(
        F.broadcast(selected), "_draw", "left_semi"
    )
    return sample.dropDuplicates(["_draw"]).drop("_draw")


def _parse_pages(pages: Sequence[bytes]) -> list[Page]:
    return [parse(page.decode("utf-8-sig", errors="replace")) for page in pages]


def _texts(pages: Sequence[Page], nodes: Nodes, leaf_mask: np.ndarray) -> pa.Array:
    page_masks = np.split(leaf_mask, nodes.leaf_offsets[1:-1])
    texts = [
        page.text_of(mask.tolist())
        for page, mask in zip(pages, page_masks, strict=True)
    ]
    return pa.array(texts, pa.string())


def _build_labelled_forest(
    examples: Sequence[tuple[bytes, bytes]],
) -> tuple[Forest, np.ndarray]:
    pages = _parse_pages([html for html, _ in examples])
    nodes, is_content = Nodes(pages), []
    for page, (_, main_text) in zip(pages, examples, strict=True):
        runs = ["".join(text.split()) for _, _, text in page.leaves]
        is_content += _align_runs(
            runs, "".join(main_text.decode(errors="replace").split())
        )
    n_content = nodes.below(nodes.on_leaves(is_content))
    n_leaves = nodes.below(nodes.on_leaves(1))
    states = np.select(
        [n_content == 0, n_content < n_leaves], [BOILERPLATE, MIXED], CONTENT
    )
    return nodes.forest(), states


def _align_runs(runs: Sequence[str], main_text: str) -> list[bool]:
    """Greedily align text runs to ``main_text`` and return whether each run matched.

    Runs are matched longest first, and each must fall between its already matched neighbours, so
    that a word in a menu is not mistaken for the same word in the article.
    """
    starts = np.full(len(runs), len(main_text))
    ends = np.zeros(len(runs), np.int64)
    for i in sorted(range(len(runs)), key=lambda i: -len(runs[i])):
        offset = main_text.find(runs[i], ends[:i].max(initial=0), starts[i:].min())
        if offset >= 0:
            starts[i], ends[i] = offset, offset + len(runs[i])
    return (ends > 0).tolist()
