"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states: *frame* (an ancestor of the article), *content* (the article or
a descendant containing main text) or *boilerplate*. Potentials link a node's state to its own
features and to its parent's state. Sum-product message passing gives each text block's marginal
probability of being content. Blocks are therefore classified in context: a two-word paragraph
inside the article is kept, while a long comment in the comments section is dropped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.batches import lengths_to_offsets, slice_by_bytes
from tarmac.llm.columns import text_or_empty
from tarmac.llm.page_layouts import generate_labelled_layouts
from tarmac.llm.page_tree import BLOCK_TAGS, HINT_WORDS, TEXT_TAG, Node, parse_page
from tarmac.llm.sampling import bounded_sample
from tarmac.llm.tree_field import Forest, TreeCrf, fit_tree_crf
from tarmac.runtime import checkpoint, create_local_df

BOILERPLATE, FRAME, CONTENT = range(3)

_TAG_COLUMNS = {
    tag: column for column, tag in enumerate((TEXT_TAG, "html", *BLOCK_TAGS), start=1)
}
_HINT_COLUMNS = {hint: column for column, hint in enumerate(HINT_WORDS)}

# Layout hints implied by semantic HTML tags.
_TAG_HINTS = {
    "article": "article",
    "main": "article",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
}
_SLICE_BYTES = 2**19


def build_synthetic_pages(spark: SparkSession) -> DataFrame:
    """Return the built-in labelled pages as `html` and `content` (the main text blocks)."""
    return create_local_df(
        spark, generate_labelled_layouts(), "html string, content array<string>"
    )


def label_by_markup(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Return `html` and `content` for pages whose markup identifies the article.

    Content is the text inside `article` elements, excluding subtrees marked as boilerplate. Null
    pages and pages with no such text are dropped.
    """

    @F.arrow_udf("array<string>")
    def extract_content(pages: pa.Array) -> pa.Array:
        content_blocks = [
            _extract_marked_content(parse_page(page.as_py())) for page in pages
        ]
        return pa.array(content_blocks, pa.list_(pa.string()))

    html_df = pages.select(text_or_empty(html_column).alias("html"))
    return checkpoint(html_df.withColumn("content", extract_content("html"))).filter(
        F.size("content") > 0
    )


def fit_content_model(
    labelled_df: DataFrame,
    *,
    max_pages: int = 1000,
    max_page_bytes: int = 2**17,
    seed: int = 0
) -> TreeCrf:
    """Train the CRF on up to `max_pages` labelled pages no larger than `max_page_bytes`.

    `labelled_df` has the columns `html` and `content` (an array of main text blocks). Rows with a
    null in either are dropped. Raises `ValueError` if no pages remain.
    """
    valid_df = labelled_df.select("html", "content").dropna()
    valid_df = valid_df.filter(F.octet_length("html") <= max_page_bytes)
    sample = bounded_sample(valid_df, max_pages, ["html"], seed).toArrow().to_pylist()
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    pages = [parse_page(row["html"]) for row in sample]
    contents = [set(row["content"]) - {""} for row in sample]
    is_content = [
        node.text in content for page, content in zip(pages, contents) for node in page
    ]
    forest, roots, features = _extract_features(pages)
    return fit_tree_crf(
        forest, features, _states(forest, roots, np.array(is_content)), states=3
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeCrf,
    *,
    threshold: float = 0.5,
    html_column: str = "html"
) -> DataFrame:
    """Add or replace `text` with the blocks whose content probability exceeds `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. The whole page is parsed, even if it is long, deeply
    nested or malformed. Pages that are null, empty or have no main text yield an empty string.
    Preserves all rows, including duplicates, and does not shuffle.
    """

    @F.arrow_udf("string")
    def extract_batch(html: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_by_bytes(html, _SLICE_BYTES):
            for blocks in predict_content_marginals(model, html[chunk].to_pylist()):
                texts.append(
                    " ".join(text for text, prob in blocks if prob > threshold)
                )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_batch(text_or_empty(html_column)))


def predict_content_marginals(
    model: TreeCrf, html: Sequence[str]
) -> Iterator[list[tuple[str, float]]]:
    """Yield a list of (text block, content probability) pairs for each page."""
    pages = [parse_page(page) for page in html]
    forest, _, features = _extract_features(pages)
    probs = iter(model.infer(forest, features).marginals[:, CONTENT].tolist())
    for page in pages:
        yield [(node.text, prob) for node, prob in zip(page, probs) if node.text]


def _get_node_hints(node: Node) -> frozenset[str]:
    return node.hints | {_TAG_HINTS[node.tag]} if node.tag in _TAG_HINTS else node.hints


def _extract_marked_content(page: list[Node]) -> list[str]:
    states = [FRAME]
    for node in page[1:]:
        is_boilerplate = bool(_get_node_hints(node) - {"article", "header"})
        if states[node.parent] == BOILERPLATE or is_boilerplate:
            states.append(BOILERPLATE)
        else:
            states.append(CONTENT if node.tag == "article" else states[node.parent])
    return [
        node.text for node, state in zip(page, states) if node.text and state == CONTENT
    ]


def _states(forest: Forest, roots: np.ndarray, is_content: np.ndarray) -> np.ndarray:
    """Derive node states from block labels. The article is the content's lowest common ancestor."""
    content_counts = forest.subtree_sums(is_content)
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    is_common_ancestor = (
        (content_counts > 0)
        & (content_counts == content_counts[roots])
        & ~is_content
        & (forest.parents >= 0)
    )
    states[forest.parents[is_common_ancestor]] = FRAME
    return states


def _extract_features(pages: list[list[Node]]) -> tuple[Forest, np.ndarray, np.ndarray]:
    """Return the pages as one forest, with each node's root index and non-lexical features."""
    nodes = [node for page in pages for node in page]
    sizes = [len(page) for page in pages]
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents, depths, tag_columns, chars, link_chars = np.array(
        [
            (n.parent, n.depth, _TAG_COLUMNS.get(n.tag, 0), len(n.text), n.link_chars)
            for n in nodes
        ]
    ).T
    forest = Forest(np.where(parents < 0, -1, parents + roots), depths)
    global_parents = np.maximum(parents, 0) + roots

    tags = np.eye(len(_TAG_COLUMNS) + 1)[tag_columns]
    hints = np.zeros((len(nodes), len(_HINT_COLUMNS)))
    for row, node in enumerate(nodes):
        for hint in _get_node_hints(node):
            hints[row, _HINT_COLUMNS[hint]] = 1
    node_stats = np.column_stack(
        [chars, chars - link_chars, chars > 0, tags[:, _TAG_COLUMNS["h1"]]]
    )
    chars, non_link_chars, block_counts, title_counts = forest.subtree_sums(
        node_stats
    ).T
    has_title = title_counts > 0
    # Ignore hints on whole-page wrappers, such as an enclosing form: they don't distinguish blocks.
    wraps_page = (chars == chars[roots]) & (
        has_title | (tags[:, _TAG_COLUMNS["form"]] > 0)
    )
    is_boilerplate = np.delete(hints, _HINT_COLUMNS["article"], axis=1).any(axis=1)
    hints[is_boilerplate & wraps_page], is_boilerplate = 0, is_boilerplate & ~wraps_page
    is_article = hints[:, _HINT_COLUMNS["article"]] * ~is_boilerplate

    flags = (
        np.column_stack([is_boilerplate, is_article, tags[:, _TAG_COLUMNS["article"]]])
        > 0
    )
    inherited_flags = forest.inherited(flags)
    flag_counts = forest.subtree_sums(flags)
    outside_articles = (
        (flag_counts[roots] > 0) & (flag_counts == 0) & ~inherited_flags
    )[:, 1:]
    candidate_chars = forest.subtree_sums(node_stats[:, 1] * ~inherited_flags[:, 0])
    # Prose is non-link, non-boilerplate text in single-block children, such as article paragraphs.
    prose_chars = np.bincount(
        global_parents,
        candidate_chars * (block_counts == 1) * (parents >= 0),
        len(nodes),
    )
    structural_features = [
        np.log1p(chars) / 5,
        np.log1p(non_link_chars / np.maximum(block_counts, 1)) / 5,
        np.minimum(block_counts, 8) / 8,
        chars == 0,
        1 - (non_link_chars + 1) / (chars + 1),
        chars == chars[roots],
        candidate_chars / np.maximum(candidate_chars[roots], 1),
        candidate_chars / np.maximum(candidate_chars[global_parents], 1),
        _max_by_group(candidate_chars * (parents >= 0), global_parents)
        / np.maximum(candidate_chars[roots], 1),
        prose_chars / np.maximum(_max_by_group(prose_chars, roots)[roots], 1),
        has_title,
        has_title & is_boilerplate,
        np.bincount(
            global_parents,
            has_title & (block_counts == 1) & ~is_boilerplate,
            len(nodes),
        )
        > 0,
        flag_counts[:, 1] > is_article,
        is_article,
        is_boilerplate,
        forest.inherited(is_boilerplate & ~has_title),
    ]
    return (
        forest,
        roots,
        np.column_stack([tags, hints, outside_articles, *structural_features]),
    )


def _max_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the maximum value per group, indexed by group id. Empty groups get 0."""
    maxima = np.zeros(len(values))
    np.maximum.at(maxima, group_ids, values)
    return maxima
