"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

Articles have a high text-to-tag ratio; menus and other boilerplate have a low one. Each line's
ratio is smoothed over its neighbours, and the lines are split into a dense and a sparse cluster.
The article is the element containing most of the dense text, plus any siblings with dense text.
All their lines are retained, including short paragraphs and headings, except for link lists and
elements that the markup identifies as boilerplate.
"""

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from oxywarn.llm.batches import apply_text_udf
from oxywarn.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    split_identifier,
    parse_html_lines,
)

# Weight multiplier for text that the markup identifies as main content.
_CONTENT_BOOST = 10

# Class name keywords for an article's introduction, and for article content in general.
_INTRO_WORDS = frozenset(
    "abstract intro introduction lead lede standfirst summary".split()
)
_CONTENT_WORDS = _INTRO_WORDS | set(
    "article body content entry main part story text".split()
)


def extract_main_text(html: Column | str = "html", sigma: float = 1.0) -> Column:
    """Extract each page's main text as newline-separated lines, without truncating long pages.

    Character references are decoded, and whitespace within a line is collapsed to a single space.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Each page is processed independently of other rows and columns.

    Args:
        sigma: Standard deviation, in lines, of the Gaussian kernel used to smooth the ratios.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return apply_text_udf(html, extract_batch, pa.string())


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    lines, blocks = parse_html_lines(html)
    prose_lengths = np.array(
        [max(0, len(line.text) - line.n_link_chars) for line in lines], float
    )
    is_boilerplate = _boilerplate_mask(lines, blocks, prose_lengths)
    prose_lengths[is_boilerplate] = 0
    if not prose_lengths.any():
        return ""
    boosts = _compute_line_boosts(lines, blocks, is_boilerplate)
    weights = prose_lengths * boosts
    ratios = weights / [max(1, line.n_tags) for line in lines]
    # Use a log scale so that one very long paragraph cannot make the others look sparse.
    density = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = upper_cluster_mask(density) & (prose_lengths > 0)
    main_block = _find_main_block(
        lines, blocks, weights * is_dense if is_dense.any() else weights
    )
    # Pad with zeros as a baseline; otherwise clustering would split the prose of a page with no menus.
    is_dense |= upper_cluster_mask(np.append(density, np.zeros(len(lines))))[
        : len(lines)
    ] & (prose_lengths > 0)
    keep_mask = _article_region_mask(
        main_block, blocks, prose_lengths, is_dense, boosts
    )
    keep_mask &= ~is_boilerplate & ~_link_list_mask(lines)
    _add_title(lines, keep_mask, is_boilerplate)
    return "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values above the Otsu threshold, which minimises within-cluster variance."""
    if np.ptp(values) < 1e-9:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    n_low = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_low * n_low[::-1]
    )
    return values > sorted_values[np.argmax(between_variance)]


def _boilerplate_mask(
    lines: list[Line], blocks: list[Block], prose_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines that the markup identifies as boilerplate.

    An element containing the title and most of the remaining prose is treated as a page wrapper,
    even if it is marked as boilerplate. Headings in an article's own header count as content.
    """
    is_title = np.array([line.block.tag == "h1" for line in lines], bool)
    title_cumsum = np.append(0, np.cumsum(is_title))
    prose_cumsum = np.append(0, np.cumsum(prose_lengths * ~is_title))
    boilerplate_roots = {None: None}
    in_article = {None: False}
    for block in blocks:
        is_wrapper = (
            block.is_furniture
            and not _is_header(block)
            and title_cumsum[block.last] > title_cumsum[block.first]
            and 2 * (prose_cumsum[block.last] - prose_cumsum[block.first])
            > prose_cumsum[-1]
        )
        boilerplate_roots[block] = boilerplate_roots[block.parent] or (
            block if block.is_furniture and not is_wrapper else None
        )
        in_article[block] = in_article[block.parent] or block.tag in ("article", "main")

    def is_boilerplate(block: Block) -> bool:
        if (root := boilerplate_roots[block]) is None:
            return False
        return not (in_article[root] and _is_header(root) and block.tag in HEADING_TAGS)

    return np.array([is_boilerplate(line.block) for line in lines], bool)


def _is_header(block: Block) -> bool:
    return "header" in f"{block.tag} {block.style}".lower()


def _compute_line_boosts(
    lines: list[Line], blocks: list[Block], is_boilerplate: np.ndarray
) -> np.ndarray:
    """How much each line's text counts, so that a short article can beat long unmarked comments.

    Emphasised are a page's only ``article``, its ``main``, and the paragraphs beside a headline.
    """
    content_blocks = [
        block for block in blocks if not is_boilerplate[block.first : block.last].all()
    ]
    articles = [block for block in content_blocks if block.tag == "article"]
    title_parents = {block.parent for block in content_blocks if block.tag == "h1"}
    paragraph_parents = {block.parent for block in content_blocks if block.tag == "p"}
    semantic_blocks = [
        block for block in content_blocks if block.tag == "main"
    ] + articles * (len(articles) == 1)
    boosts = np.ones(len(lines))
    for boosted_blocks in (semantic_blocks, title_parents & paragraph_parents):
        boosts *= np.where(
            _block_line_mask(boosted_blocks, len(lines)), _CONTENT_BOOST, 1
        )
    return boosts


def _block_line_mask(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    mask = np.zeros(n_lines, bool)
    for block in blocks:
        mask[block.first : block.last] = True
    return mask


def _find_main_block(
    lines: list[Line], blocks: list[Block], weights: np.ndarray
) -> Block:
    """Return the block with the highest total text weight, or its enclosing ``article`` if any.

    Each line adds its full weight to its paragraph's container, and half to that container's parent.
    """
    containers = {None: None}
    enclosing_articles = {None: None}
    for block in blocks:
        is_paragraph = (
            block.tag in PROSE_TAGS
            or block.tag == "div"
            and block.last - block.first == 1
        )
        containers[block] = containers[block.parent] if is_paragraph else block
        enclosing_articles[block] = (
            block if block.tag == "article" else enclosing_articles[block.parent]
        )
    scores: Counter[Block] = Counter()
    for line, weight in zip(lines, weights):
        container = _find_layout_container(line.block, containers)
        scores[container] += weight
        scores[container.parent or container] += weight / 2 if container.parent else 0
    best_block = max(scores, key=scores.get)
    return enclosing_articles[best_block] or best_block


def _article_region_mask(
    main_block: Block,
    blocks: list[Block],
    prose_lengths: np.ndarray,
    is_dense: np.ndarray,
    boosts: np.ndarray,
) -> np.ndarray:
    """Return a line mask for ``main_block`` and siblings that share its style or have dense lines.

    An ``article`` is never extended. Wrappers that add no prose are skipped when finding siblings.
    """
    keep_mask = _block_line_mask([main_block], len(prose_lengths))
    if main_block.tag == "article":
        return keep_mask
    if main_block.style or main_block.tag == "section":
        signature = (main_block.parent, main_block.tag, main_block.style)
        keep_mask |= _block_line_mask(
            [x for x in blocks if (x.parent, x.tag, x.style) == signature],
            len(prose_lengths),
        )

    other_prose_cumsum = np.append(
        0,
        np.cumsum(prose_lengths * ~_block_line_mask([main_block], len(prose_lengths))),
    )
    current, parent = main_block, main_block.parent
    while (
        parent
        and other_prose_cumsum[parent.last] == other_prose_cumsum[parent.first]
        and current.tag != "main"
    ):
        current, parent = parent, parent.parent
    if parent is None or current.tag == "main":
        return keep_mask
    siblings = [block for block in blocks if block.parent is parent]
    is_eligible = is_dense & (
        boosts >= boosts[main_block.first : main_block.last].min()
    )
    for sibling in siblings:
        span = slice(sibling.first, sibling.last)
        keep_mask[span] |= (
            is_dense if _is_continuation(current, sibling) else is_eligible
        )[span].any()
    is_direct_text = _block_line_mask([parent], len(prose_lengths)) & ~_block_line_mask(
        siblings, len(prose_lengths)
    )
    return keep_mask | is_direct_text & is_eligible


def _is_continuation(block: Block, sibling: Block) -> bool:
    """Check whether the markup suggests both belong to one article, even if only ``block`` is boosted.

    Density alone cannot distinguish the rest of an article from unmarked comments that follow it.
    """
    return (block.tag, block.style) == (sibling.tag, sibling.style) or bool(
        split_identifier(block.style) & _INTRO_WORDS
        or split_identifier(sibling.style) & _CONTENT_WORDS
    )


def _find_layout_container(
    block: Block, containers: dict[Block | None, Block | None]
) -> Block:
    """Return the nearest layout container of ``block``, which may itself act as a paragraph."""
    if block.tag not in PROSE_TAGS:
        return block if block.style else containers[block]
    while block.tag in PROSE_TAGS:
        block = block.parent
    return block


def _link_list_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of link-heavy lines, excluding headings and isolated links within prose."""
    is_link_heavy = np.array(
        [3 * line.n_link_chars > 2 * len(line.text) for line in lines]
    )
    is_link_heavy &= [line.block.tag not in HEADING_TAGS for line in lines]
    has_link_neighbour = np.append(is_link_heavy[1:], False) | np.append(
        False, is_link_heavy[:-1]
    )
    return is_link_heavy & (
        has_link_neighbour | [line.block.tag not in PROSE_TAGS for line in lines]
    )


def _add_title(
    lines: list[Line], keep_mask: np.ndarray, is_boilerplate: np.ndarray
) -> None:
    """Update ``keep_mask`` in place to include an ``h1`` just before an article that lacks one."""
    preceding_indices = np.flatnonzero(~is_boilerplate[: np.argmax(keep_mask)])
    has_title = any(
        line.block.tag == "h1" for line, keep in zip(lines, keep_mask) if keep
    )
    if (
        len(preceding_indices)
        and not has_title
        and lines[preceding_indices[-1]].block.tag == "h1"
    ):
        keep_mask[preceding_indices[-1]] = True
