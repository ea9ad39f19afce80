"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

Blocks with the same tag path from the root have the same role in a page, and article paths have high text and
punctuation density per node. Both ratios are computed per path and smoothed over neighbouring paths, so that an
article's headings and lists score close to its paragraphs. They are then combined into one score and thresholded.
Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from creditmill.llm.words import slice_batches

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

# Coupling is the fraction of a ratio propagated between a path and its parent: high for prose, low for layout tags.
_LAYOUT_TAGS = frozenset("article center div form main".split())
_PROSE_COUPLING, _LAYOUT_COUPLING = 0.95, 0.3

# Weights for paths outside the page's `article` or `main` element, and for paths outside the title's container.
_OUTSIDE_ARTICLE, _AWAY_FROM_TITLE = 0.05, 0.2

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass
class _TagPath:
    parent: int
    coupling: float
    tag: str
    elements: int = 0
    weight: float = 0.0
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: float = 0.0
    boxes: set[int] = field(default_factory=set)

    def ratio(self, count: float) -> float:
        """Weight `count` and normalise it by the path's number of text nodes and, more strongly, of containers.

        An article's paragraphs share one container, while each comment or teaser has its own.
        """
        return (
            self.weight * count / self.nodes**0.5 / len(self.boxes) ** 0.75
            if self.nodes
            else 0.0
        )


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is flagged."""
    propagated = list(flags)
    for idx, element in enumerate(elements):
        propagated[idx] = propagated[idx] or propagated[element.parent]
    return propagated


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main")


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.names


def _flag_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag the elements whose tag or name marks them as boilerplate.

    A form or a container matched by name is treated as a page wrapper instead if it contains the title and more prose
    than is found outside all boilerplate.
    """
    flags = [
        element.tag in BOILERPLATE_TAGS or bool(element.names & BOILERPLATE_NAMES)
        for element in elements
    ]
    prose_chars = [0] * len(elements)
    has_title = [element.tag in ("h1", "main") for element in elements]
    for block in blocks:
        if elements[block.element].tag not in HEADING_TAGS:
            prose_chars[block.element] += len(block.text) - block.link_chars
    unflagged_chars = sum(
        chars
        for chars, flagged in zip(
            prose_chars, _propagate_to_descendants(elements, flags)
        )
        if not flagged
    )
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        may_be_wrapper = (
            element.tag == "form"
            or element.tag not in BOILERPLATE_TAGS
            and not _is_header(element)
        )
        if may_be_wrapper and has_title[idx] and prose_chars[idx] > unflagged_chars:
            flags[idx] = False
        if not flags[idx]:
            prose_chars[element.parent] += prose_chars[idx]
        has_title[element.parent] |= has_title[idx]
    return flags


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate such as menus, ads and comments, keeping headings in an article's own header."""
    article_flags = _propagate_to_descendants(
        elements,
        [
            _is_article(element) or bool(element.names & _ARTICLE_NAMES)
            for element in elements
        ],
    )
    boilerplate_flags, header_flags = [], []
    for element, is_boilerplate, in_article in zip(
        elements, _flag_boilerplate(elements, blocks), article_flags
    ):
        header_flags.append(in_article and _is_header(element))
        boilerplate_flags.append(is_boilerplate and not header_flags[-1])
    in_boilerplate = _propagate_to_descendants(elements, boilerplate_flags)
    in_header = _propagate_to_descendants(elements, header_flags)
    return [
        block
        for block in blocks
        if not in_boilerplate[block.element]
        and (
            not in_header[block.element] or elements[block.element].tag in HEADING_TAGS
        )
    ]


def _weights(elements: list[Element], blocks: list[Block]) -> list[float]:
    """Compute each element's ratio weight, down-weighting those outside the article or the title's container."""
    weights = [1.0] * len(elements)
    title_containers = {
        elements[block.element].parent
        for block in blocks
        if elements[block.element].tag == "h1"
    }
    title_containers |= {
        elements[idx].parent for idx in title_containers if _is_header(elements[idx])
    }
    for flags, penalty in (
        ([_is_article(element) for element in elements], _OUTSIDE_ARTICLE),
        ([idx in title_containers for idx in range(len(elements))], _AWAY_FROM_TITLE),
    ):
        weights = [
            weight if is_inside else weight * penalty
            for weight, is_inside in zip(
                weights, _propagate_to_descendants(elements, flags)
            )
        ]
    return weights


def _compute_path_stats(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_TagPath], list[int]]:
    """Return the page's tag paths (parents first) with text and punctuation counts, and each element's path index."""
    paths = [_TagPath(0, 0.0, "body")]
    path_ids = [0]
    container_ids = [0]
    path_id_by_key = {}
    child_tags = [set() for _ in elements]
    for element in elements[1:]:
        child_tags[element.parent].add(element.tag)
    for idx, element in enumerate(elements[1:], 1):
        is_layout = (
            element.tag in _LAYOUT_TAGS or element.tag == "td" and bool(child_tags[idx])
        )
        # Use child tags to distinguish containers that have no classes.
        child_signature = frozenset(child_tags[idx]) if is_layout else None
        path_key = (
            path_ids[element.parent],
            element.tag,
            element.classes,
            element.names,
            child_signature,
        )
        container_ids.append(
            idx if is_layout or element.tag == "li" else container_ids[element.parent]
        )
        if path_key not in path_id_by_key:
            path_id_by_key[path_key] = len(paths)
            paths.append(
                _TagPath(
                    path_key[0],
                    _LAYOUT_COUPLING if is_layout else _PROSE_COUPLING,
                    element.tag,
                )
            )
        path_ids.append(path_id_by_key[path_key])
        paths[path_id_by_key[path_key]].elements += 1
    weights = _weights(elements, blocks)
    for block in blocks:
        path = paths[path_ids[block.element]]
        path.weight = max(path.weight, weights[block.element])
        path.nodes += 1
        path.chars += len(block.text) - block.link_chars
        path.link_chars += block.link_chars
        path.marks += (len(_PUNCTUATION.findall(block.text)) + 1) * (
            1 - block.link_chars / len(block.text)
        )
        path.boxes.add(container_ids[elements[block.element].parent])
    return paths, path_ids


def _couple_article(paths: list[_TagPath]) -> None:
    """Apply prose coupling to the containers (such as lead and body) of the `article` enclosing the top-scoring path.

    Nested articles are excluded, as are containers that repeat within a side container, such as comments and teasers.
    """
    scores = [path.ratio(path.chars) * path.ratio(path.marks) for path in paths]
    article_idx = scores.index(max(scores))
    best_ancestors = {article_idx}
    while article_idx and paths[article_idx].tag != "article":
        article_idx = paths[article_idx].parent
        best_ancestors.add(article_idx)
    coupled = {article_idx} if article_idx else set()
    for idx, path in enumerate(paths):
        is_list = (
            path.parent not in best_ancestors
            and path.elements > paths[path.parent].elements
        )
        if (
            path.parent in coupled
            and path.tag != "article"
            and not (is_list and path.tag in _LAYOUT_TAGS)
        ):
            path.coupling = _PROSE_COUPLING
            if not is_list:
                coupled.add(idx)


def _smooth_ratios(paths: list[_TagPath], ratios: list[float]) -> list[float]:
    """Replace each ratio with the maximum over all paths, damped by the couplings between the two paths."""
    smoothed = list(ratios)
    for idx in range(len(paths) - 1, 0, -1):
        path = paths[idx]
        smoothed[path.parent] = max(
            smoothed[path.parent], path.coupling * smoothed[idx]
        )
    for idx, path in enumerate(paths):
        smoothed[idx] = max(smoothed[idx], path.coupling * smoothed[path.parent])
    return smoothed


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the text of blocks whose path scores at least `threshold` times the highest score.

    A heading is kept if the block after it is kept. A title can also be kept on its own score.
    """
    elements, blocks = parse_blocks(html)
    blocks = _remove_boilerplate(elements, blocks)
    paths, path_ids = _compute_path_stats(elements, blocks)
    _couple_article(paths)
    text_ratios = _smooth_ratios(paths, [path.ratio(path.chars) for path in paths])
    punct_ratios = _smooth_ratios(paths, [path.ratio(path.marks) for path in paths])
    scores = [
        (
            math.sqrt(text_ratio * punct_ratio)
            * path.chars
            / (path.chars + path.link_chars)
            if path.chars
            else 0.0
        )
        for path, text_ratio, punct_ratio in zip(paths, text_ratios, punct_ratios)
    ]
    cutoff = threshold * max(scores)
    content, keep = [], False
    for block in reversed(blocks):
        tag = elements[block.element].tag
        meets_cutoff = 0 < cutoff <= scores[path_ids[block.element]]
        keep = (
            (keep or meets_cutoff and (tag == "h1" or block is blocks[0]))
            if tag in HEADING_TAGS
            else meets_cutoff
        )
        if keep:
            content.append(block.text)
    return "\n".join(reversed(content))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for every row of `pages`, including duplicates.

    Blocks are joined with a single newline. The text is empty if `html` is null or has only links and boilerplate.
    Null ids and URLs are preserved, other columns are not read, and paths with tied scores are all kept.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                main_text(html or "", threshold) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages.select(
        "page_id", "url", F.make_valid_utf8(F.col("html").cast("string")).alias("text")
    )
    return html_df.mapInArrow(extract_partition, html_df.schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )
