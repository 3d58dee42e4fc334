"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass labels
each block independently by link density, length and stop-word density. The second resolves undecided blocks from
their nearest good or bad neighbours. Markup that identifies an article or boilerplate is also taken into account.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import slice_by_bytes
from candlewick.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    Block,
    Container,
    parse_blocks,
)
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the
    their there they this to was we were which will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist
    mit nach nicht oder sich sie sind und von war wie wird zu
    à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou par pas plus pour que qui
    sa se son sont sur un une vous
    a al como con de del el en es esta la las le lo los más no o para pero por que se si su sus un una y ya
    """.split())
# Headings, in the same languages, that start a comments or related-articles section.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|responses|replies|leave a (?:reply|comment)"
    r"|related (?:articles|posts|stories)|kommentare?|commentaires?|comentarios?)[\s\d():]*",
    re.IGNORECASE,
)
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|\buses? cookies\b", re.IGNORECASE
)

_BAD, _GOOD, _NEAR_GOOD, _AMBIGUOUS = range(4)
# A title is attached to the body if it precedes it by at most this many blocks.
_LEAD_IN_BLOCKS = 3
# Weight multiplier for text directly below a title when selecting the body container.
_TITLE_WEIGHT = 20

Containers = Mapping[int, Container]


class ExtractionRules(NamedTuple):
    """Classifier thresholds. Lengths are in characters; stop-word density is per word, link density per character."""

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.4
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = ExtractionRules()


def extract_main_text(
    pages: DataFrame, rules: ExtractionRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` is the content blocks in page order, joined by spaces. It is empty if there are none or ``html`` is
    null. Rows are processed independently: null ids and urls pass through, and duplicate rows are preserved.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["html"], 1 << 20)
        ):
            texts = [
                extract_page_text(html or "", rules)
                for html in chunk["html"].to_pylist()
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = pages.selectExpr("page_id", "url", "string(NULL) AS text").schema
    utf8_pages = pages.selectExpr(
        "page_id", "url", "make_valid_utf8(string(html)) AS html"
    )
    return utf8_pages.mapInArrow(extract_batches, schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(html: str, rules: ExtractionRules = DEFAULT_RULES) -> str:
    """Extract the main text of a single page."""
    blocks, containers = parse_blocks(html)
    text = _join_content_blocks(blocks, containers, rules)
    if not text and (wrappers := _wrappers(blocks, containers, rules)):
        return _join_content_blocks(*parse_blocks(html, wrappers), rules)
    return text


def _wrappers(
    blocks: Sequence[Block], containers: Containers, rules: ExtractionRules
) -> set[int]:
    """Return the ids of the containers that enclose the first paragraph after a title.

    A whole page may be wrapped in an element that looks like boilerplate, such as a form or a "sidebar-left" div.
    """
    wrappers = set()
    for title, block in pairwise(blocks):
        container_id = (
            block.container
            if (title.tag, block.tag) == ("h1", "p") and len(block.text) >= rules.short
            else None
        )
        while container_id in containers and container_id not in wrappers:
            wrappers.add(container_id)
            container_id = containers[container_id].parent
    return wrappers


def _join_content_blocks(
    blocks: Sequence[Block], containers: Containers, rules: ExtractionRules
) -> str:
    article_regions = _find_article_regions(blocks)
    labels = _label_blocks(blocks, containers, article_regions, rules)
    return " ".join(
        blocks[i].text
        for i in sorted(_select_content_blocks(blocks, labels, article_regions))
    )


def _find_article_regions(blocks: Sequence[Block]) -> set[int]:
    """Return the article regions, or else the main regions, that hold the title or over 25% of the non-link text."""
    chars_by_region = Counter()
    for block in blocks:
        chars_by_region[block.region] += (
            len(block.text) * (1 - block.link_density) * (block.zone != FURNITURE)
        )
    for zone in (ARTICLE, MAIN):
        regions = {block.region for block in blocks if block.zone == zone}
        if titled_regions := {
            block.region for block in blocks if block.zone == zone and block.tag == "h1"
        }:
            return titled_regions
        if (
            4 * sum(chars_by_region[region] for region in regions)
            > chars_by_region.total()
        ):
            return regions
    return set()


def _label_blocks(
    blocks: Sequence[Block],
    containers: Containers,
    article_regions: set[int],
    rules: ExtractionRules,
) -> list[int]:
    labels, candidates = [_BAD] * len(blocks), []
    for i, block in enumerate(blocks):
        is_subheading = block.zone != FURNITURE and block.tag in ("h2", "h3", "h4")
        if (
            candidates
            and is_subheading
            and _TRAILING_SECTION_PATTERN.fullmatch(block.text)
        ):
            break
        labels[i] = _classify_block(block, article_regions, rules)
        if labels[i] != _BAD:
            candidates.append(i)
    if candidates and not any(
        blocks[i].zone == ARTICLE and blocks[i].region in article_regions
        for i in candidates
    ):
        for i in _find_blocks_outside_body(blocks, containers, candidates):
            labels[i] = _BAD
        candidates = [i for i in candidates if labels[i] != _BAD]
    if not article_regions and _GOOD not in labels:
        # Fallback for pages in other languages or with only short paragraphs: use the longest passage as the seed.
        passages = [
            i
            for i in candidates
            if blocks[i].tag in ("h1", "p") or len(blocks[i].text) >= rules.short
        ]
        if passages or len(candidates) == len(blocks) > 0:
            labels[max(passages or candidates, key=lambda i: len(blocks[i].text))] = (
                _GOOD
            )
    return labels


def _find_blocks_outside_body(
    blocks: Sequence[Block], containers: Containers, candidates: Sequence[int]
) -> list[int]:
    """Return the indices of candidates outside the body text, such as notices and comments that look like prose.

    The body is the container with the most text, weighted towards text below a title. It also includes siblings
    with the same style, everything in or between them, and the title with its lead-in.
    """
    # A container with a single block below the title is a lead-in rather than the body.
    block_counts = Counter(blocks[i].container for i in candidates)
    blocks_after_title = (
        blocks[i]
        for prev, i in pairwise(candidates)
        if blocks[prev].tag == "h1" and prev == i - 1
    )
    titled_containers = {
        block.container
        for block in blocks_after_title
        if block_counts[block.container] > 1
    }
    weights = Counter()
    for block in map(blocks.__getitem__, candidates):
        weights[block.container] += len(block.text) * (
            _TITLE_WEIGHT if block.container in titled_containers else 1
        )
    best_id = max(weights, key=weights.get)
    body_ids = {best_id}
    for container_id, container in containers.items():
        # Table cells are laid out side by side, so a matching style does not imply that they are the same text.
        if container.parent in body_ids or (
            container == containers.get(best_id) and container.name != "td"
        ):
            body_ids.add(container_id)
    first, last = (
        agg_fn(i for i in candidates if blocks[i].container in body_ids)
        for agg_fn in (min, max)
    )
    preceding = list(takewhile(set(candidates).__contains__, range(first - 1, -1, -1)))
    title_index = (
        next((i for i in preceding[:_LEAD_IN_BLOCKS] if blocks[i].tag == "h1"), None)
        if blocks[first].tag != "h1"
        else None
    )
    if title_index is not None or (preceding and blocks[preceding[0]].tag == "h2"):
        first = preceding[0] if title_index is None else title_index
    return [i for i in candidates if not first <= i <= last]


def _classify_block(
    block: Block, article_regions: set[int], rules: ExtractionRules
) -> int:
    in_article = block.region in article_regions
    if block.zone == FURNITURE or (
        article_regions and not in_article and block.tag != "h1"
    ):
        return _BAD
    if in_article and block.tag == "h1":
        return _GOOD
    if block.link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return _BAD
    if (
        not in_article
        and len(block.text) < rules.long
        and _LEGAL_NOTICE_PATTERN.search(block.text)
    ):
        return _BAD
    if len(block.text) < rules.short:
        return _AMBIGUOUS
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_word_density >= rules.many_stop_words and len(block.text) >= rules.long:
        return _GOOD
    return _NEAR_GOOD if stop_word_density >= rules.some_stop_words else _AMBIGUOUS


def _select_content_blocks(
    blocks: Sequence[Block], labels: Sequence[int], article_regions: set[int]
) -> set[int]:
    """Return the indices of good blocks and of undecided blocks that inherit that label from their neighbours.

    Within a container or an article region, one good neighbour is enough, and article boundaries count as good.
    Across containers a block needs two, or one if it is near-good or is a heading that precedes the good block.
    """
    labels, groups = list(labels), defaultdict(list)
    for i, block in enumerate(blocks):
        if block.zone != FURNITURE:
            groups[
                block.region if block.region in article_regions else block.container
            ].append(i)
    for group_id, indices in groups.items():
        for i, *neighbour_labels in list(
            _iter_undecided_blocks(
                indices, labels, _GOOD if group_id in article_regions else _BAD
            )
        ):
            if _GOOD in neighbour_labels:
                labels[i] = _GOOD
    selected = {i for i, label in enumerate(labels) if label == _GOOD}
    for i, prev_label, next_label in _iter_undecided_blocks(
        range(len(blocks)), labels, _BAD
    ):
        is_content_heading = next_label == _GOOD and blocks[i].tag in ("h1", "h2", "h3")
        if (
            prev_label == next_label == _GOOD
            or is_content_heading
            or (labels[i] == _NEAR_GOOD and _GOOD in (prev_label, next_label))
        ):
            selected.add(i)
    return selected


def _iter_undecided_blocks(
    indices: Sequence[int], labels: Sequence[int], boundary_label: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each undecided block's index with the labels of the nearest decided blocks before and after it."""
    prev_label, pending = boundary_label, []
    for index in indices:
        if labels[index] in (_GOOD, _BAD):
            yield from ((i, prev_label, labels[index]) for i in pending)
            prev_label, pending = labels[index], []
        else:
            pending.append(index)
    yield from ((i, prev_label, boundary_label) for i in pending)
