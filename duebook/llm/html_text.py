"""Extract the main text of web pages with a two-pass block classifier (based on Pomikalek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
This is conclusive for long prose and menus, but not for headings or short paragraphs. The second
pass resolves those from their nearest good or bad neighbours.

The rules are more lenient inside an article: a block needs one good neighbour rather than two, and
is not rejected for low stop word density. This preserves tables, code and other languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from enum import Enum, auto
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.html_blocks import Block, parse_blocks
from duebook.llm.tasks import add_computed_columns

SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2
MAX_LINK_DENSITY = 0.3
MAX_ARTICLE_LINK_DENSITY = 0.6
MIN_TITLED_SHARE = 1 / 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i if in is it its not of
    on or she that the their there they this to was we were which will with would you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach
    nicht sich sie sind und von war wird zu
    au aux avec ce dans de du elle en est et il la le les ne ou par pas plus pour que qui se sont
    sur un une
    al como con del el las lo los más no para pero por su sus una y""".split()
)


class BlockQuality(Enum):
    """A block's first-pass classification. ``FAIR`` and ``SHORT`` are resolved in the second pass."""

    GOOD = auto()
    FAIR = auto()
    SHORT = auto()
    BAD = auto()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Blocks are joined with a single space. Null or empty HTML yields an empty string, and malformed
    markup is parsed on a best-effort basis. Only ``html`` is read, so null ids and duplicate rows
    get no special handling. Existing ``text`` and ``n_chars`` columns are overwritten, and all
    others pass through. An empty input yields an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list[str], list[int]]:
        texts = [extract_page_text(html or "") for html in html_batch.to_pylist()]
        return texts, list(map(len, texts))

    return add_computed_columns(
        pages, extract_batch, "text string, n_chars long", "html"
    )


def extract_page_text(html: str) -> str:
    """Return the joined text of the blocks kept after both classification passes."""
    page_blocks = _unmark_false_boilerplate(parse_blocks(html))
    article_ids = {block.article for block in _find_marked_article(page_blocks)}
    blocks = _find_content_region(page_blocks, article_ids)
    article_flags = _flag_article_blocks(blocks, article_ids)
    # Skip boilerplate inside an article, such as ads, so it doesn't affect adjacent paragraphs.
    classified = [
        (block, in_article, classify_block(block, in_article))
        for block, in_article in zip(blocks, article_flags, strict=True)
        if not (in_article and block.furniture)
    ]
    prev_good = _flag_preceded_by_good(classified)
    next_good = reversed(list(_flag_preceded_by_good(reversed(classified))))
    return " ".join(
        block.text
        for (block, in_article, quality), *neighbour_flags in zip(
            classified, prev_good, next_good, strict=True
        )
        if _should_keep_block(block, in_article, quality, *neighbour_flags)
    )


def classify_block(block: Block, in_article: bool) -> BlockQuality:
    """Classify a block independently of its neighbours (first pass)."""
    if _is_boilerplate(block, in_article):
        return BlockQuality.BAD
    if len(block.text) < SHORT_CHARS:
        return BlockQuality.SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_word_density = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
    if stop_word_density >= MANY_STOP_WORDS and (
        in_article or len(block.text) >= LONG_CHARS
    ):
        return BlockQuality.GOOD
    return (
        BlockQuality.FAIR
        if in_article or stop_word_density >= FEW_STOP_WORDS
        else BlockQuality.BAD
    )


def _unmark_false_boilerplate(blocks: list[Block]) -> list[Block]:
    """Unmark a mislabelled or unclosed boilerplate element containing a title and the only prose."""
    if any(
        classify_block(block, bool(block.article)) is BlockQuality.GOOD
        for block in blocks
    ):
        return blocks
    titled_ids = {block.furniture for block in blocks if block.is_title}
    char_counts = Counter()
    for block in blocks:
        char_counts[block.furniture] += _count_content_chars(
            [replace(block, furniture=0)]
        )
    wrapper_id = max(sorted(titled_ids), key=char_counts.get, default=0)
    if 0 in titled_ids or char_counts[wrapper_id] < max(LONG_CHARS, char_counts[0]):
        return blocks
    return [
        replace(block, furniture=0) if block.furniture == wrapper_id else block
        for block in blocks
    ]


def _find_marked_article(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked up as the article, or none if they are only a byline or teasers.

    If an article has a title and a body, adjacent or nested untitled articles are treated as
    teasers or comments.
    """
    article_blocks = [block for block in blocks if block.article]
    titled_ids = {
        block.article
        for block in article_blocks
        if block.is_title and not block.furniture
    }
    titled_article_blocks = [
        block for block in article_blocks if block.article in titled_ids
    ]
    if _count_content_chars(
        [block for block in titled_article_blocks if not block.heading]
    ):
        return titled_article_blocks
    article_chars = _count_content_chars(article_blocks)
    if article_chars < SHORT_CHARS and any(
        classify_block(block, False) is BlockQuality.GOOD for block in blocks
    ):
        return []
    under_title_chars = _count_content_chars(
        [block for block in blocks if block.under_title]
    )
    return (
        article_blocks if article_chars > MIN_TITLED_SHARE * under_title_chars else []
    )


def _expand_to_article_body(blocks: list[Block], article_ids: set[int]) -> list[Block]:
    """Return the marked article, plus surrounding blocks if it is short relative to their prose.

    The markup may then cover only a title, byline or lead, so the rest is left to the classifier.
    """
    article_blocks = [block for block in blocks if block.article in article_ids]
    body_chars = _count_content_chars(
        [block for block in article_blocks if not block.heading]
    )
    if all(block.in_main for block in article_blocks):
        blocks = [block for block in blocks if block.in_main]
    if body_chars >= SHORT_CHARS:
        blocks = [
            block
            for block in blocks
            if not block.article or block.article in article_ids
        ]
    outside_blocks = (block for block in blocks if block.article not in article_ids)
    prose_chars = sum(
        len(block.text)
        for block in outside_blocks
        if classify_block(block, False) is BlockQuality.GOOD
    )
    return (
        blocks
        if prose_chars and body_chars < max(LONG_CHARS, MIN_TITLED_SHARE * prose_chars)
        else article_blocks
    )


def _find_content_region(blocks: list[Block], article_ids: set[int]) -> list[Block]:
    """Return the article's blocks, falling back to the main section or the whole page.

    The fallback is narrowed to the blocks under a title if they contain enough of its text.
    """
    if article_ids:
        return _expand_to_article_body(blocks, article_ids)
    if _count_content_chars(
        main_blocks := [block for block in blocks if block.in_main]
    ):
        blocks = main_blocks
    titled_blocks = [block for block in blocks if block.under_title]
    return (
        titled_blocks
        if _count_content_chars(titled_blocks)
        > MIN_TITLED_SHARE * _count_content_chars(blocks)
        else blocks
    )


def _count_content_chars(blocks: list[Block]) -> int:
    return sum(
        len(block.text)
        for block in blocks
        if not _is_boilerplate(block, in_article=True)
    )


def _is_boilerplate(block: Block, in_article: bool) -> bool:
    if in_article:
        return bool(block.furniture) or block.link_density > MAX_ARTICLE_LINK_DENSITY
    return (
        bool(block.furniture)
        or block.link_density > MAX_LINK_DENSITY
        or "©" in block.text
    )


def _flag_article_blocks(blocks: list[Block], article_ids: set[int]) -> list[bool]:
    """Return whether each block belongs to the article.

    Without article markup, use the containers with good blocks, or else the one with the most text.
    Their title and any lists, tables and blockquotes between their paragraphs are included.
    """
    if all(block.article for block in blocks):
        return [True] * len(blocks)
    parent_ids = {
        block.parent
        for block in blocks
        if classify_block(block, False) is BlockQuality.GOOD
    }
    parent_ids = (
        parent_ids - {0} if parent_ids else {_find_parent_with_most_text(blocks)}
    )
    last_index_by_parent = {
        block.parent: i for i, block in enumerate(blocks) if block.parent in parent_ids
    }
    end_indices = accumulate(
        (last_index_by_parent.get(block.parent, -1) for block in blocks), max
    )
    article_flags = [
        block.article in article_ids
        or block.parent in parent_ids
        or block.structured
        and i < end
        for i, (block, end) in enumerate(zip(blocks, end_indices, strict=True))
    ]
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        if block.is_title and next_block.under_title and not next_block.is_title:
            article_flags[i] |= article_flags[i + 1]
    return article_flags


def _find_parent_with_most_text(blocks: list[Block]) -> int:
    char_counts = Counter()
    for block in blocks:
        char_counts[block.parent] += _count_content_chars([block])
    return max(char_counts, key=char_counts.get)


def _flag_preceded_by_good(
    classified: Iterable[tuple[Block, bool, BlockQuality]],
) -> Iterator[bool]:
    """Yield whether each block's nearest preceding ``GOOD`` or ``BAD`` block is ``GOOD``.

    Entering an article counts as a good neighbour, and leaving one counts as a bad neighbour.
    """
    prev_good = was_in_article = False
    for _, in_article, quality in classified:
        prev_good = in_article if in_article != was_in_article else prev_good
        yield prev_good
        was_in_article = in_article
        if quality in (BlockQuality.GOOD, BlockQuality.BAD):
            prev_good = quality is BlockQuality.GOOD


def _should_keep_block(
    block: Block,
    in_article: bool,
    quality: BlockQuality,
    prev_good: bool,
    next_good: bool,
) -> bool:
    """Return whether to keep a block, given its nearest good or bad neighbours (second pass)."""
    if quality in (BlockQuality.GOOD, BlockQuality.BAD):
        return quality is BlockQuality.GOOD
    if quality is BlockQuality.FAIR or in_article:
        return prev_good or next_good
    return next_good and (prev_good or bool(block.heading))
