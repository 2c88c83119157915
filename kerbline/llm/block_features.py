"""Extract text and markup features for classifying page blocks as main content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from kerbline.llm.html_blocks import Block, Element, Page

# Block features and their weights before training, as log-odds that the block is main content.
PRIOR_WEIGHTS = {
    "constant": -5.0,
    "log_words": 0.6,
    "link_share": -5.0,
    "ends_a_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_headline": 2.0,
    "reads_like_a_notice": -2.0,
    "in_the_story": 5.5,
    "in_a_record": -5.0,
    "is_a_call_to_action": -12.0,
    "in_article": 4.5,
    "outside_the_article": -5.0,
    "in_furniture": -20.0,
}

# Tags, and keywords in ids, classes and roles, that indicate boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article div li section".split())

# Word count cap: beyond this length, a block is no more likely to be main content.
LONG_BLOCK_WORDS = 60
# Blocks with more characters than this count as prose, regardless of trailing punctuation.
MAX_BYLINE_LENGTH = 120
# Fraction of a container's text score that propagates to its parent.
CONTAINER_DECAY = 0.6
# Weight of comment and teaser text in its container's score.
RECORD_WEIGHT = 0.25

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|advertisement"
)


def extract_block_features(page: Page, use_markup: bool = True) -> np.ndarray:
    """Return a feature matrix with one row per block and one column per key of `PRIOR_WEIGHTS`.

    If `use_markup` is false, ignore the tags and names that mark elements as article or boilerplate.
    """
    non_link_lengths = [
        len(block.text) * (1 - block.link_share) for block in page.blocks
    ]
    empty_mask = [False] * len(page.elements)
    in_boilerplate = (
        _detect_boilerplate(page, non_link_lengths) if use_markup else empty_mask
    )
    prose_lengths = [
        0.0 if in_boilerplate[block.element] else length
        for block, length in zip(page.blocks, non_link_lengths)
    ]
    in_markup_article = (
        _detect_article_by_markup(page, prose_lengths) if use_markup else empty_mask
    )
    has_article = any(in_markup_article)
    headline_index = _find_headline(page, in_boilerplate)
    in_record = _records(page)
    in_layout_article = _detect_article_by_layout(
        page, prose_lengths, headline_index, in_record
    )
    containers = page.holders()
    length_by_signature = Counter()
    for container, length in zip(containers, prose_lengths):
        length_by_signature[container.tag, container.names] += (
            length * in_layout_article[container.number]
        )
    dominant_signature = max(
        length_by_signature, key=length_by_signature.get, default=None
    )

    rows = []
    for index, (block, container) in enumerate(zip(page.blocks, containers)):
        word_count = block.text.count(" ") + 1
        is_callout = (
            container.tag == "div"
            and container.names != ""
            and (container.tag, container.names) != dominant_signature
        )
        features = {
            "constant": 1,
            # Also estimate from character count, since words are undercounted in scripts written without spaces.
            "log_words": math.log1p(
                min(max(word_count, len(block.text) / 8), LONG_BLOCK_WORDS)
            ),
            "link_share": block.link_share,
            "ends_a_sentence": _ends_a_sentence(block),
            "is_paragraph": container.tag in PARAGRAPH_TAGS,
            "is_headline": index == headline_index,
            "reads_like_a_notice": word_count < LONG_BLOCK_WORDS
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            "in_the_story": in_layout_article[block.element],
            "in_a_record": in_record[block.element],
            "is_a_call_to_action": is_callout and block.ends_with_link,
            "in_article": in_markup_article[block.element],
            "outside_the_article": has_article and not in_markup_article[block.element],
            "in_furniture": in_boilerplate[block.element],
        }
        rows.append([features[name] for name in PRIOR_WEIGHTS])
    return np.array(rows, np.float64).reshape(len(rows), len(PRIOR_WEIGHTS))


def _ends_a_sentence(block: Block) -> bool:
    return block.text[-1] in '.!?"”。'


def _detect_boilerplate(page: Page, non_link_lengths: list[float]) -> list[bool]:
    """Return a mask of the elements inside boilerplate such as menus and sidebars.

    Wrappers such as `<div class="with-sidebar">` are exempt if they contain `<main>`, or a headline and most of the
    text. So is an article's header if it contains the headline.
    """
    subtree_lengths = _sum_subtrees(
        page, zip((block.element for block in page.blocks), non_link_lengths)
    )
    main_counts, h1_counts = (
        _sum_subtrees(page, ((e.number, e.tag == tag) for e in page.elements))
        for tag in ("main", "h1")
    )
    in_article = _propagate_to_descendants(
        page, [element.tag in ("article", "main") for element in page.elements]
    )

    def is_boilerplate(element: Element) -> bool:
        indicators = {
            word.lower() for word in _NAME_WORD_PATTERN.findall(element.names)
        } & BOILERPLATE_WORDS
        indicators |= {element.tag} & BOILERPLATE_TAGS
        if not indicators or element.tag == "body" or main_counts[element.number]:
            return False
        if indicators == {"header"}:
            return not (h1_counts[element.number] and in_article[element.number])
        return not (
            h1_counts[element.number]
            and 2 * subtree_lengths[element.number] > subtree_lengths[0]
        )

    return _propagate_to_descendants(
        page, [is_boilerplate(element) for element in page.elements]
    )


def _detect_article_by_markup(page: Page, prose_lengths: list[float]) -> list[bool]:
    """Return a mask of the elements inside `article` markup, falling back to `main`.

    Teasers use the same tag, so an element qualifies only if it contains a headline or over a quarter of the prose.
    """
    subtree_lengths = _sum_subtrees(
        page, zip((block.element for block in page.blocks), prose_lengths)
    )
    h1_counts = _sum_subtrees(
        page, ((element.number, element.tag == "h1") for element in page.elements)
    )
    for name in ("article", "main"):
        mask = [
            (element.tag == name or name in element.names.split())
            and subtree_lengths[element.number]
            > (0 if h1_counts[element.number] else subtree_lengths[0] / 4)
            for element in page.elements
        ]
        if any(mask):
            break
    return _propagate_to_descendants(page, mask)


def _find_headline(page: Page, in_boilerplate: list[bool]) -> int | None:
    """Return the index of the likeliest headline block, scored by tag and page title overlap. Ties go to the first."""

    def score_block(block: Block, container: Element) -> int:
        is_title = 3 * len(block.text) >= len(page.title) and block.text in page.title
        is_logo = block.link_share > 0.5 and not (
            is_title and block.text.count(" ") >= 2
        )
        return (
            0
            if is_logo or in_boilerplate[block.element]
            else {"h1": 3, "h2": 2}.get(container.tag, 0) + 2 * is_title
        )

    scores = list(map(score_block, page.blocks, page.holders()))
    return scores.index(max(scores)) if any(scores) else None


def _records(page: Page) -> list[bool]:
    """Return a mask of the elements inside comments or teasers: repeated siblings that start with a label or link."""
    first_block_index = [len(page.blocks)] * len(page.elements)
    for index in reversed(range(len(page.blocks))):
        first_block_index[page.blocks[index].element] = index
    for element in page.elements[:0:-1]:
        first_block_index[element.parent] = min(
            first_block_index[element.parent], first_block_index[element.number]
        )
    block_counts = _sum_subtrees(page, ((block.element, 1) for block in page.blocks))
    containers = page.holders()

    def get_signature(element: Element) -> tuple | None:
        if element.tag not in CONTAINER_TAGS or block_counts[element.number] < 2:
            return None
        first_block = page.blocks[first_block_index[element.number]]
        container = containers[first_block_index[element.number]]
        is_label = first_block.link_share > 0.5 or not (
            container.tag in HEADING_TAGS or _ends_a_sentence(first_block)
        )
        return (
            (element.parent, element.tag, element.names, container.tag, container.names)
            if is_label
            else None
        )

    signatures = list(map(get_signature, page.elements))
    signature_counts = Counter(filter(None, signatures))
    return _propagate_to_descendants(
        page, [signature_counts[signature] > 1 for signature in signatures]
    )


def _detect_article_by_layout(
    page: Page,
    prose_lengths: list[float],
    headline_index: int | None,
    in_record: list[bool],
) -> list[bool]:
    """Return a mask of the elements inside the article, based on layout alone.

    The article is the smallest container with both the headline and the first sentence. If it has no second sentence,
    it may be only the article header, so the next container is also included if it consists mostly of sentences.
    """
    lead_index = _find_lead_container(page, prose_lengths, headline_index)
    if lead_index is None:
        weights = [
            length * RECORD_WEIGHT ** in_record[block.element]
            for block, length in zip(page.blocks, prose_lengths)
        ]
        return _detect_densest_container(page, weights)

    def is_sentence(block: Block, length: float) -> bool:
        return length > 0 and _ends_a_sentence(block) and not in_record[block.element]

    block_counts = _sum_subtrees(page, ((block.element, 1) for block in page.blocks))
    sentence_counts = _sum_subtrees(
        page,
        zip(
            (block.element for block in page.blocks),
            map(is_sentence, page.blocks, prose_lengths),
        ),
    )
    next_siblings = (
        e.number
        for e in page.elements[lead_index + 1 :]
        if e.parent == page.elements[lead_index].parent
    )
    body_index = next(
        (index for index in next_siblings if block_counts[index] > 1), lead_index
    )
    has_body = (
        sentence_counts[lead_index] <= 1
        and sentence_counts[body_index] > block_counts[body_index] / 2
    )
    return _propagate_to_descendants(
        page,
        [
            index == lead_index or (has_body and index == body_index)
            for index in range(len(block_counts))
        ],
    )


def _detect_densest_container(page: Page, prose_lengths: list[float]) -> list[bool]:
    """Return a mask of the elements inside the multi-block container with the most prose, discounted by depth."""
    block_counts = _sum_subtrees(page, ((block.element, 1) for block in page.blocks))
    min_blocks = min(2, len(page.blocks))
    scores = [0.0] * len(page.elements)
    for block, length in zip(page.blocks, prose_lengths):
        scores[block.element] += length
    for element in page.elements[:0:-1]:
        should_decay = (
            min_blocks <= block_counts[element.number] < block_counts[element.parent]
        )
        scores[element.parent] += scores[element.number] * (
            CONTAINER_DECAY if should_decay else 1
        )
    best = max(
        (scores[index], index)
        for index, count in enumerate(block_counts)
        if count >= min_blocks
    )
    return _propagate_to_descendants(
        page, [best[0] > 0 and element.number == best[1] for element in page.elements]
    )


def _find_lead_container(
    page: Page, prose_lengths: list[float], headline_index: int | None
) -> int | None:
    """Return the lowest common ancestor of the headline and the first sentence or long block after it."""
    if headline_index is None:
        return None
    for block, length in zip(
        page.blocks[headline_index + 1 :], prose_lengths[headline_index + 1 :]
    ):
        if length > MAX_BYLINE_LENGTH or (length > 0 and _ends_a_sentence(block)):
            # Elements are numbered in document order, so stop at the first ancestor opened before the headline ends.
            ancestor = block.element
            while ancestor > page.blocks[headline_index].element:
                ancestor = page.elements[ancestor].parent
            return ancestor
    return None


def _sum_subtrees(page: Page, values: Iterable[tuple[int, float]]) -> list[float]:
    """Sum `(element index, value)` pairs over each element's subtree."""
    totals = [0.0] * len(page.elements)
    for index, value in values:
        totals[index] += value
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element.number]
    return totals


def _propagate_to_descendants(page: Page, mask: list[bool]) -> list[bool]:
    for element in page.elements:
        mask[element.number] = mask[element.number] or mask[element.parent]
    return mask
