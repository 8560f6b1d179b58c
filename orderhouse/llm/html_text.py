"""Main text extraction from HTML using two-pass block classification (based on Pomikálek, 2011).

Each page is split into blocks at block-level tags. The first pass classifies each block
independently by link density, length, stop-word density and hints from the enclosing markup. The
second pass resolves ambiguous blocks using their nearest good or bad neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, IntFlag, auto
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from orderhouse.llm.batches import add_columns, sanitize_text
from orderhouse.llm.stop_words import STOP_WORDS

# HTML elements grouped by their role in the text flow.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary tbody
    tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header html main menu nav
    section table td""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Keywords matched against tags, roles and class or id tokens. Boilerplate keywords mark non-article
# content. Layout keywords do too, but some sites use them on a wrapper around the whole page.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion footer gdpr nav navbar navigation newsletter notice pager
    pagination promo recommended related replies reply share sharing signup sponsor sponsored
    subscribe""".split()
)
_LAYOUT_KEYWORDS = frozenset(
    """banner foot form header login masthead menu modal popup rail search side sidebar social tags
    toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader|readers['’]?|user) )?(comments?|kommentare?|commentaires?|comentarios?)"
    r"( ?\(\d+\))?:?|\d+ (responses?|reply|replies)|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)
_MIN_TEXT_SHARE = 0.25
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters and densities are fractions of a block."""

    short: int = 70
    long: int = 160
    few_stop_words: float = 0.1
    many_stop_words: float = 0.18
    most_links: float = 0.3
    most_links_in_article: float = 0.7


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    thresholds: BlockThresholds = BlockThresholds(),
) -> DataFrame:
    """Replace the HTML column with a ``text`` column extracted by ``main_text``.

    Null pages, empty pages and pages without main text produce an empty string. Pages are never
    truncated. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, except that an existing ``text`` is overwritten.
    """

    def extract_batch(column: pa.Array) -> list:
        return [[main_text(html, thresholds) for html in column.to_pylist()]]

    return add_columns(
        pages,
        [sanitize_text(html_col)],
        extract_batch,
        "text string",
        without=[html_col],
    )


def main_text(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Join a page's good blocks in order, decoding HTML entities and collapsing whitespace.

    A class such as ``ads-enabled`` may wrap the whole article. If no text is found outside the
    boilerplate, fall back to the boilerplate element that contains the article title.
    """
    blocks = _Segmenter().blocks_of(html)
    title_contexts = (
        block.place for block in blocks if block.place.is_title and block.place.claim
    )
    title_aside_id = next(title_contexts, _BlockContext()).aside
    for aside_id in sorted({0, title_aside_id}):
        if text := _join_good_blocks(
            [block for block in blocks if block.place.aside == aside_id], thresholds
        ):
            return text
    return ""


def _join_good_blocks(blocks: list[_Block], thresholds: BlockThresholds) -> str:
    blocks, in_article = _select_candidate_blocks(
        list(_drop_reader_comments(blocks)), thresholds
    )
    labels = [
        _classify_block(block, thresholds, inside)
        for block, inside in zip(blocks, in_article)
    ]
    return " ".join(
        block.text
        for block in compress(blocks, _classify_by_context(blocks, labels, in_article))
    )


class _BlockLabel(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


_FINAL_LABELS = (_BlockLabel.GOOD, _BlockLabel.BAD)


class _ArticleSignal(IntFlag):
    """Markup signals that an element contains the article, from weakest to strongest."""

    NONE = 0
    BY_NAME = 1
    AS_MAIN = 2
    AS_ARTICLE = 4


class _BlockContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    ``container`` and ``aside`` are the ids of the innermost container and boilerplate element, and
    ``level`` is the heading level. Each is 0 if there is no such element.
    """

    tag: str = ""
    container: int = 0
    is_hidden: bool = False
    level: int = 0
    is_title: bool = False
    aside: int = 0
    frames: int = 0
    claim: _ArticleSignal = _ArticleSignal.NONE

    @property
    def is_heading(self) -> bool:
        return self.level > 0


class _Block(NamedTuple):
    text: str
    link_density: float
    place: _BlockContext


class _Segmenter(HTMLParser):
    """HTML parser that splits a page into blocks, tolerating unclosed and misnested tags."""

    def blocks_of(self, html: str) -> list[_Block]:
        self._blocks: list[_Block] = []
        self._open, self._open_tags = [_BlockContext()], Counter()
        self._pieces: list[str] = []
        self._place, self._link_chars, self._in_link, self._containers = (
            _BlockContext(),
            0,
            False,
            0,
        )
        self.feed(html)
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            self.handle_endtag("p")
            if tag == self._open[-1].tag and tag in ("li", "dd", "dt", "td", "th"):
                self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            attributes = dict(attrs)
            self._in_link = "href" in attributes if tag == "a" else self._in_link
            self._open.append(self._entered(tag, attributes))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.is_hidden or (not self._pieces and data.isspace()):
            return
        if context.aside != self._place.aside or context.frames != self._place.frames:
            self._end_block()
        self._place = context
        self._pieces.append(data)
        self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class rejects most such sections."""
        return self.parse_bogus_comment(i, report)

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> _BlockContext:
        parent = self._open[-1]
        tag_and_role = {tag, attributes.get("role")}
        name_tokens = frozenset()
        if attributes and tag not in ("html", "body", "main"):
            name_tokens = _tokenize_class_names(
                f"{attributes.get('class')} {attributes.get('id')}"
            )
        hints = tag_and_role | name_tokens
        self._containers += 1
        if "article" in tag_and_role or attributes.get("itemprop") == "articleBody":
            signal = _ArticleSignal.AS_ARTICLE
        elif "main" in tag_and_role:
            signal = _ArticleSignal.AS_MAIN
        else:
            signal = (
                _ArticleSignal.BY_NAME
                if tag in _CONTAINER_TAGS and name_tokens & _ARTICLE_KEYWORDS
                else _ArticleSignal.NONE
            )
        return _BlockContext(
            tag,
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            parent.is_hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attributes and _is_hidden(attributes)),
            int(tag[1]) if tag in _HEADING_TAGS else parent.level,
            parent.is_title or tag == "h1",
            (
                parent.aside
                if hints.isdisjoint(_BOILERPLATE_KEYWORDS)
                else self._containers
            ),
            parent.frames + (not hints.isdisjoint(_LAYOUT_KEYWORDS)),
            parent.claim | signal if signal else parent.claim,
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append(_Block(text, self._link_chars / len(text), self._place))
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _tokenize_class_names(names: str) -> frozenset[str]:
    """Split class names into lowercase tokens, skipping modifiers such as ``has-*`` and ``tag-*``."""
    base_names = (
        name
        for name in names.split()
        if not re.match(r"(has|no|with|tag|category)[-_]", name)
    )
    return frozenset(
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(base_names))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))


def _drop_reader_comments(blocks: list[_Block]) -> Iterator[_Block]:
    """Drop comment sections detected by heading, up to the next heading of equal or higher rank.

    The heading must be the first block in its container. Otherwise it is treated as an ordinary
    section heading of the surrounding text.
    """
    comments_level, seen_containers = 0, set()
    for block in blocks:
        context = block.place
        if 0 < context.level <= comments_level:
            comments_level = 0
        can_start_comments = (
            context.level > 1
            and not comments_level
            and context.container not in seen_containers
        )
        if (
            can_start_comments
            and seen_containers
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_level = context.level
        seen_containers.add(context.container)
        if not comments_level:
            yield block


def _select_candidate_blocks(
    blocks: list[_Block], thresholds: BlockThresholds
) -> tuple[list[_Block], list[bool]]:
    """Return the blocks not excluded by their markup, and whether each is inside the article.

    Uses the strongest article signal that covers the title or enough of the text, which excludes
    teasers. If no signal qualifies, containers with good blocks are treated as the article.
    """
    text_blocks = [
        block for block in blocks if block.link_density <= thresholds.most_links
    ]
    article_contexts = [
        block.place
        for block in text_blocks
        if block.place.claim and not block.place.is_heading
    ]
    layout_depth = min((context.frames for context in article_contexts), default=0)

    def is_within_layout_depth(context: _BlockContext) -> bool:
        """Reject deeper layout elements, including the article's header except for its title."""
        return context.frames <= layout_depth + (
            context.is_title and context.claim > _ArticleSignal.NONE
        )

    def is_reliable_signal(signal: _ArticleSignal) -> bool:
        signal_blocks = [block for block in text_blocks if signal in block.place.claim]
        has_title = any(block.place.is_title for block in signal_blocks)
        has_body = not all(block.place.is_heading for block in signal_blocks)
        return has_body and (
            has_title
            or _total_text_length(signal_blocks)
            >= _MIN_TEXT_SHARE * _total_text_length(text_blocks)
        )

    text_blocks = [
        block for block in text_blocks if is_within_layout_depth(block.place)
    ]
    best_signal = max(
        filter(is_reliable_signal, _ArticleSignal), default=_ArticleSignal.NONE
    )
    blocks = [block for block in blocks if is_within_layout_depth(block.place)]
    if best_signal:
        # The title may immediately precede the element that contains the article body.
        blocks = [
            block
            for block, next_block in zip(blocks, [*blocks[1:], blocks[-1]])
            if best_signal in block.place.claim
            or (block.place.is_title and best_signal in next_block.place.claim)
        ]
        return blocks, [True] * len(blocks)
    good_containers = {
        block.place.container
        for block in blocks
        if _classify_block(block, thresholds, False) is _BlockLabel.GOOD
    }
    return blocks, [
        bool(block.place.claim) or block.place.container in good_containers
        for block in blocks
    ]


def _total_text_length(blocks: list[_Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _classify_block(
    block: _Block, thresholds: BlockThresholds, in_article: bool
) -> _BlockLabel:
    """Assign a first-pass label. Article blocks may lack stop words, e.g. tables and formulas."""
    if block.link_density > (
        thresholds.most_links_in_article if in_article else thresholds.most_links
    ):
        return _BlockLabel.BAD
    if len(block.text) < thresholds.short:
        return (
            _BlockLabel.BAD
            if block.link_density and not in_article
            else _BlockLabel.SHORT
        )
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_word_density = sum(map(STOP_WORDS.__contains__, words)) / max(len(words), 1)
    if (
        stop_word_density >= thresholds.many_stop_words
        and len(block.text) >= thresholds.long
    ):
        return _BlockLabel.GOOD
    return (
        _BlockLabel.NEAR_GOOD
        if in_article or stop_word_density >= thresholds.few_stop_words
        else _BlockLabel.BAD
    )


def _classify_by_context(
    blocks: list[_Block], labels: list[_BlockLabel], in_article: list[bool]
) -> Iterator[bool]:
    """Yield whether to keep each block, based on its nearest good or bad neighbours (second pass).

    An article boundary counts as a good neighbour and a page boundary as a bad one. Headings
    depend on the content that follows them. Outside the article, a short block needs two good
    neighbours and a near-good block needs one; inside the article, each needs one fewer.
    """
    prev_labels = _forward_fill_labels(labels)
    next_labels = _forward_fill_labels(reversed(labels))[::-1]
    for i, (block, label, inside) in enumerate(zip(blocks, labels, in_article)):
        good_labels = (_BlockLabel.GOOD, None) if inside else (_BlockLabel.GOOD,)
        good_before = prev_labels[i] in good_labels
        good_after = next_labels[i] in good_labels
        is_boilerplate_heading = block.place.is_heading and labels[i + 1 : i + 2] == [
            _BlockLabel.BAD
        ]
        if label in _FINAL_LABELS:
            yield label is _BlockLabel.GOOD
        elif is_boilerplate_heading and not block.place.is_title:
            yield False
        elif label is _BlockLabel.SHORT and not inside:
            yield good_after and (good_before or block.place.is_heading)
        else:
            yield good_before or good_after or (
                inside and label is _BlockLabel.NEAR_GOOD
            )


def _forward_fill_labels(labels: Iterable[_BlockLabel]) -> list[_BlockLabel | None]:
    filled = accumulate(
        [None, *labels], lambda prev, label: label if label in _FINAL_LABELS else prev
    )
    return list(filled)[1:]
