"""Tokenize HTML into a flat sequence of tags and text runs, each with a kind that ``main_text`` assigns a weight to.

Tag matching is lenient because real pages leave many tags unclosed. Scripts, styles and comments are dropped.
An element identified as boilerplate, such as a menu, an ad or a comment thread, is collapsed to a single tag,
so it is excluded from the text even in the middle of an article.

Containers such as ``div`` normally separate unrelated content. Inside the story (the smallest container with
the headline and enough body text) they are only layout, so they get their own kind and their text counts as
prose. After the story, similar sibling containers that each start with a byline are treated as comments or
teasers, regardless of their class names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple


class TokenKind(IntEnum):
    PROSE_WORD = 0
    HEADLINE_WORD = 1
    LIST_WORD = 2
    LOOSE_WORD = 3
    OUTSIDE_WORD = 4
    LINK_WORD = 5
    INLINE_TAG = 6
    LINK_TAG = 7
    PROSE_TAG = 8
    LIST_TAG = 9
    INNER_BOX_TAG = 10
    BOX_TAG = 11
    STORY_TAG = 12
    FURNITURE = 13


_BODY_WORD_KINDS = (TokenKind.PROSE_WORD, TokenKind.LIST_WORD, TokenKind.LOOSE_WORD)

# HTML tags by category. Unlisted tags are treated as inline.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p br hr blockquote pre address figure figcaption".split()
)
_LIST_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article div section center details summary fieldset hgroup".split()
)
_BLOCK_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button select label svg canvas audio video object template".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LIST_TAGS | _CONTAINER_TAGS | _BLOCK_BOILERPLATE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "script style title textarea noscript iframe noframes".split()
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role that indicate boilerplate or an article.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
    banner footer contentinfo copyright sidebar aside complementary widget related recommended trending ad ads
    advert adverts advertisement advertising adsbygoogle sponsor sponsored promo cookie cookies consent gdpr notice
    alert popup modal dialog newsletter subscribe signup login search share sharing social comment comments
    reply replies respond discussion""".split()
)
_ARTICLE_NAMES = frozenset("article post entry story".split())
# Minimum number of body words for a container with the headline to qualify as the story.
_MIN_ARTICLE_WORDS = 30
# Maximum number of words in a byline, such as a name and a date. Section headings never count as bylines.
_MAX_BYLINE_WORDS = 8
_SECTION_HEADINGS = ("h1", "h2", "h3")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(
    r"[A-Z]?[a-z]+\d*(?![a-z\d])|[A-Z]+(?![a-z])|[a-zA-Z\d][a-z\d]*"
)
# Labels such as has-sidebar describe the surrounding layout, not the element itself.
_LAYOUT_LABEL = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
# On an article, labels such as tag-social describe its topic, and labels such as comments-open a setting.
_TOPIC_OR_STATE_LABEL = re.compile(
    r"(?<!\S)(?:(?:tag|category|topic)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled)\b)"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numbers this long are not valid code points, and can exceed Python's limit on integer string conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}


class _StartTagInfo(NamedTuple):
    """Element metadata parsed from a start tag. ``role`` defaults to the tag name."""

    role: str
    first_class: str = ""
    is_hidden: bool = False
    furniture_names: frozenset[str] = frozenset()
    names_article: bool = False


@lru_cache(maxsize=1024)
def _parse_start_tag(element: str, attributes: str) -> _StartTagInfo:
    if element in ("html", "body", "main"):
        return _StartTagInfo(element)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    if element in _HEADING_TAGS and attrs.get("id") not in _BOILERPLATE_NAMES:
        # Ignore ids such as related-work, which are just link anchors derived from the heading text.
        attrs.pop("id", None)
    labels = _LAYOUT_LABEL.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    if element == "article" or not _ARTICLE_NAMES.isdisjoint(labels.split()):
        labels = _TOPIC_OR_STATE_LABEL.sub("", labels)
    keywords = {
        part.lower().rstrip("0123456789") for part in _NAME_PART.findall(labels)
    }
    role = (
        "main" if attrs.get("itemprop") == "articleBody" else attrs.get("role", element)
    )
    return _StartTagInfo(
        role=element if element == "article" else role,
        first_class=attrs.get("class", "").strip().partition(" ")[0],
        is_hidden=is_hidden,
        furniture_names=_BOILERPLATE_NAMES & keywords,
        names_article=not _ARTICLE_NAMES.isdisjoint(keywords),
    )


@dataclass(slots=True)
class _Element:
    """A parsed element. ``tokens`` spans its start tag through its end tag, and ``block`` is its nearest block tag.

    Siblings with the same tag name and first class share a ``family`` key.
    """

    name: str
    tag_kind: TokenKind
    word_kind: TokenKind
    block: str
    tokens: range
    role: str = ""
    family: tuple = ()
    in_main: bool = False
    in_article: bool = False
    is_header: bool = False
    is_furniture: bool = False
    is_hidden: bool = False
    is_closed: bool = False


def _kinds(name: str, parent: _Element) -> tuple[TokenKind, TokenKind]:
    """Return the token kinds for an element's tags and for the words it contains."""
    if name in _PROSE_TAGS:
        return TokenKind.PROSE_TAG, (
            TokenKind.HEADLINE_WORD if name == "h1" else TokenKind.PROSE_WORD
        )
    if name in _LIST_TAGS:
        return TokenKind.LIST_TAG, TokenKind.LIST_WORD
    if name in _BLOCK_TAGS:
        return TokenKind.BOX_TAG, TokenKind.LOOSE_WORD
    if name == "a" and parent.word_kind != TokenKind.HEADLINE_WORD:
        return TokenKind.LINK_TAG, TokenKind.LINK_WORD
    return TokenKind.INLINE_TAG, parent.word_kind


class TokenizedPage:
    """A page's tokens, each with a size (word count, or 1 for a tag) and a text (None at block boundaries).

    ``marked`` is the token range that semantic markup identifies as the content, if any: the only ``article``
    with a headline, or else the only such ``main``. If the page has no headline, body text is sufficient.
    """

    def __init__(self, html: str):
        self._kinds: list[TokenKind] = []
        self.sizes: list[int] = []
        self.texts: list[str | None] = []
        self._elements: list[_Element] = []
        self._in_headings: set[int] = set()
        self._open = [
            _Element("", TokenKind.BOX_TAG, TokenKind.LOOSE_WORD, "", range(0))
        ]
        self._n_open: Counter[str] = Counter()
        self._read(html.removeprefix("\ufeff"))
        self._find_content(self._clear_furniture())

    def kinds(self, use_markup: bool = True) -> list[TokenKind]:
        """Return each token's kind, ignoring the ``marked`` range if ``use_markup`` is false."""
        kinds, story = list(self._kinds), self._story
        if use_markup and self.marked:
            story = self._marked_story or story
            for token, kind in enumerate(kinds):
                if kind < TokenKind.LINK_WORD and token not in self.marked:
                    kinds[token] = TokenKind.OUTSIDE_WORD
        for token in story or ():
            if kinds[token] == TokenKind.LOOSE_WORD:
                kinds[token] = TokenKind.PROSE_WORD
            elif kinds[token] in (TokenKind.BOX_TAG, TokenKind.LIST_TAG):
                kinds[token] = (
                    TokenKind.STORY_TAG
                    if token in (story[0], story[-1])
                    else TokenKind.INNER_BOX_TAG
                )
        return kinds

    def text_of(self, tokens: range) -> str:
        """Return the text of a token range, with one line per block and whitespace collapsed."""
        parts = (
            "\n" if text is None else text.replace("\n", " ")
            for text in self.texts[tokens.start : tokens.stop]
        )
        return "\n".join(
            filter(
                None, (" ".join(block.split()) for block in "".join(parts).split("\n"))
            )
        )

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position, (slash, name, attributes) = markup.end(), markup.groups()
            if name is None:
                continue
            name = name.lower()
            if slash:
                self._end(name)
            elif name not in _END_TAG_PATTERNS:
                self._start(name, attributes)
            elif not attributes.endswith("/"):
                end_tag = _END_TAG_PATTERNS[name].search(html, position)
                position = end_tag.end() if end_tag else len(html)
        self._add_text(html[position:])
        while len(self._open) > 1:
            self._pop()

    def _add(self, kind: TokenKind, size: int, text: str | None) -> None:
        self._kinds.append(kind)
        self.sizes.append(size)
        self.texts.append(text)

    def _add_text(self, raw: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if self._open[-1].block in _SECTION_HEADINGS:
            self._in_headings.add(len(self.sizes))
        self._add(self._open[-1].word_kind, len(text.split()), text)

    def _pop(self) -> _Element:
        element = self._open.pop()
        element.tokens = range(element.tokens.start, len(self.sizes))
        self._n_open[element.name] -= 1
        return element

    def _end(self, name: str) -> None:
        if self._n_open[name]:
            while self._open[-1].name != name:
                self._pop()
            self._add(self._open[-1].tag_kind, 1, None if name in _BLOCK_TAGS else "")
            self._pop().is_closed = True
        elif name in _BLOCK_TAGS:
            self._add(TokenKind.PROSE_TAG, 1, None)

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block and name != "br" and self._open[-1].block == "p":
            self._end("p")
        if self._open[-1].block in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
            self._end(self._open[-1].block)
        parent, start = self._open[-1], len(self.sizes)
        element = _Element(
            name,
            *_kinds(name, parent),
            name if is_block else parent.block,
            range(start, start),
        )
        tag_info = _parse_start_tag(name, attributes)
        boilerplate_names = tag_info.furniture_names
        if not is_block and (self._n_open["pre"] or self._n_open["code"]):
            # Inside code, classes such as "comment" are only for syntax highlighting.
            boilerplate_names = frozenset()
        if name in _BLOCK_BOILERPLATE_TAGS or name in _INLINE_BOILERPLATE_TAGS:
            boilerplate_names |= {name}
        element.role, element.family = tag_info.role, (
            parent.tokens.start,
            name,
            tag_info.first_class,
        )
        element.in_main = parent.in_main or element.role == "main"
        element.in_article = (
            parent.in_article or tag_info.names_article or name == "article"
        )
        element.is_hidden, element.is_header = (
            tag_info.is_hidden,
            boilerplate_names == {"header"},
        )
        # A header inside an article contains the headline, so it is not boilerplate.
        element.is_furniture = bool(boilerplate_names) and not (
            element.in_article and element.is_header
        )
        self._add(element.tag_kind, 1, None if is_block else "")
        if name not in _VOID_TAGS and (
            is_block or name == "a" or not attributes.endswith("/")
        ):
            self._open.append(element)
            self._n_open[name] += 1
            if (
                element.is_furniture
                or element.is_hidden
                or element.tag_kind == TokenKind.BOX_TAG
                or name in ("td", "li")
            ):
                self._elements.append(element)

    def _counter(self, *kinds: TokenKind) -> Callable[[range], int]:
        """Return a function that counts the words of the given kinds in a token range."""
        prefix_sums = [
            0,
            *accumulate(
                size if kind in kinds else 0
                for kind, size in zip(self._kinds, self.sizes)
            ),
        ]
        return lambda tokens: prefix_sums[tokens.stop] - prefix_sums[tokens.start]

    def _clear_furniture(self) -> list[_Element]:
        """Collapse each boilerplate element to its first token and return the remaining elements."""
        count_words = self._counter(*_BODY_WORD_KINDS)
        count_headline_words = self._counter(TokenKind.HEADLINE_WORD)
        total_words, total_headline_words = (
            count(range(len(self.sizes)))
            for count in (count_words, count_headline_words)
        )
        content_spans = (
            element.tokens
            for element in self._elements
            if element.role in ("main", "article")
        )
        content_start = next(
            (tokens.start for tokens in content_spans if count_headline_words(tokens)),
            -1,
        )

        def contains_main_content(element: _Element) -> bool:
            n_words = count_words(element.tokens)
            n_headline_words = count_headline_words(element.tokens)
            has_all_headlines = 0 < n_headline_words == total_headline_words
            if element.is_header and element.in_main and has_all_headlines:
                return True
            # Some sites wrap the whole page in a form, name the wrapper after its sidebar, or leave a menu unclosed.
            if (
                element.name == "form"
                and n_words == total_words >= _MIN_ARTICLE_WORDS
                and not total_headline_words
            ):
                return True
            can_be_wrapper = (
                element.name in _CONTAINER_TAGS
                or element.name == "form"
                or not element.is_closed
            )
            has_most_content = n_headline_words > 0 and 2 * n_words > total_words
            return can_be_wrapper and (
                has_most_content
                or (has_all_headlines and content_start in element.tokens)
            )

        remaining = []
        collapsed_until = 0
        article = range(0)
        for element in self._elements:
            tokens = element.tokens
            if tokens.start < collapsed_until:
                continue
            # By HTML convention, an article nested after the outer article's text is a user comment.
            is_nested = (
                element.role == "article"
                and tokens.start in article
                and not count_headline_words(tokens)
            )
            is_comment = (
                is_nested
                and count_words(range(article.start, tokens.start))
                >= _MIN_ARTICLE_WORDS
            )
            if (
                element.is_hidden
                or is_comment
                or (element.is_furniture and not contains_main_content(element))
            ):
                rest = slice(tokens.start + 1, tokens.stop)
                collapsed_until = tokens.stop
                self._kinds[tokens.start] = TokenKind.FURNITURE
                self.sizes[rest], self.texts[rest] = [0] * (len(tokens) - 1), [""] * (
                    len(tokens) - 1
                )
                continue
            remaining.append(element)
            if element.role == "article" and tokens.start not in article:
                article = tokens
        return remaining

    def _find_content(self, elements: list[_Element]) -> None:
        count_words = self._counter(*_BODY_WORD_KINDS)
        count_headline_words = self._counter(TokenKind.HEADLINE_WORD)
        count_signal_words = (
            count_headline_words
            if count_headline_words(range(len(self.sizes)))
            else count_words
        )

        def find_unique_span(role: str) -> range | None:
            matches = [
                el.tokens
                for el in elements
                if el.role == role and count_signal_words(el.tokens)
            ]
            return matches[0] if len(matches) == 1 else None

        self._marked_story = find_unique_span("article")
        self.marked = self._marked_story or find_unique_span("main")
        headline_spans = (
            el.tokens for el in elements if count_headline_words(el.tokens)
        )
        self._story = min(
            (
                span
                for span in headline_spans
                if count_words(span) >= _MIN_ARTICLE_WORDS
            ),
            key=len,
            default=None,
        )
        if self._story:
            cursor = max(self._story.stop, (self._marked_story or self._story).stop)
            posts = self._posts(
                [
                    el
                    for el in elements
                    if el.tokens.start >= cursor and not count_headline_words(el.tokens)
                ]
            )
            for start, stop in sorted((post.start, post.stop) for post in posts):
                for token in range(max(start, cursor), stop):
                    if self._kinds[token] in _BODY_WORD_KINDS:
                        self._kinds[token] = TokenKind.OUTSIDE_WORD
                cursor = max(cursor, stop)

    def _posts(self, elements: list[_Element]) -> Iterator[range]:
        """Yield the token ranges of two or more similar siblings that all have a byline followed by more lines."""
        sibling_groups: dict[tuple, list[range]] = defaultdict(list)
        for element in elements:
            sibling_groups[element.family].append(element.tokens)
        if len(sibling_groups) == len(elements):
            return
        word_counts = self._line_words()
        line_starts = list(word_counts)

        def has_byline(span: range) -> bool:
            first_line = bisect_left(line_starts, span.start)
            lines = [
                start
                for start in line_starts[first_line : first_line + 2]
                if start in span
            ]
            return (
                len(lines) == 2
                and word_counts[lines[0]] <= _MAX_BYLINE_WORDS
                and lines[0] not in self._in_headings
            )

        for siblings in sibling_groups.values():
            if len(siblings) > 1 and all(map(has_byline, siblings)):
                yield from siblings

    def _line_words(self) -> Counter[int]:
        """Return each line's word count in page order, keyed by the index of its first token with words."""
        word_counts, line_start = Counter(), None
        for token, (kind, size, text) in enumerate(
            zip(self._kinds, self.sizes, self.texts)
        ):
            if text is None:
                line_start = None
            elif size and kind <= TokenKind.LINK_WORD:
                line_start = token if line_start is None else line_start
                word_counts[line_start] += size
        return word_counts
