"""Parse an HTML page into a flat list of text blocks in linear time, even if the markup is malformed.

Each element that looks like boilerplate starts a numbered *region*. Some sites also use boilerplate-like names
such as `sidebar-left` on article wrappers, or leave a menu unclosed. A region that contains the page title and
most of the body text is therefore not flagged as boilerplate.
"""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

from curbside.llm.html_hints import (
    ARTICLE,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    INVISIBLE_TAGS,
    UNMARKED,
    parse_element_hints,
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | BOILERPLATE_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | set(
        """html body main article section div p pre blockquote center address hr ul ol dl table caption
    figure figcaption details summary fieldset hgroup""".split()
    )
)

# Matches a comment, tag or declaration. As in a browser, unterminated markup extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.I | re.S | re.X,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,})")

# Subheadings that start an appendix: the reader comments or related stories after an article.
_APPENDIX_TITLE_PATTERN = re.compile(
    r"(\d+ )?((reader )?comments?|replies|responses|kommentare?|commentaires?|comentarios?|leave a (reply|comment)"
    r"|related (articles|posts|stories))( ?\(\d+\))?:?",
    re.I,
)

_ROOT_REGION = 0
_MIN_ARTICLE_WORDS = 20


class Block(NamedTuple):
    """A text block. `furniture` (boilerplate) and `marking` are hints from the enclosing markup, not final labels."""

    text: str
    words: int
    link_words: int
    heading: bool
    furniture: bool
    marking: int


class _Heading(NamedTuple):
    tag: str
    depth: int


class _Scope(NamedTuple):
    """Parsing context inside an open element."""

    tag: str = ""
    hidden: bool = False
    link: bool = False
    heading: _Heading | None = None
    region: int = _ROOT_REGION
    margin: bool = False
    byline: bool = False
    marking: int = UNMARKED


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the visible text between block-level tags, with character references decoded and whitespace collapsed."""
    parser = _ParserState()
    html = html or ""
    offset = 0
    while markup := _MARKUP_PATTERN.search(html, offset):
        parser.add_text(html[offset : markup.start()])
        tag = (markup["tag"] or "").lower()
        offset = markup.end()
        if markup["closing"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            offset = _RAW_TEXT_END_PATTERNS[tag].search(html, offset).end()
        elif tag:
            parser.open(tag, markup["attributes"])
    parser.add_text(html[offset:])
    return parser.finish()


class _ParserState:
    """Tracks open elements, parsed blocks with their regions, and per-region statistics."""

    def __init__(self) -> None:
        self._blocks: list[tuple[Block, int]] = []
        self._scopes = [_Scope()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_words = 0
        self._regions = count(_ROOT_REGION + 1)
        self._prose: Counter[int] = Counter()
        self._titled: set[int] = set()
        self._titled_articles: set[int] = set()
        self._appendix: _Heading | None = None

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._scopes[-1].hidden:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(_truncate_char_ref, raw_text))
            self._parts.append(text)
            if self._scopes[-1].link:
                self._link_words += len(text.split())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == self._scopes[-1].tag and (
            tag in _IMPLICITLY_CLOSED_TAGS or tag == "a"
        ):
            self.close(tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            return
        scope = self._scope_inside(
            tag, "" if self._open["pre"] or self._open["code"] else attributes
        )
        if scope.region != self._scopes[-1].region:
            self._end_block()
        self._scopes.append(scope)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. An unmatched inline end tag never ends a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or self._scopes[-1].tag not in _BLOCK_TAGS
        ):
            if self._scopes[-1].region != self._scopes[-2].region:
                self._end_block()
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if self._appendix and len(self._scopes) < self._appendix.depth:
            self._appendix = None

    def finish(self) -> list[Block]:
        self._end_block()
        content_regions = (_ROOT_REGION, self._story_region())
        return [
            block if region in content_regions else block._replace(furniture=True)
            for block, region in self._blocks
        ]

    def _scope_inside(self, tag: str, attributes: str) -> _Scope:
        parent = self._scopes[-1]
        hints = parse_element_hints(tag, attributes)
        # Unlike a site header, an article header contains the headline.
        is_article_header = hints.header and bool(
            hints.story or parent.marking & ARTICLE or self._open["main"]
        )
        # An article element that follows the main article is a reader comment or a teaser for another story.
        is_secondary_article = (
            tag == "article" and parent.region in self._titled_articles
        )
        is_boilerplate = (
            hints.furniture
            or is_secondary_article
            or (hints.header and not is_article_header)
        )
        inherited_heading = None if tag in _BLOCK_TAGS else parent.heading
        return _Scope(
            tag=tag,
            hidden=parent.hidden or hints.hidden,
            link=parent.link or (tag == "a" and "href" in attributes.lower()),
            heading=(
                _Heading(tag, len(self._scopes))
                if tag in HEADING_TAGS
                else inherited_heading
            ),
            region=(
                _ROOT_REGION
                if hints.main
                else next(self._regions) if is_boilerplate else parent.region
            ),
            margin=(parent.margin or (hints.margin and not is_article_header))
            and not hints.main
            and tag != "article",
            byline=(parent.byline or is_article_header)
            and not hints.main
            and tag != "article",
            marking=parent.marking | hints.marking,
        )

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            scope = self._scopes[-1]
            text = " ".join(words)
            link_words = min(self._link_words, len(words))
            if scope.heading:
                self._note_heading(scope, text)
            is_boilerplate = bool(
                self._appendix or (scope.byline and not scope.heading)
            )
            if not scope.heading and not is_boilerplate:
                self._prose[scope.region] += len(words) - link_words
            block = Block(
                text,
                len(words),
                link_words,
                bool(scope.heading),
                is_boilerplate,
                scope.marking,
            )
            self._blocks.append((block, scope.region))
        self._parts, self._link_words = [], 0

    def _note_heading(self, scope: _Scope, text: str) -> None:
        """Track titles and appendices. An appendix ends with its heading's parent or at a heading of equal or higher rank."""
        is_title = scope.heading.tag == "h1"
        if not self._appendix or scope.heading.tag <= self._appendix.tag:
            self._appendix = (
                scope.heading
                if not is_title and _APPENDIX_TITLE_PATTERN.fullmatch(text)
                else None
            )
        if is_title and not scope.margin:
            self._titled.add(scope.region)
            if scope.marking & ARTICLE and not self._link_words:
                self._titled_articles.add(scope.region)

    def _story_region(self) -> int:
        """Return the titled region with the most body text, provided it qualifies as an article.

        The root region takes precedence if it has a titled article or at least half as much body text.
        """
        best_region = max(
            sorted(self._titled), key=self._prose.__getitem__, default=_ROOT_REGION
        )
        is_article = (
            best_region in self._titled_articles
            or self._prose[best_region] >= _MIN_ARTICLE_WORDS
        )
        overrides_root = (
            _ROOT_REGION not in self._titled_articles
            and self._prose[best_region] > 2 * self._prose[_ROOT_REGION]
        )
        return best_region if is_article and overrides_root else _ROOT_REGION


def _truncate_char_ref(reference: re.Match) -> str:
    """Truncate a numeric reference to avoid Python's int parsing limit. Eight digits already exceed the Unicode range."""
    return "&#0" + reference[1].lstrip("0")[:8]
