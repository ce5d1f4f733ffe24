"""Derive content and boilerplate hints from an HTML element's tag and attributes."""

import re
from typing import NamedTuple

# Bit flags for `marking`: MAIN is set inside the page's main content area, ARTICLE inside an article element.
UNMARKED, MAIN, ARTICLE = 0, 1, 2

HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
INVISIBLE_TAGS = set("template svg object canvas video audio select button".split())
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())

# Keywords in a class, id, role or aria-label that identify boilerplate or article content.
_BOILERPLATE_KEYWORDS = set(
    """nav menu pagination pager header masthead banner topbar contentinfo side complementary widget related
    recommended share sharing social consent gdpr notice alert dialog modal popup subscribe signup login search
    ad ads adsbygoogle promo reply replies respond discussion""".split()
)
_ARTICLE_KEYWORDS = set("post entry story article".split())
_MAIN_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"main", "content"}
_PAGE_LAYOUT_KEYWORDS = set("header masthead banner footer aside".split())
# Stems that indicate boilerplate even as a substring, such as in `commentlist`.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|copyright|disqus|footer|navbar|navigation|newsletter|sidebar|sponsor"
)
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_MAX_LABEL_WORDS = 2

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementHints(NamedTuple):
    """Hints about an element's role on the page.

    `main` flags the declared main content. `header` flags a site header, or an article header if `story` is set.
    `furniture` flags all other boilerplate, and `margin` flags peripheral layout areas such as footers and asides.
    """

    hidden: bool
    main: bool
    story: bool
    header: bool
    furniture: bool
    margin: bool
    marking: int


def parse_element_hints(tag: str, raw_attributes: str) -> ElementHints:
    """Parse an element's hints from its tag name and the attribute string of its start tag."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    tokens = (
        _extract_name_tokens(attributes)
        if attributes and tag not in ("html", "body") and tag not in HEADING_TAGS
        else set()
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    has_boilerplate_name = any(
        token in _BOILERPLATE_KEYWORDS or _BOILERPLATE_STEM_PATTERN.search(token)
        for token in tokens - {"header"}
    )
    return ElementHints(
        hidden=tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        main=is_main,
        story=bool(tokens & _ARTICLE_KEYWORDS),
        header=tag == "header" or "header" in tokens,
        furniture=has_boilerplate_name
        or (tag in BOILERPLATE_TAGS and tag != "header")
        or attributes.get("aria-hidden") == "true",
        margin=tag in _PAGE_LAYOUT_KEYWORDS or bool(tokens & _PAGE_LAYOUT_KEYWORDS),
        marking=(
            ARTICLE
            if tag == "article"
            else MAIN if is_main or tokens & _MAIN_CONTENT_KEYWORDS else UNMARKED
        ),
    )


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Return the lowercase tokens in an element's class, id, role and aria-label.

    Long labels and link labels are skipped because they describe the topic rather than the element.
    """
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    label_words = attributes.get("aria-label", "").split()
    if len(label_words) <= _MAX_LABEL_WORDS and "href" not in attributes:
        names += label_words
    non_modifier_names = (
        name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    return {
        token.lower()
        for name in non_modifier_names
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
