"""Infer an HTML element's purpose from its tag, ARIA role and conventional class names."""

from __future__ import annotations

import re
from enum import Enum, auto

# Element categories defined by the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "noframes",
    "noembed",
    "iframe",
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class Hint(Enum):
    """An element's inferred purpose, in descending priority. ``FURNITURE`` means site boilerplate."""

    INVISIBLE = auto()
    FURNITURE = auto()
    LIKELY_FURNITURE = auto()
    HEADER = auto()
    MAIN = auto()
    ARTICLE = auto()


def _build_hint_map(**names_by_hint: str) -> dict[str, Hint]:
    return {
        name: Hint[hint]
        for hint, names in names_by_hint.items()
        for name in names.split()
    }


_TAG_HINTS = _build_hint_map(
    INVISIBLE="template svg canvas object audio video select datalist button",
    FURNITURE="nav aside footer menu dialog search",
    LIKELY_FURNITURE="form",
    HEADER="header",
    MAIN="main",
    ARTICLE="article",
)
_ROLE_HINTS = _build_hint_map(
    FURNITURE="navigation banner contentinfo complementary search dialog alertdialog alert menu menubar",
    MAIN="main",
    ARTICLE="article",
)
# Common words in class names and ids. If several match, the hint defined first in ``Hint`` takes precedence.
_WORD_HINTS = _build_hint_map(
    FURNITURE="comment comments commentlist replies reply respond discussion cookie cookies consent gdpr",
    LIKELY_FURNITURE=(
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot"
        " copyright legal sidebar side aside rail widget related recommended popular trending tags share sharing"
        " social ad ads advert adverts advertisement adsbygoogle banner sponsor sponsored promo notice alert"
        " disclaimer popup modal newsletter subscribe signup login search"
    ),
    HEADER="header head",
    ARTICLE="article post entry story",
    MAIN="main content",
)
# Names like has-sidebar or tag-social are ignored because they do not describe the element itself.
_MODIFIERS = frozenset("has with without no tag category".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def get_element_hint(tag: str, attribute_text: str) -> Hint | None:
    """Return the highest-priority hint from an element's tag, role, class names and id."""
    if not attribute_text or tag in ("html", "body"):
        return _TAG_HINTS.get(tag)
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return Hint.INVISIBLE
    hints = [_TAG_HINTS.get(tag), _ROLE_HINTS.get(attributes.get("role", "").lower())]
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        if _MODIFIERS.isdisjoint(words[:-1]):
            hints += map(_WORD_HINTS.get, words)
    return min(filter(None, hints), key=lambda hint: hint.value, default=None)
