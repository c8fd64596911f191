"""Tokenize HTML into a flat sequence of tags and visible text. Accepts malformed input and runs in linear time."""

import html
import re
from collections import Counter
from typing import NamedTuple

TEXT_KIND = "#words"

# Tag categories: inline tags do not end a block, void tags have no content, raw text tags hold no markup, and
# boilerplate tags never hold the article. Widgets are boilerplate tags that may appear inside a paragraph.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q s samp script small "
    "span strike strong style sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
_WIDGET_TAGS = frozenset("button iframe noscript select svg template".split())
_BOILERPLATE_TAGS = _WIDGET_TAGS | frozenset("aside dialog footer menu nav".split())
# Keywords in an element's class, id or role that indicate boilerplate.
_BOILERPLATE_HINTS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Hints that also occur on page-level wrappers, as in "layout-sidebar".
_WEAK_HINTS = frozenset(
    "ads banner footer menu nav navbar navigation search sidebar".split()
)
# Modifier classes such as "has-comments" do not identify the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_][\w-]*")
# Common template names for the article container, such as "entry-content".
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|entry|main|post|story)[-_]?(?:body|content|text)\b"
)
_LANDMARK_HINTS = frozenset(["itemprop=article-body", "role=article", "role=main"])
_CONTENT_HINTS = frozenset(["content=", "id=content", "id=main"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

_VISIBLE, _HIDDEN_BUT_FOR_CONTENT, _HIDDEN_FOR_GOOD = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Splits "cookieNotice", but not generated names such as "kAdXeD", which have too few letters around each capital.
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_DISPLAY_NONE_PATTERN = re.compile(r"(?<![\w-])display\s*+:\s*+none", re.IGNORECASE)


class Token(NamedTuple):
    """An opening or closing tag (``kind`` is the tag name) or a span of decoded ``text`` (``kind`` is ``TEXT_KIND``).

    ``in_landmark`` is true if the token is inside an element that the page marks as its main content.
    ``doubts`` counts a text token's ambiguous ancestors: elements that may be boilerplate or page-level wrappers.
    """

    kind: str
    text: str
    in_landmark: bool
    doubts: int = 0


class _Element(NamedTuple):
    name: str
    in_landmark: bool
    hidden: int
    doubts: int


def tokenize(page: str) -> list[Token]:
    """Split ``page`` into tag and text tokens, omitting the text of scripts, styles and boilerplate elements."""
    tokens, stack, pos = [], _ElementStack(), 0
    while pos < len(page):
        markup = _MARKUP_PATTERN.search(page, pos)
        text = page[pos : markup.start() if markup else len(page)]
        parent = stack.innermost
        if text and not parent.hidden:
            tokens.append(
                Token(
                    TEXT_KIND, _decode_entities(text), parent.in_landmark, parent.doubts
                )
            )
        if not markup:
            break
        pos = markup.end()
        closing_slash, name, attributes = markup.groups()
        if name:
            name = name.lower()
            if closing_slash:
                stack.close(name)
            elif name in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[name].search(page, pos).start()
            elif name not in _VOID_TAGS and not (
                attributes.endswith("/") and name in _BOILERPLATE_TAGS
            ):
                stack.open(name, attributes)
            if not (parent.hidden and stack.in_widget):
                tokens.append(
                    Token(name, "", parent.in_landmark and stack.innermost.in_landmark)
                )
    wrapper_count = _count_content_wrappers(tokens)
    return [token for token in tokens if token.doubts <= wrapper_count]


def blocks(tokens: list[Token]) -> list[tuple[int, int, str]]:
    """Return ``(start, end, text)`` for each text block, with half-open token bounds and collapsed whitespace."""
    text_blocks, text_indices = [], []
    for i, token in enumerate([*tokens, Token("html", "", False)]):
        if token.kind == TEXT_KIND:
            text_indices.append(i)
        elif text_indices and token.kind not in INLINE_TAGS:
            if text := " ".join("".join(tokens[j].text for j in text_indices).split()):
                text_blocks.append((text_indices[0], text_indices[-1] + 1, text))
            text_indices = []
    return text_blocks


def _count_content_wrappers(tokens: list[Token]) -> int:
    """Count the ambiguous ancestors of the main content. Text nested in more of them, such as a teaser, is boilerplate.

    Uses the landmark with the fewest ambiguous ancestors or, on pages without landmarks, the depth with the most text.
    """
    text_tokens = [token for token in tokens if token.text.strip()]
    if landmark_depths := [
        text_token.doubts for text_token in text_tokens if text_token.in_landmark
    ]:
        return min(landmark_depths)
    chars_by_depth = Counter()
    for text_token in text_tokens:
        chars_by_depth[text_token.doubts] += len(text_token.text)
    return max(sorted(chars_by_depth), key=chars_by_depth.get, default=0)


class _ElementStack:
    """Stack of currently open elements. Closing an element also closes any unclosed descendants."""

    def __init__(self) -> None:
        self._stack = [_Element("", False, _VISIBLE, 0)]
        self._names = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    @property
    def in_widget(self) -> bool:
        return any(map(self._names.get, _WIDGET_TAGS))

    def open(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS and name not in _WIDGET_TAGS and not self.in_widget:
            self.close("p")
        if name in _OPTIONAL_END_TAGS and self.innermost.name == name:
            self.close(name)
        parent = self.innermost
        # Inside a code block, classes such as "comment" are only used for syntax highlighting.
        is_code_span = name == "span" and (self._names["pre"] or self._names["code"])
        use_hints = attributes and name not in ("html", "body") and not is_code_span
        hints = _extract_hints(name, attributes) if use_hints else frozenset()
        is_landmark = name in ("article", "main") or bool(hints & _LANDMARK_HINTS)
        boilerplate_hints = hints & _BOILERPLATE_HINTS
        is_page_header = not parent.in_landmark and (
            name == "header" or "header" in hints
        )
        is_ambiguous = not is_landmark and bool(
            boilerplate_hints or is_page_header or name == "form"
        )
        if (
            name in _BOILERPLATE_TAGS
            or "hidden=" in hints
            or boilerplate_hints - _WEAK_HINTS
            or parent.hidden == _HIDDEN_FOR_GOOD
        ):
            hidden = _HIDDEN_FOR_GOOD
        elif is_ambiguous or (
            parent.hidden and not (is_landmark or hints & _CONTENT_HINTS)
        ):
            hidden = _HIDDEN_BUT_FOR_CONTENT
        else:
            hidden = _VISIBLE
        in_landmark = parent.in_landmark or (is_landmark and not hidden)
        self._stack.append(
            _Element(name, in_landmark, hidden, parent.doubts + is_ambiguous)
        )
        self._names[name] += 1

    def close(self, name: str) -> None:
        target_count = self._names[name] - 1
        while self._names[name] > max(target_count, 0):
            self._names[self._stack.pop().name] -= 1


def _extract_hints(tag_name: str, attributes: str) -> frozenset[str]:
    """Return the words in an element's class, id and role, plus those attributes and ``itemprop`` as ``name=value``.

    ``content=`` marks an element named like an article container, and ``hidden=`` marks one that is not displayed.
    Heading ids are ignored because they are usually generated from the heading text.
    """
    hints = set()
    for raw_name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = raw_name.lower()
        if name == "hidden" or (
            name == "style" and _DISPLAY_NONE_PATTERN.search(raw_value)
        ):
            hints.add("hidden=")
        elif name in ("class", "itemprop", "role") or (
            name == "id" and tag_name not in _HEADING_TAGS
        ):
            value = _MODIFIER_CLASS_PATTERN.sub(
                "", _CAMEL_CASE_BOUNDARY.sub("-", raw_value.strip("\"' ")).lower()
            )
            hints.add(f"{name}={value}")
            if name != "itemprop":
                hints.update(re.findall("[a-z]+", value))
            if _CONTENT_NAME_PATTERN.search(value):
                hints.add("content=")
    return frozenset(hints)


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Decimal references are truncated to eight digits, which is already outside the Unicode range, because Python
    raises an error when parsing integers with thousands of digits.
    """
    return (
        html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
