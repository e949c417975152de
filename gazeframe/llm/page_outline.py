"""Parse a web page into nested containers and text blocks in a single, error-tolerant pass.

A container's *path* is the sequence of tags and classes leading to it, normalised so that pages built from
the same template share it: numbers, class order and transient state classes are ignored. Paths are
compared by 64-bit hash, so parsing stays linear even for extremely deep nesting.
"""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tags by role: containers of blocks, block-level elements, void elements (no content),
# and boilerplate (content other than the article).
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "li menu ol p pre summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)

# Elements that a start tag implicitly closes if they are still open.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in classes, ids and roles that indicate boilerplate. The first pattern is nearly unambiguous; the
# second matches common words that can also appear in an id generated from a section heading.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|ads(?:bygoogle|ense|lot)|advert\w*|breadcrumbs?|comments?(?:area|box|form|list)?|contentinfo|cookies?|"
    r"disqus|footer|gdpr|masthead|nav|navbar|newsletter|outbrain|pagination|popup|promo\w*|replies|sidebar|signup|"
    r"sponsor\w*|subscribe|taboola|topbar"
)
_AMBIGUOUS_BOILERPLATE_WORD_PATTERN = re.compile(
    r"alert\w*|banner|complementary|consent|dialog|menu\w*|modal|navigation|notice|related|respond|search|share|"
    r"sharing|social|toolbar|widget"
)
# Classes and ids conventionally used for the article container.
_CONTENT_NAME_PATTERN = re.compile(
    r"content|(?:article|entry|main|post|story)(?:[-_]?(?:body|content|text))?",
    re.IGNORECASE,
)
# Classes that describe a page's state or topic rather than an element's position in the template.
_TRANSIENT_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|js|tag|category|author|lang)[-_].*|.*[-_](?:open|closed|enabled|disabled|highlight)|"
    r"active|current|even|odd|first|last"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Element(NamedTuple):
    """A parsed start tag: its path segment (``step``) and its content and boilerplate flags.

    ``is_furniture`` marks boilerplate. ``is_main`` is declared explicitly by the page, while ``is_content`` is
    only a naming heuristic.
    """

    step: str
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    is_main: bool = False
    is_content: bool = False


class Container(NamedTuple):
    """A node in the container tree, indexed in document order. Index 0 is the root and is its own parent."""

    parent: int
    path: int
    element: Element


class TextBlock(NamedTuple):
    """A paragraph, heading, list item or similar block, with the index of its innermost container."""

    container: int
    tag: str
    text: str
    n_linked: int


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, name: str, role: str) -> Element:
    stable_classes = [
        part
        for part in classes.split()
        if not _TRANSIENT_CLASS_PATTERN.fullmatch(part.lower())
    ]
    normalised_names = sorted(
        {
            re.sub(r"[^\W_]*\d[^\W_]*", "#", part[:80])
            for part in stable_classes or name.split()
        }
    )
    # Ignore the ids of headings and inline anchors, which are generated from their text.
    identifiers = " ".join(
        [
            *stable_classes,
            role,
            name if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS else "",
        ]
    )
    words = {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", identifiers)
    }
    is_slug = tag == "section" and "-" in name and not stable_classes and not role
    patterns = (
        (_BOILERPLATE_WORD_PATTERN,)
        if is_slug
        else (_BOILERPLATE_WORD_PATTERN, _AMBIGUOUS_BOILERPLATE_WORD_PATTERN)
    )
    return Element(
        ".".join([tag, *normalised_names]),
        is_furniture=(tag in _BOILERPLATE_TAGS and tag != "header")
        or any(p.fullmatch(w) for p in patterns for w in words),
        is_header=tag == "header" or (tag in _CONTAINER_TAGS and "header" in words),
        is_article=tag == "article" or role == "article",
        is_main=tag == "main" or role == "main",
        is_content=any(
            map(_CONTENT_NAME_PATTERN.fullmatch, [tag, name, *stable_classes])
        ),
    )


def _parse_element(tag: str, attributes: str) -> Element:
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return _classify_element(tag, "", "", "")
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    element = _classify_element(
        tag, *(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    style = "".join(attrs.get("style", "").lower().split())
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    return element._replace(is_furniture=True) if is_hidden else element


def _unescape_html(raw: str) -> str:
    """Decode character references.

    Long decimal references are truncated: Python rejects very long integers, and eight digits already exceed
    the Unicode range.
    """
    if "&#" in raw:
        raw = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], raw
        )
    return unescape(raw)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state that applies to the text inside it."""

    tag: str
    block_tag: str
    container: int
    is_muted: bool


class PageOutline:
    """A page's ``containers`` and ``blocks``, excluding scripts, styles, comments and inline boilerplate.

    As in a browser, missing and unmatched end tags are tolerated. Two consecutive line breaks end a block.
    """

    def __init__(self, html: str):
        self.containers = [Container(0, 0, Element("body"))]
        self.blocks = []
        self._open = [_OpenElement("", "", 0, False)]
        self._n_open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._after_break = False
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos, (_, closing_slash, tag, attributes) = match.end(), match.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(_unescape_html(raw))
            self._after_break &= raw.isspace()
            if self._n_open["a"]:
                self._n_linked += len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            parent = self._open[-1]
            if text:
                self.blocks.append(
                    TextBlock(
                        parent.container,
                        parent.block_tag,
                        text,
                        min(self._n_linked, len(text)),
                    )
                )
            self._pieces, self._n_linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].block_tag in (
                "p",
                *_HEADING_TAGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open[-1].block_tag)
        elif tag == "br":
            self._end_block() if self._after_break else self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS
            and attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        # Inside <pre>, classes such as 'comment' are only syntax highlighting.
        element = _parse_element(
            tag,
            (
                ""
                if self._open[-1].block_tag == "pre" and tag not in _BLOCK_TAGS
                else attributes
            ),
        )
        _, block_tag, container, is_muted = self._open[-1]
        if tag not in _BLOCK_TAGS:
            is_muted |= element.is_furniture
        elif tag in _CONTAINER_TAGS or element.is_furniture:
            path = (
                xxhash.xxh3_64_intdigest(element.step, self.containers[container].path)
                >> 1
            )
            self.containers.append(Container(container, path, element))
            container = len(self.containers) - 1
        self._open.append(
            _OpenElement(
                tag, tag if tag in _BLOCK_TAGS else block_tag, container, is_muted
            )
        )
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # Closing an inline element does not close a block that is still open inside it.
        while self._n_open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def spelled_path(self, container: int) -> str:
        """Return a container's path as a string, such as ``body > div.page > article.post-#``."""
        segments = []
        while container:
            segments.append(self.containers[container].element.step)
            container = self.containers[container].parent
        return " > ".join(["body", *reversed(segments)])
