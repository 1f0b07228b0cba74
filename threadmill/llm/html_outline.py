"""Parse an HTML page into text blocks and scored containers. Tolerates arbitrarily malformed markup."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from html import unescape
from operator import attrgetter

# HTML tags grouped by their role in text extraction.
RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WIDGET_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | HEADING_TAGS
    | {
        "address",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dl",
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "hgroup",
        "li",
        "ol",
        "p",
        "pre",
        "summary",
        "table",
        "th",
        "tr",
        "ul",
    }
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Class, id and role keywords for articles, elements that never contain an article, and other boilerplate.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
ASIDE_WORDS = {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "adverts",
    "comment",
    "comments",
    "consent",
    "cookie",
    "cookies",
    "discussion",
    "gdpr",
    "recommended",
    "related",
    "replies",
    "reply",
    "teaser",
}
BOILERPLATE_WORDS = ASIDE_WORDS | {
    "alert",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "complementary",
    "contentinfo",
    "copyright",
    "dialog",
    "foot",
    "footer",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "search",
    "share",
    "side",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "topbar",
}
# Boilerplate keywords that can also describe content, as in "side-effects".
AMBIGUOUS_WORDS = {
    "alert",
    "consent",
    "cookie",
    "cookies",
    "copyright",
    "dialog",
    "discussion",
    "foot",
    "modal",
    "notice",
    "recommended",
    "related",
    "reply",
    "search",
    "share",
    "side",
    "social",
}
# Keywords that only describe position or structure, such as "buttons" in "share-buttons".
LAYOUT_WORDS = ARTICLE_WORDS | {
    "area",
    "articles",
    "bar",
    "block",
    "bottom",
    "box",
    "button",
    "buttons",
    "col",
    "column",
    "container",
    "form",
    "icons",
    "inner",
    "item",
    "items",
    "js",
    "left",
    "link",
    "links",
    "list",
    "main",
    "page",
    "panel",
    "posts",
    "right",
    "section",
    "site",
    "slot",
    "stories",
    "thread",
    "top",
    "widget",
    "wrap",
    "wrapper",
}

_NEVER_BOILERPLATE_TAGS = HEADING_TAGS | {"main", "pre"}
# A container inherits this fraction of its child containers' scores, so the innermost one enclosing the text wins.
_INHERITED_SHARE = 0.6
_ARTICLE_BONUS = 3
_WRAPPED_PENALTY, _HINTED_PENALTY = 0.25, 0.5
# A container with at least this much text remains a candidate even if its name clearly indicates boilerplate.
_WRAPPER_CHARS = 200
# A container is a menu if it has at least this many links and at most this many non-link characters per link.
_MENU_LINKS, _MENU_SEPARATOR_CHARS = 3, 3

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({"|".join(RAW_TEXT_TAGS)})(?:\s[^>]*+)?(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TITLE = re.compile(r"<title>([^<]*)", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that encode a page's topic, state or number, and therefore vary between pages with the same layout.
_PER_PAGE_CLASS = re.compile(
    r"(category|tag|has|is|no|with)[-_]|(active|even|first|last|odd)$"
)
_SERIAL_NUMBER = re.compile(
    rf"({'|'.join(sorted(ARTICLE_WORDS))}|id|item|node|page)[-_]?\d+|\d{{3,}}"
)
# Captions that identify a container as boilerplate when its classes are uninformative.
_BOILERPLATE_CAPTION = re.compile(
    r"[\d ]*+(advertisement|sponsored|(reader )?comments?|leave a (comment|reply)|related (articles|posts))[\W\d]*+",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"(?<![a-z\d])[a-z]++(?=\d*+(?![a-z]))")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class BoilerplateEvidence(IntEnum):
    """How strongly an element's classes, id and role indicate boilerplate."""

    NONE = 0
    HINT = 1  # An ambiguous keyword among other words, as in "related-work".
    COMPOUND = 2  # An unambiguous keyword among other words, as in "content-sidebar-wrap". May still wrap the article.
    WHOLE = 3  # Only boilerplate and layout keywords, as in "sidebar-left".
    ASIDE = 4  # Like WHOLE, but for elements that never contain the article, as in "comment-list".


class Container:
    """A block-level element whose text consists of its blocks, excluding those in nested boilerplate.

    ``is_furniture`` marks the element as boilerplate, and ``depth`` counts the boilerplate elements among it and its
    ancestors. ``prose`` is the length of its text and ``linked`` is the length of its link text.
    """

    def __init__(
        self, tag: str, attributes: str, parent: "Container | None", first_block: int
    ):
        self.tag, self.parent = tag, parent
        self.first_block = self.end_block = first_block
        self.prose = self.linked = self.links = self.own_score = 0
        self.step, name_tokens, is_hidden = _describe_element(tag, attributes)
        self.path_key = zlib.crc32(
            f">{self.step}".encode(), parent.path_key if parent else 0
        )

        self.holds_article = tag == "article"
        self.has_title = tag == "h1"
        parent_in_article = bool(parent and parent.in_article)
        self.in_article = (
            self.holds_article
            or parent_in_article
            or any(words & ARTICLE_WORDS for words in name_tokens.values())
        )
        # Ids within the content are usually anchors generated from its headings.
        id_is_anchor = parent_in_article or tag not in ("div", "td", "ul")
        self.evidence = _get_boilerplate_evidence(
            {} if tag in _NEVER_BOILERPLATE_TAGS else name_tokens,
            self.in_article,
            id_is_anchor,
        )
        is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
            tag == "header" and self.in_article
        )
        self.is_furniture = (
            is_hidden
            or is_boilerplate_tag
            or self.evidence >= BoilerplateEvidence.COMPOUND
        )
        self.depth = self.is_furniture + (parent.depth if parent else 0)
        self.in_frame = self.evidence == BoilerplateEvidence.WHOLE or bool(
            parent and parent.in_frame
        )
        # A form or a misleading class may wrap the whole page, so only exclude elements that never contain the article.
        self.barred = (
            is_hidden
            or self.evidence == BoilerplateEvidence.ASIDE
            or is_boilerplate_tag
            and tag != "form"
        )
        self.barred |= bool(parent and parent.barred)

    @property
    def is_article(self) -> bool:
        return (
            self.tag == "article"
            or self.has_title
            and not self.holds_article
            and self.tag != "body"
        )

    @property
    def is_candidate(self) -> bool:
        if self.barred or self.tag not in CONTAINER_TAGS and self.tag != "form":
            return False
        if (
            self.tag in ("article", "main")
            or self.prose >= _WRAPPER_CHARS
            or self.is_article
            and not self.is_furniture
        ):
            return True
        return not self.in_frame and self.tag != "form"

    @property
    def score(self) -> float:
        base_score = self.prose * _ARTICLE_BONUS if self.is_article else self.own_score
        base_score *= (
            _HINTED_PENALTY if self.evidence == BoilerplateEvidence.HINT else 1
        )
        return (
            base_score
            * (1 - self.linked / max(self.prose, 1))
            * _WRAPPED_PENALTY**self.depth
        )

    @property
    def path(self) -> str:
        """The path of tags and normalized classes from the body to this element. ``path_key`` is its checksum."""
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


class Outline:
    """A parsed page. ``candidates`` lists the containers that may hold its main content, in document order."""

    def __init__(self, html: str):
        self._current = body = Container("body", "", None, 0)
        self._containers = [body]
        self._open_tags = Counter()
        self._blocks = []
        self._block_depths = []
        self._pieces = []
        # While an inline widget or ad is being skipped, ``_muted`` is a stack of its tag and any nested block tags.
        self._in_link = False
        self._in_code = False
        self._muted = []
        self._last_break = 0

        self._title = (
            " ".join(_decode_entities(match[1]).split())
            if (match := _TITLE.search(html))
            else ""
        )
        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._current:
            self._close()
        self.candidates = [
            container for container in self._containers if container.is_candidate
        ]

    def best(self) -> Container | None:
        """Return the highest-scoring candidate, preferring the innermost on ties, or None if no candidate has text."""
        non_empty = (
            container for container in reversed(self.candidates) if container.prose
        )
        return max(non_empty, key=attrgetter("score"), default=None)

    def text_of(self, containers: list[Container]) -> str:
        return "\n\n".join(
            self._blocks[block_idx]
            for container in containers
            for block_idx in range(container.first_block, container.end_block)
            if self._block_depths[block_idx] == container.depth
        )

    def _start(self, tag: str, attributes: str) -> None:
        if self._muted:
            if tag == self._muted[0] or tag in BLOCK_TAGS:
                self._muted.append(tag)
        elif tag in BLOCK_TAGS and tag != "body":
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in IMPLIED_END_TAGS.get(tag, "").split()
            ):
                self._close()
            attributes = "" if self._open_tags["pre"] else attributes
            self._current = Container(tag, attributes, self._current, len(self._blocks))
            self._containers.append(self._current)
            self._open_tags[tag] += 1
        elif tag == "br" and "".join(self._pieces[self._last_break :]).strip():
            self._pieces.append(" ")
            self._last_break = len(self._pieces)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "code":
            self._in_code = True
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            _, name_tokens, is_hidden = _describe_element(tag, attributes)
            # Classes inside code blocks are for syntax highlighting, so they do not indicate boilerplate.
            is_boilerplate = (
                name_tokens
                and not self._in_code
                and not self._open_tags["pre"]
                and _get_boilerplate_evidence(name_tokens) > BoilerplateEvidence.HINT
            )
            if (
                is_hidden or tag in WIDGET_TAGS or is_boilerplate
            ) and not attributes.endswith("/"):
                self._muted = [tag]
            elif tag == "a":
                self._in_link = True
                self._current.links += 1

    def _end(self, tag: str) -> None:
        if self._muted and tag == self._muted[-1]:
            self._muted.pop()
        elif self._muted and tag == self._muted[0]:
            self._muted = []
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "code":
            self._in_code = False

    def _add_text(self, text: str) -> None:
        if not self._muted:
            text = _decode_entities(text)
            if self._in_link:
                self._current.linked += len(" ".join(text.split()))
            self._pieces.append(text)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._blocks.append(text)
            self._block_depths.append(self._current.depth)
            self._current.prose += len(text)
            self._current.own_score += len(text)
        self._pieces, self._last_break = [], 0

    def _close(self) -> str:
        self._end_block()
        closed = self._current
        parent = self._current.parent
        self._current, self._in_link, self._muted = parent, False, []
        self._open_tags[closed.tag] -= 1
        closed.end_block = len(self._blocks)
        if (
            closed.prose
            and not closed.is_furniture
            and self._reads_like_furniture(closed)
        ):
            closed.is_furniture = True
            del (
                self._blocks[closed.first_block :],
                self._block_depths[closed.first_block :],
            )
            while self._containers.pop() is not closed:
                pass
        if parent and not closed.is_furniture:
            parent.prose += closed.prose
            parent.linked += closed.linked
            parent.links += closed.links
            parent.own_score += closed.own_score * (
                _INHERITED_SHARE if closed.tag in CONTAINER_TAGS else 1
            )
            parent.has_title |= (
                closed.has_title
                and closed.tag not in CONTAINER_TAGS
                or self._is_headline(closed)
            )
        if parent and not closed.barred:
            parent.holds_article |= closed.holds_article
        return closed.tag

    def _is_headline(self, container: Container) -> bool:
        """Return whether the container is a heading, or a div wrapping only a heading, that prefixes the page title."""
        is_heading = (
            container.tag in HEADING_TAGS
            or container.has_title
            and container.tag == "div"
        )
        is_single_block = container.end_block == container.first_block + 1
        return (
            is_heading and is_single_block and self._title.startswith(self._blocks[-1])
        )

    def _reads_like_furniture(self, container: Container) -> bool:
        if container.has_title or container.holds_article:
            return False
        if (
            container.evidence == BoilerplateEvidence.HINT
            and 2 * container.linked > container.prose
        ):
            return True
        parent = container.parent
        follows_prose = (
            container.tag not in CONTAINER_TAGS
            and parent.tag != "body"
            and parent.prose > 2 * parent.linked
        )
        if container.links >= max(
            _MENU_LINKS, (container.prose - container.linked) / _MENU_SEPARATOR_CHARS
        ):
            if not container.in_article and not follows_prose:
                return True
        caption = self._blocks[container.first_block]
        depth = self._block_depths[container.first_block]
        is_wrapper = container.tag in ("div", "section")
        return (
            is_wrapper
            and depth == container.depth
            and bool(_BOILERPLATE_CAPTION.fullmatch(caption))
        )


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _describe_element(
    tag: str, attributes: str
) -> tuple[str, dict[str, set[str]], bool]:
    """Return an element's path segment, the tokens of its ``id``, ``role`` and each class, and whether it is hidden."""
    if not attributes:
        return tag, {}, False
    attrs = dict(_ATTRIBUTE.findall(_CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()))
    is_hidden = "hidden" in attrs or "true" in attrs.get("aria-hidden", "")
    is_hidden |= bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    if attrs.keys().isdisjoint(("class", "id", "role")):
        return tag, {}, is_hidden
    raw_classes = attrs.get("class", "").strip("\"'").split()
    classes = sorted(
        {
            _SERIAL_NUMBER.sub(r"\1#", name)
            for name in raw_classes
            if not _PER_PAGE_CLASS.match(name)
        }
    )
    names = {f".{name}": name for name in classes} | {
        key: attrs[key] for key in ("id", "role") if key in attrs
    }
    return (
        ".".join([tag, *classes]),
        {key: set(_NAME_WORD.findall(name)) for key, name in names.items()},
        is_hidden,
    )


def _get_boilerplate_evidence(
    name_tokens: dict[str, set[str]],
    in_article: bool = False,
    id_is_anchor: bool = True,
) -> BoilerplateEvidence:
    max_evidence = BoilerplateEvidence.NONE
    for key, words in name_tokens.items():
        if not (
            keywords := (words & BOILERPLATE_WORDS)
            - ({"header"} if in_article else set())
        ):
            continue
        if words <= keywords | LAYOUT_WORDS and not (
            key == "id" and id_is_anchor and words <= AMBIGUOUS_WORDS
        ):
            evidence = (
                BoilerplateEvidence.ASIDE
                if keywords & ASIDE_WORDS
                else BoilerplateEvidence.WHOLE
            )
        else:
            evidence = (
                BoilerplateEvidence.HINT
                if len(keywords) == 1 and keywords <= AMBIGUOUS_WORDS
                else BoilerplateEvidence.COMPOUND
            )
        max_evidence = max(max_evidence, evidence)
    return max_evidence
