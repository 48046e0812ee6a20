"""Parse a web page into an outline of text blocks and candidate main-content containers.

Menus, footers, comments and other boilerplate are assigned to separate zones rather than deleted.
A container covers only the blocks in its own zone, so an article keeps its text even when a form
or a misleadingly named wrapper encloses the whole page. Link lists and comment threads with no
identifying name are detected by their structure when they close, and are dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from operator import sub
from typing import NamedTuple

# Matches one HTML token. Every branch consumes what it scans, so malformed markup takes linear time.
_TOKEN_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"(&#)0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("html body main article section div table td center".split())
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog search".split())
_SKIPPED_TAGS = set(
    "title script style template noscript svg canvas iframe object audio video "
    "button select textarea datalist".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | set(
        "p hgroup ul ol li dl dt dd blockquote pre address figure figcaption "
        "caption thead tbody tfoot tr th details summary fieldset legend br hr".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"tr", "td", "th"},
}

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer contentinfo sidebar aside complementary widget related "
    "recommended share sharing social notice cookie cookies consent gdpr popup modal dialog "
    "alert alertdialog newsletter subscribe signup login ad ads advert adverts advertisement "
    "advertising adsbygoogle sponsor sponsored promo comment comments reply replies respond "
    "disqus".split()
)
# A keyword may have a location prefix or a layout suffix, as in "sitenav" or "commentlist".
_BOILERPLATE_COMPOUND_PATTERN = re.compile(
    "(?:site|page|main|sub|top|bottom|side|left|right|user|reader)?"
    f"({'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:bar|box|list|area|block|wrap|wrapper|section|container|slot|links|form|panel|thread)?"
)
# Tags and keywords that indicate main content, and their container score multipliers.
_ARTICLE_WORDS = {"article", "articlebody", "post", "entry", "story"}
_CONTENT_WORD_WEIGHTS = dict.fromkeys(_ARTICLE_WORDS, 1.75) | dict.fromkeys(
    ["content", "main"], 1.3
)
# Class names that describe the page's state or topic, not the element.
_IGNORED_NAME_PATTERN = re.compile(
    r"(has|with|without|no|is|js|tag|category|author)[-_]"
    r"|(comments|ads|sharing)[-_](open|closed|enabled|disabled|on|off)$",
    re.I,
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ (comments?|responses?|replies)|(reader |user )?comments( ?\(\d+\))?"
    r"|leave a (comment|reply)):?",
    re.I,
)
_FROM_FIRST_DIGIT_PATTERN = re.compile(r"\d.*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_MAX_PATH_DEPTH = 8
# Fraction of a container's text weight that propagates to its parent container.
_DECAY = 0.6
# Score multipliers for a container that has the page's headline, or is inside boilerplate.
_IF_HEADED, _IF_IN_FURNITURE = 1.75, 0.02
# Minimum link count and link density to classify a list or container as a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Maximum length of the byline (name or date) that starts a post, then the minimum post count and
# fraction of text in posts to classify a list or container after the article as a comment thread.
_LONGEST_BYLINE = 60
_THREAD_POSTS = 2
_THREAD_POST_SHARE = 0.8


class _PageStats(NamedTuple):
    """Running totals for a page. Character and link counts exclude boilerplate."""

    blocks: int = 0
    containers: int = 0
    characters: int = 0
    linked_characters: int = 0
    links: int = 0


@dataclass(slots=True)
class _Element:
    """An open HTML element. Fields from ``steps`` onward apply only to containers."""

    tag: str
    zone: int = 0
    is_unread: bool = False
    totals_before: _PageStats = _PageStats()
    outer_weight_before: float = 0.0
    # The enclosing article, unless boilerplate other than a header lies in between.
    article: "_Element | None" = None
    follows_article: bool = False
    posts: int = 0
    post_characters: int = 0
    steps: tuple[str, ...] = ()
    depth: int = 0
    factor: float = 1.0
    weight: float = 0.0
    headline: int = 0
    children: dict[str, dict] = field(default_factory=dict)

    @property
    def owns_headline(self) -> bool:
        """Whether this container has a headline and substantially more text than the headline.

        The headline is attributed to the innermost such container.
        """
        return 0 < 3 * self.headline <= self.weight


def outline(html: str) -> tuple[list[tuple], list[tuple]]:
    """Return blocks (zone, text) in page order and containers (path, score, zone, first, count)."""
    parser = _PageParser()
    for _, is_end_tag, tag, attributes, text in _TOKEN_PATTERN.findall(html):
        if text:
            parser.add_text(
                unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"\1\2", text))
                if "&" in text
                else text
            )
        elif tag and not is_end_tag:
            parser.start_tag(tag.lower(), attributes)
        if is_end_tag or attributes[-2:] in ("/", " /", '"/', "'/"):
            parser.end_tag(tag.lower())
    parser.close()
    return parser.blocks, parser.containers


class _PageParser:
    """Incremental parser that builds a page's blocks and containers from HTML tokens."""

    def __init__(self):
        self.blocks, self.containers = [], []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._open_containers = self._open[:]
        self._pending = []
        self._headings = set()
        self._has_article = False
        self._zones = self._characters = self._linked_characters = self._links = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a" and self._open_tags[tag]:
            self.end_tag(tag)
        if tag in _VOID_TAGS:
            return
        selectors, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ((), set(), False)
        )
        parent = self._open[-1]
        parent_container = self._open_containers[-1]
        markers = _find_boilerplate_markers(tag, keywords, parent.article)
        is_skipped = (
            tag in _SKIPPED_TAGS
            or is_hidden
            or (bool(markers) and tag not in _BLOCK_TAGS)
        )
        element = _Element(
            tag, parent.zone, parent.is_unread or is_skipped, self._totals()
        )
        element.outer_weight_before, element.follows_article = (
            parent_container.weight,
            self._has_article,
        )
        element.article = parent.article if markers <= {"header"} else None
        if markers:
            element.zone = self._new_zone()
        elif tag == "h1" and element.article:
            element.zone = element.article.zone
        elif tag in _CONTAINER_TAGS:
            element.factor = max(
                _CONTENT_WORD_WEIGHTS.get(keyword, 1) for keyword in (tag, *keywords)
            )
            if tag in ("article", "main") or (
                tag == "div" and keywords & _ARTICLE_WORDS
            ):
                element.article = element
        if tag in _CONTAINER_TAGS:
            self._place(element, selectors)
        self._links += tag == "a" and not element.zone and not element.is_unread
        self._open.append(element)
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._end_block()
        while self._open_tags[tag] and tag not in ("html", "body"):
            # Closing a misnested <b> or <a> must not close the blocks opened inside it.
            innermost = self._open[-1]
            if (
                tag not in _BLOCK_TAGS
                and innermost.tag in _CONTAINER_TAGS
                and not innermost.is_unread
            ):
                break
            if self._end_element() == tag:
                break

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_unread:
            return
        self._pending.append(text)
        text_length = len(text.strip())
        is_link = self._open_tags["a"] > 0
        if not element.zone:
            self._characters += text_length
            self._linked_characters += text_length * is_link
        container = self._open_containers[-1]
        if element.zone != container.zone:
            container = element.article or container
        if element.zone == container.zone:
            container.weight += 0 if is_link else text_length
            container.headline += text_length if self._open_tags["h1"] else 0

    def close(self) -> None:
        self._end_block()
        while self._open:
            self._end_element()

    def _totals(self) -> _PageStats:
        counts = self._characters, self._linked_characters, self._links
        return _PageStats(len(self.blocks), len(self.containers), *counts)

    def _new_zone(self) -> int:
        self._zones += 1
        return self._zones

    def _place(self, container: _Element, selectors: tuple[str, ...]) -> None:
        """Assign a container's DOM path, stripping page-specific numbers from classes and ids.

        Siblings that are unnamed or differ only in those numbers are disambiguated by position.
        """
        parent_container = self._open_containers[-1]
        step = container.tag + "".join(
            sorted(
                {_FROM_FIRST_DIGIT_PATTERN.sub("", selector) for selector in selectors}
            )
        )
        if container.tag not in ("section", "article"):
            variants = parent_container.children.setdefault(step, {})
            position = variants.setdefault(
                selectors or len(variants), len(variants) + 1
            )
            step += f"[{position}]" if position > 1 else ""
        container.steps, container.depth = (*parent_container.steps, step)[
            -_MAX_PATH_DEPTH:
        ], parent_container.depth + 1
        self._open_containers.append(container)

    def _end_implied(self, tag: str) -> None:
        """Flush the current text block and close the elements that this start tag implicitly ends."""
        if self._open[-1].is_unread and self._open[-1].tag not in ("p", tag):
            return
        self._end_block()
        while (
            self._open_tags["p"]
            and not self._open[-1].is_unread
            or self._open[-1].tag == "p"
        ):
            self._end_element()
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()

    def _end_block(self) -> None:
        if self._pending and not self._open[-1].is_unread:
            if text := " ".join("".join(self._pending).split()):
                if self._open[-1].tag in _HEADING_TAGS:
                    self._headings.add(text)
                self.blocks.append((self._open[-1].zone, text))
            self._pending.clear()

    def _end_element(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in ("ul", "ol", "li", "div", "td", "section", "article"):
            self._judge_shape(
                element, _PageStats(*map(sub, self._totals(), element.totals_before))
            )
        if element is self._open_containers[-1]:
            self._end_container(self._open_containers.pop())
        return element.tag

    def _judge_shape(self, element: _Element, stats: _PageStats) -> None:
        """Drop a menu or comment thread, or add a post to its parent element's counts."""
        if element.zone or not stats.blocks:
            return
        _, first_block = self.blocks[element.totals_before.blocks]
        heading = first_block if first_block in self._headings else None
        if _is_menu(element, stats) or _is_comment_thread(element, stats, heading):
            self._leave_out(element)
        elif stats.blocks > 1 and not heading and _is_byline(first_block):
            self._open[-1].posts += 1
            self._open[-1].post_characters += stats.characters

    def _leave_out(self, element: _Element) -> None:
        num_blocks, num_containers, *counts = element.totals_before
        del self.blocks[num_blocks:], self.containers[num_containers:]
        self._characters, self._linked_characters, self._links = counts
        self._open_containers[-1].weight = element.outer_weight_before
        element.weight = 0

    def _end_container(self, container: _Element) -> None:
        if (
            self._open_containers
            and (parent_container := self._open_containers[-1]).zone == container.zone
        ):
            parent_container.weight += _DECAY * container.weight
            if not container.owns_headline:
                parent_container.headline += container.headline
        self._has_article |= container.owns_headline and not container.zone
        if container.is_unread or (container.zone and container.factor == 1):
            return
        score = (
            container.weight
            * container.factor
            * (_IF_IN_FURNITURE if container.zone else 1)
        )
        if container.headline and container.tag not in ("", "html", "body"):
            score *= _IF_HEADED
        path = f"{container.depth}:{'>'.join(container.steps)}"
        start_index = container.totals_before.blocks
        self.containers.append(
            (path, score, container.zone, start_index, len(self.blocks) - start_index)
        )


def _find_boilerplate_markers(
    tag: str, keywords: set[str], article: _Element | None
) -> set[str]:
    """Return an element's boilerplate markers. In HTML, a nested article denotes a comment."""
    if tag == "article" and article and article.tag == tag and article.owns_headline:
        return {"comment"}
    if tag in ("html", "body", "main"):
        return set()
    markers = {
        match[1]
        for match in map(_BOILERPLATE_COMPOUND_PATTERN.fullmatch, keywords)
        if match
    }
    return (
        markers - {"header"}
        if tag in _HEADING_TAGS
        else markers | ({tag} & _BOILERPLATE_TAGS)
    )


def _is_menu(element: _Element, stats: _PageStats) -> bool:
    return (
        element.tag in ("ul", "ol", "div", "td")
        and stats.links >= _MENU_LINKS
        and stats.linked_characters >= _MENU_LINK_SHARE * stats.characters
    )


def _is_comment_thread(
    element: _Element, stats: _PageStats, heading: str | None
) -> bool:
    if element.headline:
        return False
    return bool(heading and _COMMENT_HEADING_PATTERN.fullmatch(heading)) or (
        element.follows_article
        and element.posts >= _THREAD_POSTS
        and element.post_characters >= _THREAD_POST_SHARE * stats.characters
    )


def _is_byline(block: str) -> bool:
    return len(block) <= _LONGEST_BYLINE and block[-1] not in ".?!"


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], set[str], bool]:
    """Return an element's class and id selectors, its keywords, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    selectors = [f".{name}" for name in attrs.get("class", "").split()]
    selectors += [f"#{name}" for name in attrs.get("id", "").split()]
    selectors = [name for name in selectors if not _IGNORED_NAME_PATTERN.match(name, 1)]
    keyword_text = " ".join(
        [*selectors, attrs.get("role", ""), attrs.get("itemprop", "")]
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    keywords = _NAME_WORD_PATTERN.findall(f"{keyword_text} {keyword_text.lower()}")
    return tuple(selectors), set(map(str.lower, keywords)), is_hidden
