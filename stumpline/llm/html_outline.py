"""Parse a web page into nested containers and text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby

# Matches comments, non-content elements, regular tags (capturing slash, name and attributes), and declarations.
MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?:[\s/][^>]*)?>|\Z)"
    r"|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?"
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|hidden|style", re.IGNORECASE
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
LIST_TAGS = frozenset("dl ol ul".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | LIST_TAGS).union(
    "address aside blockquote caption dd details dialog dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header "
    "hgroup hr legend li menu nav p pre summary table tbody tfoot th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in class names, ids and roles that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe topbar header".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# State or topic modifier classes, and numeric ids that vary between pages.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|js|no|with|tag|category|author|status|format)[-_]"
)
NUMERIC_ID_PATTERN = re.compile(r"(?<=[-_])\d{2,}|\d{3,}")

# Fraction of a container's text score that propagates to its enclosing container.
SCORE_PROPAGATION_FACTOR = 0.6
TAG_BONUS = {"article": 3.0, "main": 1.5}
NAME_BONUS = 1.25
# Score multiplier for a container that holds both the headline and paragraphs.
HEADLINE_BONUS = 2.0
# A list or container with multiple links and at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.8
STEP_SEPARATOR = " "


@dataclass(eq=False)
class Element:
    """An HTML element and its text statistics.

    `step` is its path segment (the tag plus stable class names), `container` is the nearest enclosing container, and
    `is_furniture` marks boilerplate.
    """

    tag: str
    step: str
    parent: Element | None = None
    container: Element | None = None
    is_furniture: bool = False
    bonus: float = 1.0
    named_as_content: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: float = 0.0

    @property
    def score(self) -> float:
        return self.prose * self.bonus * (NAME_BONUS if self.named_as_content else 1)

    @property
    def path(self) -> str:
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.container
        return STEP_SEPARATOR.join(reversed(steps))


class Outline:
    """A parsed page: its elements in document order, and its text runs as (block number, element, text) tuples."""

    def __init__(self, html: str):
        self._root = Element("body", "body")
        self._elements, self._open = [self._root], [self._root]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[int, Element, str]] = []
        self._read(html)
        self._containers = self._score_containers()

    def best_container(self) -> Element | None:
        """Return the highest-scoring container or its enclosing `article`, or None if the page has no prose."""
        best = ancestor = max(self._containers, key=lambda container: container.score)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.container
        return (ancestor or best) if best.score > 0 else None

    def containers_at(self, path: str) -> list[Element]:
        """Return all containers matching `path`, or only the highest-scoring one if the last step is a bare tag."""
        steps = path.split(STEP_SEPARATOR)
        depths = {None: 0}
        for container in self._containers:
            depth = depths.get(container.container, len(steps))
            if depth < len(steps) and steps[depth] == container.step:
                depths[container] = depth + 1
        matches = [
            container for container, depth in depths.items() if depth == len(steps)
        ]
        return (
            matches
            if "." in steps[-1]
            else sorted(matches, key=lambda container: -container.score)[:1]
        )

    def blocks(self, containers: list[Element]) -> list[str]:
        """Return the text of each block in `containers`, excluding nested boilerplate."""
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
        runs = (run for run in self._runs if run[1] in included)
        block_texts = (
            "".join(unescape(run[2]) for run in block)
            for _, block in groupby(runs, lambda run: run[0])
        )
        return [" ".join(words) for text in block_texts if (words := text.split())]

    def _read(self, html: str) -> None:
        tokens = MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        block_number = 0
        self._add_text(block_number, tokens[0])
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if tag:
                tag = tag.lower()
                block_number += tag in BLOCK_TAGS or tag == "br"
                if slash:
                    self._close(tag)
                elif tag not in ("html", "head", "body"):
                    self._start(tag, attributes)
            if text:
                self._add_text(block_number, text)

    def _add_text(self, block_number: int, text: str) -> None:
        element = self._open[-1]
        char_count = len(text.strip())
        self._runs.append((block_number, element, text))
        element.chars += char_count
        if self._open_tags["a"]:
            element.link_chars += char_count
        else:
            element.prose += char_count

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].tag)
        if tag in VOID_TAGS or (tag in BOILERPLATE_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        container = (
            parent
            if parent.tag in CONTAINER_TAGS or parent is self._root
            else parent.container
        )
        element = Element(
            tag,
            tag,
            parent,
            container,
            tag in BOILERPLATE_TAGS,
            TAG_BONUS.get(tag, 1.0),
            links=tag == "a",
        )
        if attributes and RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            _apply_attributes(element, attributes)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _score_containers(self) -> list[Element]:
        """Aggregate text statistics bottom-up and return the containers outside any boilerplate.

        A container that encloses the page's `main`, or an article, form or content-named element holding the headline,
        is treated as a layout wrapper even if its name suggests boilerplate.
        """
        headline_containers, paragraph_containers = (
            {el.container for el in self._elements if el.tag == tag}
            for tag in ("h1", "p")
        )
        for container in headline_containers & paragraph_containers - {self._root}:
            container.bonus *= HEADLINE_BONUS
        has_headline, has_main = set(), set()
        for element in reversed(self._elements[1:]):
            tag, parent = element.tag, element.parent
            if tag == "h1" or element in has_headline:
                has_headline.add(parent)
            may_be_article = tag in ("article", "form") or (
                element.named_as_content and not element.is_furniture
            )
            if (
                tag == "main"
                or element in has_main
                or (may_be_article and element in has_headline)
            ):
                has_main.add(parent)
                element.is_furniture &= tag not in CONTAINER_TAGS
            elif element.links > 1 and (tag in LIST_TAGS or tag in CONTAINER_TAGS):
                element.is_furniture |= (
                    element.link_chars >= MENU_LINK_DENSITY * element.chars
                )
            if not element.is_furniture:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.prose += element.prose * (
                    SCORE_PROPAGATION_FACTOR if tag in CONTAINER_TAGS else 1
                )
        content_elements = {self._root: None}
        for element in self._elements:
            if element.parent in content_elements and not element.is_furniture:
                content_elements[element] = None
        return [
            element
            for element in content_elements
            if element.tag in CONTAINER_TAGS or element is self._root
        ]


def _apply_attributes(element: Element, attributes: str) -> None:
    values = {
        name: "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not MODIFIER_CLASS_PATTERN.search(name)
    ]
    id_tokens = values.get("id", "").split()
    element.step = ".".join(
        [
            element.tag,
            *sorted(
                {NUMERIC_ID_PATTERN.sub("0", name) for name in classes or id_tokens}
            ),
        ]
    )
    # Ignore heading ids, which usually just repeat the heading text.
    names = [
        *classes,
        values.get("role", ""),
        *(() if re.fullmatch("h[1-6]", element.tag) else id_tokens),
    ]
    words = set(re.findall("[a-z]+", " ".join(names)))
    is_hidden = "hidden" in values or re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")
    )
    element.is_furniture |= bool(is_hidden or words & BOILERPLATE_WORDS)
    element.named_as_content = bool(words & CONTENT_WORDS)
