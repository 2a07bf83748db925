"""Tokenize HTML into a flat list of tag and text tokens, each with one categorical feature."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_PARTS = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN = re.compile(
    r"""\shidden(?:[\s=/]|$)|aria-hidden=["']?true|display:\s*none""", re.I
)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body div footer form header html main nav section".split()
)
_BLOCKS = (
    _HEADINGS
    | _CONTAINERS
    | frozenset(
        "address blockquote caption center dd details dialog dl dt fieldset figcaption figure hgroup "
        "hr li menu ol p pre summary table tbody td tfoot th thead tr ul".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
# Tags, and keywords in class names, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe label menu nav noscript select svg "
    "template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright disqus foot "
    "footer gdpr header legal masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
# Within a longer name, such as "layout sidebar-right", these may only describe the page layout.
_LAYOUT_NAMES = frozenset(
    "foot footer header masthead menu nav navbar navigation side sidebar toolbar topbar "
    "widget".split()
)
_MAIN_NAMES = frozenset("article body content entry main post story text".split())
# An element must exceed this fraction of the page's prose to qualify as the main content.
_MIN_FOCUS_SHARE = 0.15


@dataclass
class Token:
    """An HTML tag, or the text between two tags.

    Attributes:
        tag: The tag name, or the enclosing block's tag name for a text token.
        text: The decoded text, or None for a tag.
        block: Index of the text block containing the token.
        furniture: Whether the markup indicates boilerplate, such as a menu, ad, form or comment.
        link: Whether the token is inside a link.
        size: The word count, or 1 for a tag.
        feature: Lookup key for the token's score, from a small fixed vocabulary.
    """

    tag: str
    text: str | None
    block: int
    furniture: bool
    link: bool
    size: int
    feature: str = ""


@dataclass
class _Part:
    """The page root, or a form or boilerplate-named element that may still wrap the article.

    Attributes:
        first: Index of the opening token.
        mixed: Whether the element also has non-boilerplate names.
        layout: Whether its markup is typical of a page-level layout wrapper.
        articles_around: Number of enclosing article elements.
        own: Counts of "prose" words and "article", "h1" and "main" elements, excluding ``inner``.
        held: The same counts, including ``inner``.
        inner: Direct child parts.
    """

    first: int = -1
    mixed: bool = False
    layout: bool = False
    articles_around: int = 0
    own: Counter = field(default_factory=Counter)
    held: Counter = field(default_factory=Counter)
    inner: list["_Part"] = field(default_factory=list)


@dataclass
class _Element:
    name: str
    block_name: str
    furniture: str
    link: bool
    main: bool
    first: int
    last: int | None = None
    part: _Part | None = None


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML and skipping comments, scripts and styles."""
    reader = _parse_page(page, set())
    if wrapper_indices := _wrappers(reader.parts):
        reader = _parse_page(page, wrapper_indices)
    _assign_token_features(reader.tokens, reader.elements)
    return reader.tokens


def _parse_page(page: str, wrapper_indices: set[int]) -> "_Reader":
    """Parse a page, treating elements whose opening token is in ``wrapper_indices`` as content."""
    reader, position = _Reader(wrapper_indices), 0
    for match in _MARKUP.finditer(page):
        reader.text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            reader.close(match["name"].lower())
        elif match["name"]:
            reader.open(match["name"].lower(), match["attributes"])
    reader.text(page[position:])
    return reader


class _Reader:
    """Tracks the stack of open elements, from which each token inherits its context."""

    def __init__(self, wrapper_indices: set[int]) -> None:
        self.tokens: list[Token] = []
        self.elements: list[_Element] = []
        self.parts = [_Part()]
        self._wrappers = wrapper_indices
        self._open = [_Element("", "", "", False, False, 0, part=self.parts[0])]
        self._open_names, self._block = Counter(), 0

    def text(self, raw_text: str) -> None:
        if raw_text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
            self._add(
                self._open[-1], self._open[-1].block_name, text, len(text.split())
            )

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            return self.text(" ")
        if name in _BLOCKS and self._open_names["p"]:
            self.close("p")
        if name in _ENDED_BY_SIBLING and name in (
            self._open[-1].name,
            self._open[-1].block_name,
        ):
            self.close(name)
        parent = self._open[-1]
        attribute_values = " ".join(_NAME_ATTRIBUTES.findall(attributes))
        keywords = {word.lower() for word in _NAME_PARTS.findall(attribute_values)}
        element = _Element(
            name,
            name if name in _BLOCKS else parent.block_name,
            self._furniture(name, keywords, attributes),
            parent.link or name == "a",
            name == "main" or not _MAIN_NAMES.isdisjoint(keywords),
            len(self.tokens),
        )
        element.part = (
            self._part(name, keywords, attributes)
            if element.furniture
            else self.parts[0]
        )
        if element.part and name in ("article", "h1"):
            element.part.own[name] += 1
        elif element.part and element.main and name in ("div", "main", "section", "td"):
            element.part.own["main"] += 1
        self._block += name in _BLOCKS
        self._add(element, name, None, 1)
        if (
            name not in _VOID
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._open.append(element)
            self._open_names[name] += 1
            self.elements.append(element)

    def close(self, name: str) -> None:
        while self._open_names[name]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            element.last = len(self.tokens)
            if element.name == name:
                self._add(element, name, None, 1)
                break
        self._block += name in _BLOCKS

    def _furniture(self, name: str, keywords: set[str], attributes: str) -> str:
        """Return the reason the element being opened is boilerplate, or "" if it may be content."""
        parent_reason = self._open[-1].furniture
        if name in ("html", "body", "main") or len(self.tokens) in self._wrappers:
            return ""
        # Some sites wrap the whole page in a form, and an article may have a header of its own.
        if name == "article" and parent_reason == "form":
            parent_reason = ""
        if (
            name in _HEADINGS
            and parent_reason == "header"
            and self._open_names["article"]
        ):
            return ""
        if parent_reason or name in _BOILERPLATE_TAGS:
            return parent_reason or name
        return (
            "hidden"
            if _HIDDEN.search(attributes)
            else min(keywords & _BOILERPLATE_NAMES, default="")
        )

    def _part(self, name: str, keywords: set[str], attributes: str) -> _Part | None:
        """Get or create a boilerplate element's part, or return None if it cannot wrap an article."""
        parent_part = self._open[-1].part
        boilerplate_keywords = keywords & _BOILERPLATE_NAMES
        if (
            not parent_part
            or (name in _BOILERPLATE_TAGS and name != "form")
            or _HIDDEN.search(attributes)
        ):
            return None
        if not boilerplate_keywords and name != "form":
            return parent_part
        has_other_keywords = any(keywords - boilerplate_keywords)
        is_layout = boilerplate_keywords <= _LAYOUT_NAMES and (
            has_other_keywords or name == "form"
        )
        part = _Part(
            len(self.tokens), has_other_keywords, is_layout, self._open_names["article"]
        )
        parent_part.inner.append(part)
        self.parts.append(part)
        return part

    def _add(self, element: _Element, tag: str, text: str | None, size: int) -> None:
        is_boilerplate = bool(element.furniture)
        self.tokens.append(
            Token(tag, text, self._block, is_boilerplate, element.link, size)
        )
        if text and element.part and not element.link:
            element.part.own["prose"] += size


def _wrappers(parts: list[_Part]) -> set[int]:
    """Find the opening token indices of the parts that wrap the main article, searching top-down."""
    for part in reversed(parts[1:]):
        part.held = sum((child.held for child in part.inner), part.own)
    wrapper_indices, part, outside_counts = set(), parts[0], parts[0].own
    while candidates := [
        child for child in part.inner if _contains_article(child, outside_counts)
    ]:
        part = max(candidates, key=lambda child: child.held["prose"])
        wrapper_indices.add(part.first)
        outside_counts = outside_counts + part.own
    return wrapper_indices


def _contains_article(part: _Part, outside_counts: Counter) -> bool:
    """Return whether the article is in ``part`` rather than outside all boilerplate."""
    counts = part.held
    if counts["prose"] <= outside_counts["prose"]:
        return False
    dominates_prose = outside_counts["prose"] < _MIN_FOCUS_SHARE * (
        outside_counts["prose"] + counts["prose"]
    )
    has_content_markup = counts["article"] + counts["h1"] + counts["main"] > 0
    if outside_counts["article"] > part.articles_around and not (
        counts["article"] and counts["h1"]
    ):
        return False
    if part.layout:
        return (
            has_content_markup
            or dominates_prose
            or not (outside_counts["h1"] or outside_counts["main"])
        )
    # Comments and notices can be longer than the article itself.
    return (
        dominates_prose
        if counts["h1"]
        else not outside_counts["prose"] and (has_content_markup or part.mixed)
    )


def _find_focus_region(
    tokens: list[Token], elements: list[_Element]
) -> tuple[str, range]:
    """Locate the main content from the page structure and return the heuristic and token range."""
    prose_counts = (
        t.size if t.text and not t.furniture and not t.link else 0 for t in tokens
    )
    prefix_sums = [0, *accumulate(prose_counts)]
    spans = [
        (e, range(e.first, len(tokens) if e.last is None else e.last)) for e in elements
    ]
    candidates = [
        (element, span)
        for element, span in spans
        if prefix_sums[span.stop] - prefix_sums[span.start]
        > _MIN_FOCUS_SHARE * prefix_sums[-1]
        and element.name in ("article", "div", "main", "section", "td")
    ]
    if article_spans := [
        span for element, span in candidates if element.name == "article"
    ]:
        return "article", range(
            article_spans[0].start, max(span.stop for span in article_spans)
        )
    title_indices = [e.first for e in elements if e.name == "h1" and not e.furniture]
    if titled_spans := [
        span for _, span in candidates if title_indices and title_indices[0] in span
    ]:
        return "titled", titled_spans[-1]
    if main_spans := [span for element, span in candidates if element.main]:
        return "main", main_spans[0]
    return "plain", range(len(tokens))


def _assign_token_features(tokens: list[Token], elements: list[_Element]) -> None:
    focus_type, focus_span = _find_focus_region(tokens, elements)
    word_counts = Counter()
    link_word_counts = Counter()
    for token in tokens:
        if token.text:
            word_counts[token.block] += token.size
            link_word_counts[token.block] += token.size * token.link
    for index, token in enumerate(tokens):
        region = focus_type if index in focus_span else "beside"
        block_size = word_counts[token.block]
        if token.furniture:
            category = "furniture"
        elif 2 * link_word_counts[token.block] > block_size:
            category = "links"
        elif token.tag in _HEADINGS:
            category = "title" if token.tag == "h1" else "heading"
        elif token.text is None and token.tag in _BLOCKS:
            category = "box" if token.tag in _CONTAINERS else "block"
        elif token.text is None:
            category = "inline"
        else:
            length_bucket = (
                "short" if block_size < 8 else "medium" if block_size < 25 else "long"
            )
            category = (
                f"{length_bucket} {'loose' if token.tag in _CONTAINERS else 'block'}"
            )
        token.feature = f"{'tag' if token.text is None else 'word'}/{region}/{category}"
