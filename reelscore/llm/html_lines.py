"""Extract candidate main-content lines from an HTML page based on its markup.

Tags and class names are only hints for telling boilerplate, such as menus and ads, from the main
content. An element's share of the page's text can override either classification.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_ELEMENTS = "script|style|title|textarea|noscript|iframe|xmp"
# Elements that start a new line.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
# Elements without content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option p td th tr".split())
# Elements that indicate main content.
LANDMARK_ELEMENTS = frozenset("article h1 main".split())
# Elements, and final words of a class, id or role, that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar sponsor sponsored".split()
)
# Component or position suffixes that may follow a boilerplate word, as in `comment-list` or `ad-top`.
LAYOUT_WORDS = frozenset(
    "area articles author bar block body bottom box buttons container content form header icons "
    "inner item items leaderboard left link links list main message meta mobile modal outer "
    "overlay panel posts primary right secondary section signup slot social stories text thread "
    "title tools top unit widget widgets wrap wrapper".split()
)
# Words in class names that describe a layout or a topic, such as `has-sidebar`.
MODIFIER_WORDS = frozenset("and category has layout no tag with without".split())

# Minimum length, and minimum ratio to the competing text, for text to override the markup hints.
STORY_CHARS, STORY_RATIO = 100, 4

MARKUP_PATTERN = re.compile(
    rf"<({RAW_TEXT_ELEMENTS})(?=[\s/>])[^<>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none"""
)


@dataclass(eq=False)
class _Frame:
    """The page root or a boilerplate element. `size` excludes link-only lines and nested frames."""

    outer: "_Frame | None" = None
    depth: int = 0
    is_form: bool = False
    may_be_layout: bool = False
    size: int = 0
    landmarks: set[str] = field(default_factory=set)

    def has_text_in(self, *landmarks: str) -> bool:
        return self.size > 0 and not self.landmarks.isdisjoint(landmarks)

    def wraps_the_story(self, page: "_Frame") -> bool:
        """Return whether this frame wraps the main content, compared with the rest of `page`."""
        if "main" in self.landmarks or self.size <= page.size:
            return "main" in self.landmarks
        has_heading = "h1" in self.landmarks
        if "article" in self.landmarks:
            has_competing_text = page.size >= STORY_CHARS and not has_heading
            return self.is_form or not (
                has_competing_text or page.has_text_in("article", "main")
            )
        is_candidate = self.is_form or self.may_be_layout or has_heading
        return (
            is_candidate
            and _is_dominant_content(self.size, page.size)
            and not page.has_text_in("article")
        )


class _TextContext(NamedTuple):
    """The location of text in the page. Articles are numbered from 1; 0 means outside any article."""

    frame: _Frame
    in_main: bool = False
    article: int = 0


class _Line(NamedTuple):
    text: str
    place: _TextContext
    is_link: bool
    is_heading: bool


def extract_main_lines(html: str) -> tuple[list[str], bool]:
    """Return candidate main-content lines and whether `<main>` or `<article>` marks them as such.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are
    tolerated. Link-only lines are dropped unless they are marked as main content.
    """
    parser, position = _PageParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            parser.add_tag(tag.lower(), attributes, is_end=bool(slash))
    parser.add_text(html[position:])
    parser.end_line()
    frames = _find_content_frames(parser.page, parser.furniture)
    lines, is_marked = _select_main_region(
        [line for line in parser.lines if line.place.frame in frames]
    )
    return [line.text for line in lines if is_marked or not line.is_link], is_marked


def _is_dominant_content(size: int, competing_size: int) -> bool:
    return size >= max(STORY_CHARS, STORY_RATIO * competing_size)


def _non_link_length(lines: Iterable[_Line]) -> int:
    return sum(len(line.text) for line in lines if not line.is_link)


def _find_content_frames(page: _Frame, boilerplate_frames: list[_Frame]) -> set[_Frame]:
    """Return the page root and the frames that wrap its main content.

    Each accepted frame is merged into `page`, which raises the threshold for later frames.
    """

    def priority_key(frame: _Frame) -> tuple:
        return (
            "main" not in frame.landmarks,
            frame.depth,
            -len(frame.landmarks),
            -frame.size,
        )

    content_frames = {page}
    for frame in sorted(boilerplate_frames, key=priority_key):
        if frame.wraps_the_story(page):
            while frame not in content_frames:
                content_frames.add(frame)
                page.size += frame.size
                page.landmarks |= frame.landmarks
                frame = frame.outer
    return content_frames


def _select_main_region(lines: list[_Line]) -> tuple[list[_Line], bool]:
    """Filter lines to `<main>` and then to articles, unless the main content lies outside them."""
    has_main = any(line.place.in_main for line in lines)
    if has_main:
        main_size = _non_link_length(line for line in lines if line.place.in_main)
        article_sizes = Counter()
        for line in lines:
            if line.place.article and not line.place.in_main:
                article_sizes[line.place.article] += _non_link_length([line])
        dominant_ids = {
            article
            for article, size in article_sizes.items()
            if _is_dominant_content(size, main_size)
        }
        lines = [
            line
            for line in lines
            if line.place.in_main or line.place.article in dominant_ids
        ]

    article_lines = [line for line in lines if line.place.article]
    other_lines = [line for line in lines if not line.place.article]
    # Short unmarked lines are more likely to be template text than main content.
    other_size = _non_link_length(
        line for line in other_lines if has_main or len(line.text) >= STORY_CHARS
    )
    h1_inside, h1_outside = (
        any(line.is_heading for line in group) for group in (article_lines, other_lines)
    )
    if article_lines and (
        _non_link_length(article_lines) >= other_size
        or (h1_inside and not h1_outside and not has_main)
    ):
        return article_lines, True
    return lines, has_main


class _PageParser:
    """Single-pass parser that tracks the stack of open elements and buffers the current line."""

    def __init__(self):
        self.page = _Frame()
        self.furniture: list[_Frame] = []
        self.lines: list[_Line] = []
        self.place = _TextContext(self.page)
        self.is_link = True
        self.n_articles = 0
        self.open_elements = [("", self.place)]
        self.n_open: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []

    def add_text(self, text: str) -> None:
        context = self.open_elements[-1][1]
        if context is not self.place:
            # Skip inline boilerplate, such as a button, without breaking the line.
            if self.parts and context.frame.depth > self.place.frame.depth:
                return
            self.end_line()
            self.place = context
        if self.parts or not text.isspace():
            self.parts.append(text := unescape(text))
            self.is_link &= self.n_open["a"] > 0 or not any(map(str.isalnum, text))

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in BLOCK_ELEMENTS and self.parts:
            self.end_line()
        if is_end:
            self.close(tag)
        elif tag not in VOID_ELEMENTS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            if tag in BLOCK_ELEMENTS:
                self.close("p")
            if tag in OPTIONAL_END_TAG_ELEMENTS and self.open_elements[-1][0] == tag:
                self.close(tag)
            self.open_elements.append((tag, self.enter(tag, attributes.lower())))
            self.n_open[tag] += 1

    def enter(self, tag: str, attributes: str) -> _TextContext:
        """Return the text context inside a newly opened element."""
        context = self.open_elements[-1][1]
        # Ignore classes on the body (page-wide styling) and inside code (syntax highlighting).
        check_attrs = attributes and tag not in ("html", "body")
        check_attrs = check_attrs and not (self.n_open["pre"] or self.n_open["code"])
        boilerplate_names = (
            list(_iter_boilerplate_names(attributes)) if check_attrs else []
        )
        if (
            boilerplate_names
            or tag in BOILERPLATE_ELEMENTS
            or (check_attrs and HIDDEN_ATTRIBUTE_PATTERN.search(attributes))
            or (tag == "header" and not (context.in_main or context.article))
            # Treat a nested article as a comment on its parent.
            or (tag == "article" and context.article)
        ):
            may_be_layout = any(
                words[-1] == "sidebar" and len(words) > 1 for words in boilerplate_names
            )
            frame = _Frame(
                context.frame, context.frame.depth + 1, tag == "form", may_be_layout
            )
            self.furniture.append(frame)
            context = context._replace(frame=frame)
        if tag in LANDMARK_ELEMENTS:
            context.frame.landmarks.add(tag)
        if tag == "article" and not context.article:
            self.n_articles += 1
            return context._replace(article=self.n_articles)
        return context._replace(in_main=True) if tag == "main" else context

    def close(self, tag: str) -> None:
        n_before = self.n_open[tag]
        while n_before and self.n_open[tag] == n_before:
            self.n_open[self.open_elements.pop()[0]] -= 1

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(
                _Line(text, self.place, self.is_link, self.n_open["h1"] > 0)
            )
            self.place.frame.size += 0 if self.is_link else len(text)
        self.parts, self.is_link = [], True


def _iter_boilerplate_names(attributes: str) -> Iterator[list[str]]:
    """Yield the words of each class, id or role that indicates boilerplate.

    Names that merely contain a boilerplate word, such as `share-price`, do not match.
    """
    for name in (
        name
        for value in NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for name in value.split()
    ):
        words = re.findall("[a-z]+", name)
        while words and words[-1] in LAYOUT_WORDS:
            words.pop()
        is_layout = words[-2:] == [
            "content",
            "sidebar",
        ] or not MODIFIER_WORDS.isdisjoint(words)
        if words and words[-1] in BOILERPLATE_WORDS and not is_layout:
            yield words
