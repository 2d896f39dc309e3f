"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Events from the standard library's HTML parser are split into lines at block boundaries, since pages
rarely have meaningful line breaks. Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and
the ratios are clustered into content and boilerplate. The content region is then aligned with the element
that contains most of it, which keeps an article's short lines and excludes long notices elsewhere on the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardstar.llm.words import sanitize_utf8

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article body center div fieldset html main section td".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS | {"hr"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# An element named "header" is treated as the site header unless it also has one of these keywords.
ARTICLE_NAMES = frozenset("article content entry post section story".split())
# Classes with these prefixes (e.g. "has-sidebar") describe an element's features or topic, not its role.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")

# Headings and labels that introduce comment sections and ads.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments|replies|responses)\W*\d*\W*|(?:1|add a|leave a) (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"(?:advert|advertisement|sponsored|sponsored content):?", re.IGNORECASE
)

# Lines up to this length with no sentence-ending punctuation are labels, such as an author name and date.
MAX_LABEL_CHARS = 60

# As in browsers, elements nested deeper than this are flattened. Their text is kept.
MAX_DEPTH = 256

_FEED_CHUNK_CHARS = 1 << 16
# Skip letters that follow a digit: they belong to generated identifiers and match keywords only by chance.
_NAMES = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]+")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    css_class: str = ""
    named_as_furniture: bool = False
    unread: bool = False
    in_link: bool = False
    holds_title: bool = False
    prose: int = 0
    lines: int = 0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class _Line:
    text: str
    tags: int
    prose: int
    block: _Element

    @property
    def mostly_links(self) -> bool:
        return 2 * self.prose < len(self.text)

    @property
    def is_heading(self) -> bool:
        return self.block.tag in HEADING_TAGS

    @property
    def is_label(self) -> bool:
        return len(self.text) <= MAX_LABEL_CHARS and self.text[-1] not in ".!?。"

    @property
    def is_running_text(self) -> bool:
        """Whether the line is a paragraph, heading, list item or table cell that is not mostly links."""
        is_cell = self.block.tag == "td" and self.block.lines == 1
        return (self.block.tag in TEXT_BLOCK_TAGS or is_cell) and not self.mostly_links


class _LineParser(HTMLParser):
    """Parses HTML into lines. A line's `prose` is the number of characters outside links."""

    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element("html", None)]
        self.lines: list[_Line] = []
        self._pieces: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._block().tag, ()):
                self._close(self._block().tag)
        self._tags += 1
        if tag not in VOID_TAGS and len(self.open) < MAX_DEPTH + (tag in SKIPPED_TAGS):
            self.open.append(
                _create_element(
                    tag, {name: value or "" for name, value in attrs}, self.open[-1]
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self.open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation raises on malformed input."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            line = _Line(
                text,
                max(self._tags, 1),
                max(len(text) - self._linked, 0),
                self._block(),
            )
            is_title = line.block.tag == "h1"
            for element in line.block.lineage():
                element.holds_title |= (is_title := is_title or element.tag == "main")
                element.prose += line.prose
                element.lines += 1
            self.lines.append(line)
            self._tags = 0
        self._pieces, self._linked = [], 0

    def _block(self) -> _Element:
        return next(
            element for element in reversed(self.open) if element.tag in BLOCK_TAGS
        )

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and its open descendants. An unmatched inline end tag closes no block."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if (
                self.open[depth].tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and not self.open[depth].unread
            ):
                return


def main_text(html: Column | str = "html", sigma: float = 1.0) -> Column:
    """Extract a page's article text as a single line, in document order and with whitespace collapsed.

    Null, empty and textless pages return an empty string. Malformed markup is parsed on a best-effort basis,
    and invalid UTF-8 bytes become replacement characters. Ties between regions go to the first on the page.
    `sigma` is the standard deviation of the smoothing kernel, in lines.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page.as_py(), sigma) for page in pages], pa.string()
        )

    return extract(sanitize_utf8(html))


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    parser.end_line()

    candidate_mask = np.array(
        [not _is_boilerplate(line, parser.open[0].prose) for line in parser.lines], bool
    )
    candidate_mask[candidate_mask] = list(
        _outside_comments_and_ads(list(compress(parser.lines, candidate_mask)))
    )
    ratios = (
        np.array([line.prose / line.tags for line in parser.lines]) * candidate_mask
    )
    if not ratios.any():
        return ""
    smoothed = smooth(np.sqrt(ratios), sigma) * (ratios > 0)
    is_content = smoothed >= content_threshold(smoothed)
    lines = [
        line for line, is_candidate in zip(parser.lines, candidate_mask) if is_candidate
    ]
    return " ".join(
        line.text
        for line in _select_article_lines(lines, is_content[candidate_mask].tolist())
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def content_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary, with one centroid fixed at zero to represent pure markup."""
    threshold = values.mean() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _create_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    element = _Element(
        tag, parent, unread=parent.unread or tag in SKIPPED_TAGS, in_link=parent.in_link
    )
    if attributes:
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        tokens = set(
            map(
                str.lower,
                _NAME_PARTS.findall(
                    " ".join(_NAMES.findall(_QUALIFIER.sub("", attr_text)))
                ),
            )
        )
        element.css_class = attributes.get("class", "")
        if tag not in HEADING_TAGS and tag not in ("body", "html", "main"):
            is_site_header = (
                "header" in tokens and tag != "header" and not tokens & ARTICLE_NAMES
            )
            element.named_as_furniture = is_site_header or bool(
                tokens & BOILERPLATE_NAMES
            )
            element.unread |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
        element.in_link |= tag == "a" and "href" in attributes
    return element


def _is_boilerplate(line: _Line, page_prose_chars: int) -> bool:
    """Return whether the line is inside a boilerplate element. Such lines are scored as pure markup.

    Headings in an article's own header are exempt, as are forms and boilerplate-named elements that wrap the page.
    """
    for element in line.block.lineage():
        if element.tag == "header":
            if line.block.tag not in HEADING_TAGS or all(
                e.tag not in ("article", "main") for e in element.lineage()
            ):
                return True
        elif element.tag in BOILERPLATE_TAGS and element.tag != "form":
            return True
        elif element.tag == "form" or element.named_as_furniture:
            if not (
                element.holds_title
                and element.lines > 2
                and 4 * element.prose > page_prose_chars
            ):
                return True
    return False


def _outside_comments_and_ads(lines: list[_Line]) -> Iterator[bool]:
    """Yield whether each line is outside the comment sections and ads identified by their heading or label.

    A comment section must follow body text, and ends with its container or at a heading of equal or higher level.
    An ad consists of its label, plus the container if it is small and starts with that label.
    """
    excluded = None
    heading_level = ""
    seen_body_text = False
    seen_containers = set()
    for line in lines:
        container = _find_container(line)
        if excluded and (
            excluded not in line.block.lineage()
            or (line.is_heading and line.block.tag <= heading_level)
        ):
            excluded = None
        is_ad_label = line.is_label and bool(_ADVERT_LABEL.fullmatch(line.text))
        if (
            not excluded
            and is_ad_label
            and container not in seen_containers
            and container.lines <= 3
        ):
            excluded, heading_level = container, "h1"
        elif not excluded and seen_body_text and line.is_heading and line.is_label:
            if _COMMENTS_HEADING.fullmatch(line.text):
                excluded = next(e for e in container.lineage() if e.lines > 1)
                heading_level = line.block.tag
        seen_containers.add(container)
        seen_body_text |= not (line.is_heading or line.is_label or line.mostly_links)
        yield not (excluded or is_ad_label)


def _find_container(line: _Line) -> _Element:
    """Return the line's nearest container, treating its own single-line `div` or `td` as a paragraph."""
    is_paragraph = line.block.lines == 1 and line.block.tag in ("div", "td")
    return next(
        e
        for e in line.block.lineage()
        if e.tag in CONTAINER_TAGS and not (is_paragraph and e is line.block)
    )


def _find_article_ancestor(element: _Element) -> _Element | None:
    return next((e for e in element.lineage() if e.tag in ("article", "main")), None)


def _select_article_lines(lines: list[_Line], is_content: list[bool]) -> list[_Line]:
    """Return the lines in the region around the container with the highest content score."""
    containers = [_find_container(line) for line in lines]
    content_chars = Counter()
    for line, container in compress(zip(lines, containers), is_content):
        content_chars[container] += line.prose
    title_containers = {
        container
        for line, container in zip(lines, containers)
        if line.block.tag == "h1"
    }

    def score(element: _Element) -> int:
        has_title = element in title_containers or (
            element.parent in title_containers and element.parent.tag != "body"
        )
        return (
            content_chars[element]
            * (4 if has_title else 1)
            * (4 if _find_article_ancestor(element) else 1)
        )

    top_container = max(content_chars, key=score)
    region = _find_article_ancestor(top_container) or top_container

    if region.tag == "article":
        # Nested articles are treated as reader comments.
        indices = [
            i
            for i, line in enumerate(lines)
            if _find_article_ancestor(line.block) is region
        ]
        indices = indices[
            : _find_comment_thread_start([lines[i] for i in indices], top_container)
        ]
    elif region.tag in ("body", "html"):
        prose_indices = [
            i
            for i, line in enumerate(lines)
            if containers[i] is top_container and not line.mostly_links
        ]
        indices = _fill_index_range(
            [
                i
                for i in prose_indices
                if is_content[i] or lines[i].block.tag in TEXT_BLOCK_TAGS
            ]
        )
    else:
        article_containers = _find_article_containers(
            top_container, lines, containers, content_chars
        )
        indices = _fill_index_range(
            [
                i
                for i, container in enumerate(containers)
                if container in article_containers
            ]
        )
        if not top_container.holds_title:
            indices[:0] = _find_title_and_lead(lines, containers, indices[0])

    def is_article_line(index: int) -> bool:
        line, container = lines[index], containers[index]
        if line.mostly_links:
            return line.is_heading or (
                line.block.tag == "p" and container in content_chars
            )
        if (
            line.is_heading
            and index != indices[0]
            and container.lines > 2
            and container.prose == line.prose
        ):
            # Drop headings whose container otherwise has only links.
            return False
        return (
            region.tag == "article"
            or container in content_chars
            or line.block.tag != "div"
        )

    return [lines[i] for i in indices if is_article_line(i)]


def _fill_index_range(indices: list[int]) -> list[int]:
    return list(range(indices[0], indices[-1] + 1)) if indices else []


def _starts_with_byline(lines: list[_Line]) -> bool:
    """Return whether a container's lines start with a byline, which distinguishes a comment from a section."""
    first_line = lines[0]
    return (
        first_line.is_label
        and first_line.block.tag in ("div", "p")
        and not all(line.is_label for line in lines)
    )


def _find_comment_thread_start(lines: list[_Line], top_container: _Element) -> int:
    """Return the start index of a trailing thread of comments with bylines, or `len(lines)` if there is none."""
    start, comments = len(lines), []
    for container, group in groupby(reversed(lines), _find_container):
        group_lines = list(group)[::-1]
        if (
            container is top_container
            or len(group_lines) < container.lines
            or not _starts_with_byline(group_lines)
        ):
            break
        start -= len(group_lines)
        comments.append(container)
    return start if len(comments) > 1 else len(lines)


def _find_title_and_lead(
    lines: list[_Line], containers: list[_Element], body_start: int
) -> list[int]:
    """Return the indices of title and lead lines that precede the body container starting at line `body_start`."""
    ancestors = set(containers[body_start].lineage())
    start = body_start
    while (
        start
        and containers[start - 1] in ancestors
        and lines[start - 1].is_running_text
    ):
        start -= 1
        if lines[start].block.tag == "h1":
            return list(range(start, body_start))
    return [
        i
        for i in range(max(body_start - 3, 0), body_start)
        if lines[i].block.tag == "h1"
    ][-1:]


def _find_article_containers(
    top_container: _Element,
    lines: list[_Line],
    containers: list[_Element],
    content_chars: Counter[_Element],
) -> set[_Element]:
    """Return the top-scoring container, the siblings that continue the article, and their subsections.

    Siblings with the same tag and class are included if they are sections or have a class. Other text-only
    siblings are included if they share the top container's title, or if together they have more content,
    which suggests that the article is fragmented across them.
    """
    container_lines = defaultdict(list)
    for line, container in zip(lines, containers):
        container_lines[container].append(line)
    text_only = {
        e
        for e, group in container_lines.items()
        if all(line.is_running_text for line in group)
        and not _starts_with_byline(group)
    }

    siblings = {
        container
        for container in container_lines
        if container.parent is top_container.parent
    }
    is_matchable = top_container.tag == "section" or top_container.css_class
    selected = {top_container} | {
        e
        for e in siblings
        if is_matchable
        and (e.tag, e.css_class) == (top_container.tag, top_container.css_class)
    }

    candidates = (siblings & text_only & content_chars.keys()) - selected
    has_shared_title = top_container.parent.tag != "body" and any(
        line.block.tag == "h1" for line in container_lines[top_container.parent]
    )
    is_fragmented = not top_container.holds_title and sum(
        content_chars[e] for e in candidates
    ) > sum(content_chars[e] for e in selected)
    if has_shared_title or is_fragmented:
        selected |= candidates

    def is_subsection(element: _Element) -> bool:
        if element.tag == "section" or container_lines[element][0].block.tag in (
            "h2",
            "h3",
        ):
            return not selected.isdisjoint(element.lineage())
        return element.parent in selected and element in content_chars

    return selected | {
        e for e in text_only if len(container_lines[e]) > 1 and is_subsection(e)
    }
