"""The main text of a web page, by the distribution of its text over lines.

Markup is stripped so that each block of the page is a line. Parts that name
themselves as something else than content (menus, footers, sidebars, notices,
adverts, forms, reader comments) are left out. If an article or main element
holds the main text, all its other lines are kept. Else lines count by their
text outside links. Over a window that slides along the lines, these lengths
rise sharply where the main text begins and dive for good where it ends; all
lines between are kept, short ones and links too, and of those after the dive
only sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from clickweave.llm.batches import text_slices

# A comment, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*>", re.S)
NAMED = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no text.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select")}
# Elements that aren't part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
# Elements whose names don't tell that they are asides. Site generators name headings, and sections by their id, after what they say.
UNNAMED = {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Words in class, id and role that name a part as something else than content.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|complementary|foot\w*|"
    r"masthead|contentinfo|comments?|respond|discuss\w*|disqus\w*|cookies?|consent|notices?|gdpr|popup|modal|overlay|newsletter|subscribe|"
    r"share|sharing|social|related|recommend\w*|widget|toolbar|pagination|pager|login|signup|search)(?=$|[\s_-])",
    re.I,
)
# Parts of a class or id that tell what a layout has or lacks, not what the element is, such as "has-sidebar" and "ad-free".
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-]\S*|(?<!\S)\S+[_-](?:free|open|closed|enabled|disabled)(?!\S)", re.I)
# Of ASIDE_WORDS, those for parts that can be longer than a short article.
LONG_ASIDE = re.compile(r"(?:^|[\s_-])(?:comments?|respond|discuss\w*|disqus\w*|foot\w*|contentinfo|cookies?|consent|gdpr)(?=$|[\s_-])", re.I)
CONTENT = {"article", "main"}
SPACE = re.compile(r"\s+")
# Lines in the sliding window, and the text in it from which the main text can begin.
WINDOW, SURGE = 3, 40
# How a line ends that can belong to the main text though little text is around it.
SENTENCE_END = re.compile(r"""[.!?…:;。！？][\s"'”’»)\]]*$""")
COPYRIGHT = re.compile(r"©|\(c\)|\bcopyright\b", re.I)


@dataclass(slots=True)
class Part:
    """The page, or an element in it that is an aside, a link or content."""

    above: int  # the part around it; -1 for the page
    aside: bool = False
    certain: bool = False  # an aside by its tag, whatever it holds
    long: bool = False  # named as, or within, an aside that can be longer than the article
    content: bool = False
    link: bool = False
    own: int = 0  # characters in it, but in no part below it


def page_parts(html: str) -> tuple[list[Part], list[tuple[int, str]]]:
    """The page's parts, outer ones first, and its text in order: each piece
    with the number of its part. Where a block begins or ends, the number is
    -1 less the number of elements open around it."""
    parts = [Part(-1)]
    pieces: list[tuple[int, str]] = []
    # Names of the open elements, the innermost part around each, and how many have each name.
    open_tags: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    part = contents = at = 0
    # No tag ends after this place: what follows is text, up to a comment that isn't closed.
    last = html.rfind(">")
    comment = html.find("<!--", last + 1)
    html = html[:comment] if comment >= 0 else html

    def add(some: str) -> None:
        if some:
            pieces.append((part, some))
            parts[part].own += len(some.strip())

    def close() -> str:
        nonlocal part, contents
        name, part = open_tags.pop()
        opened[name] -= 1
        contents -= name in CONTENT
        return name

    while at <= last and (tag := MARKUP.search(html, at)) is not None:
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if name not in INLINE:
            pieces.append((-1 - len(open_tags), ""))
        if name in RAW and not closing:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            continue
        if closing:
            if opened[name]:
                while close() != name:
                    pass
                if name not in INLINE:
                    pieces.append((-1 - len(open_tags), ""))
            continue
        if name == "p":  # a paragraph ends where the next begins
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in INLINE):
                close()
        open_tags.append((name, part))
        opened[name] += 1
        content = name in CONTENT
        certain = (name in ASIDE and name != "form") or (name == "header" and not contents)
        names = ""
        if not certain and tag[3] and name not in UNNAMED:
            names = " ".join(LAYOUT.sub(" ", a or b or c) for kind, a, b, c in NAMED.findall(tag[3]) if name != "section" or kind.lower() != "id" or LONG_ASIDE.search(a or b or c))
        aside = certain or name == "form" or (not content and bool(ASIDE_WORDS.search(names)))
        if aside or content or name == "a":
            long = parts[part].long or bool(LONG_ASIDE.search(names))
            parts.append(Part(part, aside, certain, long, content, name == "a"))
            part = len(parts) - 1
        contents += content
    add(html[at:])
    return parts, pieces


def find_content(parts: list[Part]) -> bool:
    """Whether an article or main element holds the page's main text. Parts
    around the main text are no longer marked as asides, whatever their name:
    a class can tell of a page's layout."""
    # Text with and without links, without that of asides that can be longer than the article.
    sizes = [part.own for part in parts]
    plain = [0 if part.link else part.own for part in parts]
    for at in range(len(parts) - 1, 0, -1):
        part = parts[at]
        if not part.certain and part.long <= parts[part.above].long:
            sizes[part.above] += sizes[at]
            plain[part.above] += plain[at]
    base, found = 0, False
    while True:
        # Parts below the base: whether an aside lies between, and whether anything else than links does.
        hidden, certain, apart = {base: False}, {base: False}, {base: False}
        for at in range(base + 1, len(parts)):
            part = parts[at]
            if part.above in hidden:
                hidden[at] = hidden[part.above] or part.aside
                certain[at] = certain[part.above] or part.certain
                apart[at] = apart[part.above] or part.aside or part.content
        inner = [at for at in hidden if at != base and parts[at].content and sizes[at] and not certain[at]]
        if not inner:
            break
        main = max(inner, key=lambda at: (not parts[at].long, sizes[at]))
        if (hidden[main] or not plain[main]) and sum(parts[at].own for at in apart if not apart[at] and not parts[at].link) >= sizes[main]:
            break
        above = parts[main].above
        while above > base:
            parts[above].aside = False
            above = parts[above].above
        base, found = main, True
        if not any(hidden[at] for at in inner):
            break
    if not found:
        for part, size in zip(parts, plain):
            if part.aside and not part.certain and not part.long and 2 * size > plain[0]:
                part.aside = False
    return found


def page_lines(html: str) -> tuple[list[tuple[str, int, int, int]], bool]:
    """The page's blocks in order, each with its text and how many characters
    of it count as content, how many elements are open around it, and the
    fewest that were since the line before it. Asides are empty lines. If an
    article or main element holds the main text, which the second value tells,
    there are only the lines in such elements."""
    parts, pieces = page_parts(html)
    has_content = find_content(parts)
    asides, links, contents = [False], [False], [False]
    for part in parts[1:]:
        asides.append(asides[part.above] or part.aside)
        links.append(links[part.above] or part.link)
        contents.append(contents[part.above] or part.content)
    lines: list[tuple[str, int, int, int]] = []
    text: list[str] = []
    weight = around = fewest = 0
    aside_seen = False
    for part, some in [*pieces, (-1, "")]:
        if part < 0:
            line = SPACE.sub(" ", unescape("".join(text))).strip() if text else ""
            if line or (aside_seen and not has_content):
                lines.append((line, weight if line else 0, around, fewest))
                fewest = around
            text, weight, aside_seen = [], 0, False
            around = -1 - part
            fewest = min(fewest, around)
        elif asides[part]:
            aside_seen = aside_seen or not some.isspace()
        elif contents[part] or not has_content:
            text.append(some)
            if has_content or not links[part]:
                weight += len(some.strip())
    return lines, has_content


def main_text(html: str | None) -> str:
    """The main text, a line for each block; empty if there is none."""
    lines, has_content = page_lines(html) if html else ([], False)
    weights = [weight for _, weight, _, _ in lines]
    windows = [sum(weights[at : at + WINDOW]) for at in range(len(weights))]
    counted = [at for at, weight in enumerate(weights) if weight]
    if not counted:
        return ""
    # The main text begins with the lines that lead up to the first surge without a gap; a page of few words has none.
    start = next((at for at, window in enumerate(windows) if window >= SURGE), counted[0])
    while start and windows[start - 1]:
        start -= 1
    while not weights[start]:
        start += 1
    end = counted[-1]
    if not has_content:
        # After the last dive, and outside the element around the text, only sentences still belong to it, not the page's small print.
        dive = max((at for at in range(end + 1) if windows[at] >= SURGE and weights[at] >= SURGE / WINDOW), default=end)
        outside = next((at for at in range(dive + 1, end + 1) if lines[at][3] < lines[dive][2]), end + 1)
        while end >= outside and (not weights[end] or COPYRIGHT.search(lines[end][0]) or not SENTENCE_END.search(lines[end][0])):
            end -= 1
    return "\n".join(line[0] for line in lines[start : end + 1] if line[0])


def _extraction(schema: pa.Schema, others: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pages in text_slices(batches, others):
            columns = [*batch.columns[:others], pa.array([main_text(page) for page in pages], pa.string())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def extract_main_text(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The named columns of every page and its main ``text``.

    Every row gives one row. A null or empty page, or one without text, gives
    an empty text. Other columns of ``pages`` are left out.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = pages.select(*columns, html_column)
    schema = StructType([*rows.schema.fields[:-1], StructField("text", StringType())])
    return rows.mapInArrow(_extraction(to_arrow_schema(schema), len(columns)), schema)
