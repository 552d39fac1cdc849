"""Main text of web pages by tag-path ratios.

Every block of text hangs on a path of elements from the page's root.  Content
paths carry much text and punctuation per block; menus, notices and comments
carry little.  For each path the text outside links and the punctuation are
aggregated per block and fused into one score.  Scores are then smoothed in page
order: a heading counts as what it heads, and a short paragraph as the long ones
on both its sides.  Paths that score above the spread of the page's scores are
content.

Some markup is evidence beside the ratios.  Menus, footers and the like are
left out.  Forms and elements whose class, id or role names them a menu, advert
or comment are left out unless they hold most of the other running text.  If
most of the running text is inside an ``<article>`` or ``<main>``, only that
text competes, and a smaller score is enough there.
"""

from __future__ import annotations

import re
import statistics
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logweave.llm import tables

#: Spreads of the page's scores that a path must reach, and as many inside a marked article.
THRESHOLD = 1.0
THRESHOLD_IN_ARTICLE = 0.1
#: Blocks on each side that a short one is smoothed with.
NEIGHBOURS = 2

#: Elements whose content is not markup; it ends at their own end tag only.
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that are never article text.
BOILERPLATE_TAGS = RAW_TEXT | {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "template", "svg", "object"}
#: Words that name a class or id and mark menus, adverts, notices and reader comments.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies", "respond", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets",
}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Elements inside a line of text; they neither end a block nor count in a path.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label", "input",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element that ends where one of these begins.
CLOSED_BY = {
    "p": {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}

#: Words that follow such a name without changing it, as in ``comment-list``, and those that tell what a page has or lacks.
PARTS = {"area", "bar", "block", "body", "box", "buttons", "container", "content", "inner", "item", "left", "links", "list", "outer", "right", "section", "text", "top", "wrap", "wrapper"}
LAYOUT_PREFIXES = ("has-", "no-", "with-", "without-", "has_", "no_", "with_")

# A quote opens a quoted value only after "=".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=>/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、！？]")
_HEADING = re.compile("h[1-6]")
#: Text without punctuation counts less as running text the shorter it is than this.
RUNNING_CHARS = 80
#: Text inside an <article> counts this many times when judging whether another element holds the story.
ARTICLE_WEIGHT = 3


class Block(NamedTuple):
    """A block of text: its tags from the root, the same path told apart by element, and its characters outside links."""

    tags: tuple[str, ...]
    path: tuple
    text: str
    plain_chars: int


def _names_boilerplate(name: str) -> bool:
    """Whether a class or id names a menu, advert or the like; in a compound the last word does."""
    if name.startswith(LAYOUT_PREFIXES):
        return False
    words = re.findall(r"[a-z0-9]+", name)
    while len(words) > 1 and (words[-1] in PARTS or words[-1].isdigit()):
        words.pop()
    return bool(words) and words[-1] in BOILERPLATE_WORDS


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "form":
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id") and any(map(_names_boilerplate, value.split())):
            return True
        if name == "role" and value in BOILERPLATE_ROLES or name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def running_chars(text: str) -> float:
    """The length of running text; menu items and other short labels count little."""
    return len(text) * (1 if _PUNCTUATION.search(text) else min(1, len(text) / RUNNING_CHARS))


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of text.

    Boilerplate elements are left out.  Those that only their names or a form
    give away stay if they hold more than half of the running text.
    """
    blocks: list[tuple[Block, list[int]]] = []
    # Open elements with their numbers; those that may be boilerplate carry their index in ``held``, others None.
    stack: list[tuple[str, int, int | None]] = []
    held: list[float] = []
    total, elements = 0.0, 0
    line: list[str] = []
    linked: list[str] = []
    in_link = False

    def end_block() -> None:
        nonlocal total, in_link
        text, links = (_SPACE.sub(" ", unescape("".join(part))).strip() for part in (line, linked))
        line.clear()
        linked.clear()
        in_link = False
        if text and not any(tag in BOILERPLATE_TAGS for tag, _, _ in stack):
            inside = [i for _, _, i in stack if i is not None]
            tags = tuple(tag for tag, _, _ in stack)
            weight = running_chars(text) * (ARTICLE_WEIGHT if "article" in tags else 1)
            total += weight
            for i in inside:
                held[i] += weight
            path = (*(number for _, number, _ in stack[:-1]), *tags[-1:])
            blocks.append((Block(tags, path, text, max(0, len(text) - len(links))), inside))

    at = 0
    while at <= len(html):
        found = _MARKUP.search(html, at)
        line.append(html[at : found.start() if found else len(html)])
        if in_link:
            linked.append(line[-1])
        if not found:
            break
        at = max(found.end(), at + 1)
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if not closing and tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in INLINE and (closing or not _is_boilerplate(tag, attributes) or tag in VOID):
            if tag == "br":
                line.append(" ")
            elif tag == "a":
                in_link = not closing
            if not (closing and any(open_tag == tag for open_tag, _, _ in stack[-1:])):
                continue
        end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
            stack.pop()
        if tag not in VOID:
            marked = _is_boilerplate(tag, attributes)
            elements += 1
            stack.append((tag, elements, len(held) if marked else None))
            held += [0.0] * marked
    end_block()
    # Beside an article, a single short notice is no story, however short the article.
    least = RUNNING_CHARS if any("article" in block.tags for block, _ in blocks) else 0
    return [block for block, inside in blocks if all(2 * held[i] > total and held[i] >= least for i in inside)]


def path_scores(blocks: list[Block]) -> dict[tuple, float]:
    """For each path its text and punctuation per block, fused and smoothed in page order."""
    sums: dict[tuple, list[int]] = {}
    for block in blocks:
        of_path = sums.setdefault(block.path, [0, 0, 0])
        for i, value in enumerate((1, block.plain_chars, len(_PUNCTUATION.findall(block.text)))):
            of_path[i] += value
    fused = {path: chars / n * (1 + marks / n) for path, (n, chars, marks) in sums.items()}
    score = [fused[block.path] for block in blocks]
    for i in range(len(blocks) - 1, -1, -1):
        if blocks[i].tags and _HEADING.fullmatch(blocks[i].tags[-1]):
            score[i] = max(score[i : i + 1 + NEIGHBOURS])
    smooth: dict[tuple, list[float]] = {}
    for i, block in enumerate(blocks):
        sides = (max(side, default=0.0) for side in (score[max(0, i - NEIGHBOURS) : i], score[i + 1 : i + 1 + NEIGHBOURS]))
        smooth.setdefault(block.path, []).append(max(score[i], min(sides)) if block.plain_chars else score[i])
    return {path: statistics.fmean(values) for path, values in smooth.items()}


def content_blocks(blocks: list[Block]) -> list[str]:
    """The texts of the blocks on content paths, in page order."""
    threshold = THRESHOLD
    half = sum(running_chars(block.text) for block in blocks) / 2
    for tag in ("article", "main"):
        marked = [block for block in blocks if tag in block.tags]
        if marked and sum(running_chars(block.text) for block in marked) >= half:
            blocks, threshold = marked, THRESHOLD_IN_ARTICLE
            break
    scores = path_scores(blocks)
    least = threshold * statistics.pstdev(scores[block.path] for block in blocks) if blocks else 0.0
    return [block.text for block in blocks if scores[block.path] >= least and scores[block.path] > 0]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty without one."""
    return "\n".join(content_blocks(text_blocks(html or "")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages``.

    Null and empty pages give empty text, text without any markup is returned
    as one block, and pages cut off in the middle of a tag give what came
    before.  Repeated rows are each extracted, an empty table gives an empty
    result, and further columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(tables.read(spark, tables_dir, "pages"))
