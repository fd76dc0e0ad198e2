"""Main text of web pages by tag-path ratios.

The text nodes of a page are grouped by their path of block tags from the root. Each path's text length and
punctuation per node are smoothed over neighbouring blocks and fused into one score; paths over a share of the
page's best score are content. Paths through navigation, adverts and the like are not, unless a form or an element that
only its class or id marks as such holds the story.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*?/>"
                   r"|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|$)|<!\[CDATA\[.*?\]\]>"
                   r"|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|$)", re.S | re.I)
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
             "thead title tr ul button label".split())
VOID = {"hr"}
#: Elements that part a page, as against those that make up a text.
FRAMES = {"div", "section", "form", "ul", "ol", "table", "center", "address"}
MARKS = re.compile(r"[.,;:!?。、，]")
BOILERPLATE = set("nav footer aside head title button select option menu dialog label".split())
LABEL = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|login|menu|modal|nav\w*|newsletter|"
                   r"notices?|pager|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Classes that make an article element something else; other words in its classes describe the page.
ASIDES = {"comment", "comments", "reply", "related", "promo", "ad", "ads", "sponsored", "teaser"}
#: Open blocks that the start of another one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def blocks(page: str) -> list[tuple[tuple[str, ...], float, int, str, tuple[int, ...]]]:
    """The page's blocks of text in order: path, weight, number of the outermost article or main element (0: none), text,
    and the numbers of the path's elements.

    The weight is 0 for boilerplate. Forms, and elements that only a class or id marks, are boilerplate too, but not
    around the page's longest article or main element; where one holds most of the text, that weighs little instead,
    and its name in the path ends in a question mark.
    """
    out, path, text, at, opened = [], [], [], 0, 0

    def flush() -> None:
        joined = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if joined:
            names = tuple(n for n, *_ in path)
            never = any(x == "never" for _, x, _ in path) or ("header" in names and not {"article", "main"} & set(names[:names.index("header")]))
            if not never:
                out.append((names, [(i, x == "doubtful") for _, x, i in path], joined))

    for m in TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if m[2]:
            if any(n == name for n, *_ in path):
                while path.pop()[0] != name:
                    pass
            continue
        if path and path[-1][0] == "p":
            path.pop()
        while path and path[-1][0] in ENDS.get(name, ()):
            path.pop()
        if name not in VOID:
            labels = " ".join(a or b or c for a, b, c in LABEL.findall(m[4] or "")) if m[4] else ""
            doubtful = name == "form" or bool(labels and name not in ("html", "body", "main") and name != "article" and NOISE.search(labels))
            opened += 1
            path.append((name, "never" if name in BOILERPLATE or (name == "article" and ASIDES & set(labels.lower().split()))
                         else "doubtful" if doubtful else "", opened))
    text.append(page[at:])
    flush()
    held: Counter[int] = Counter()
    stories: dict[int, set[int]] = {}
    for names, elements, t in out:
        for n, (i, _) in enumerate(elements):
            held[i] += len(t)
            if names[n] in ("article", "main") and i not in stories:
                stories[i] = {j for j, _ in elements[:n]}
    around = stories[max(stories, key=lambda i: held[i])] if stories else set()
    most = sum(len(t) for *_, t in out) / 2
    weighed = []
    for names, elements, t in out:
        doubts = [held[i] >= most for i, doubtful in elements if doubtful and i not in around]
        story = next((i for n, (i, _) in zip(names, elements) if n in ("article", "main")), 0)
        names = tuple(f"{n}?" if doubtful and i not in around else n for n, (i, doubtful) in zip(names, elements))
        weighed.append((names, 0.0 if not all(doubts) else 0.01 if doubts else 1.0, story, t, tuple(i for i, _ in elements)))
    return weighed


def around_story(rows: list[tuple[tuple[str, ...], str, tuple[int, ...]]]) -> tuple[int, set[int]]:
    """The innermost element that holds nearly all sentences, and those of its own parts that hold none and are no text elements.

    A menu beside the story can have the same path as the story; it is another element, and it has no sentences.
    """
    sentences = [r for r in rows if len(r[1]) >= 40 and MARKS.search(r[1])] or rows
    held: Counter[int] = Counter()
    for _, t, elements in sentences:
        for i in elements[:-1]:
            held[i] += len(t)
    most = 0.9 * sum(len(t) for _, t, _ in sentences)
    inner = max((i for i, n in held.items() if n >= most), default=0)
    telling = {i for _, _, elements in sentences for i in elements}
    frame = set()
    for names, _, elements in rows:
        at = elements.index(inner) + 1 if inner in elements else 0
        if at < len(elements) and names[at].rstrip("?") in FRAMES and elements[at] not in telling:
            frame.add(elements[at])
    return inner, frame


def main_text(page: str | None, share: float = 0.1) -> str:
    """The content blocks of a page, one a line; empty for a null page or one without content.

    Paths over ``share`` of the best score are content, and so is what lies beside them in the element around their
    sentences, such as headings. What lies outside of that element is not, whatever its path. Text in ``article`` and ``main`` elements counts far more than other text, unless some other
    element's text is longer than each of theirs, as in a story followed by teasers.
    """
    kept = [b for b in blocks(page or "") if b[1]]
    if not kept:
        return ""
    found, weight = [(p, t) for p, _, _, t, _ in kept], {}
    inside, outside = Counter(), Counter()
    for p, w, story, t, _ in kept:
        weight[p] = w
        (inside if story else outside)[story or p[:-1]] += len(t) * w
    other = 1e-6 if inside and max(inside.values()) >= max(outside.values(), default=0) else 1
    totals: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0])
    for p, t in found:
        for i, x in enumerate((1, len(t), 1 + len(MARKS.findall(t)))):
            totals[p][i] += x
    ratio = {p: (chars / n) * (marks / n) for p, (n, chars, marks) in totals.items()}
    raw = [ratio[p] for p, _ in found]
    fused: dict[tuple[str, ...], float] = defaultdict(float)
    for i, (p, _) in enumerate(found):
        near = raw[max(0, i - 1):i + 2]
        fused[p] = max(fused[p], (ratio[p] * sum(near) / len(near)) ** 0.5 * weight[p] * (1 if {"article", "main"} & set(p) else other))
    limit = share * max(fused.values())
    chosen = {p for p, score in fused.items() if score >= limit}
    inner, frame = around_story([(p, t, elements) for p, _, _, t, elements in kept if p in chosen])
    out = []
    for p, _, _, t, elements in kept:
        inside = inner in elements and not frame & set(elements)
        whole = inside and p[elements.index(inner)] not in ("html", "body")
        if whole or (p in chosen and (inside or not inner)) or (p[-1] == "h1" and fused[p] >= limit * 1e-3):
            out.append(t)
    return "\n".join(out)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [main_text(h) for h in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": text, "n_chars": [len(t) for t in text]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
