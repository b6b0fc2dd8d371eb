"""Main text of web pages by wrapper induction.

Pages of one host come from one template. The element trees of such pages
are aligned by simple tree matching: an element whose text stays the same
from page to page, or among pages of one layout, belongs to the template, one
whose text varies is a slot filled with content. Where pages don't mark their
article, it is the slot that holds most of the varying text. Slots that name
their purpose, such as menus, adverts or comments, are left out as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.words import lean

# Pages aligned with each other, and what makes text part of their template:
# so many other pages, and the share of them that has the same text.
GROUP_PAGES = 32
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.9
# Pages that share so much of their text are copies and count as one.
COPY_SHARE = 0.8
# Pages have one layout if they share so many of its parts.
LAYOUT_SHARE = 0.9
# A section that holds so much of a layout's varying text is the article's slot.
# A page follows its layout if at least half of its own such text lies there.
SLOT_SHARE = 0.8
# Hosts with more than this share of all pages are spread over many tasks. There
# can't be more of them than its inverse, so that their list is small.
LARGE_HOST = 1 / 10_000

# Elements that hold no article text, and words that say so in class, id or role.
OTHER_ELEMENTS = frozenset("head title script style noscript template nav header footer aside form button select textarea dialog iframe object svg math canvas audio video menu".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that start a new block of text; all others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that divide a page; the others also occur inside its text.
SECTIONS = frozenset("article aside body center div footer form header html main nav section".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second kind ends where one of the first kind starts.
ENDED_BY = {
    **dict.fromkeys(BLOCKS - {"td", "th", "tr", "li", "dd", "dt", "option"}, frozenset(["p"])),
    "li": frozenset(["li", "p"]),
    "dd": frozenset(["dd", "dt", "p"]),
    "dt": frozenset(["dd", "dt", "p"]),
    "td": frozenset(["td", "th", "p"]),
    "th": frozenset(["td", "th", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]),
    "option": frozenset(["option"]),
}
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|iframe|noscript)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text>[^<]++|<)""",
    re.X | re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


# Elements that hold the article, so that no word in their own names counts.
HOLDERS = frozenset(["html", "body", "main", "article"])


@lru_cache(10_000)
def names_other(words: str) -> bool:
    """Whether a class, id or role is a listed word, or made of nothing but such words."""
    return any(parts and OTHER_WORDS.issuperset(parts) for parts in (re.findall("[a-z]+", name) for name in words.split()))


class Element:
    """A block-level element; inline ones are dissolved into its text.

    ``other`` marks what is no article text, ``main`` what lies in the
    element that holds the article. ``named`` is the place in the page of an
    element that is marked for its names alone.
    """

    __slots__ = ("children", "label", "main", "named", "other", "tag", "text")

    def __init__(self, tag: str, words: str, parent: Element | None, named: int | None = None) -> None:
        self.tag, self.label, self.children, self.text = tag, f"{tag} {words}", [], ""
        self.named, self.other = named, tag in OTHER_ELEMENTS or named is not None
        self.main = tag in ("article", "main") or "main" in words.split()
        if parent:
            self.other, self.main = self.other or parent.other, self.main or parent.main
            parent.children.append(self)


def parse(html: str, unnamed: frozenset[int] = frozenset()) -> tuple[Element, list[tuple[Element, str]]]:
    """The elements of a page, however badly it is formed, and its blocks of text.

    Names don't count for elements at the places ``unnamed``. If names would
    leave out every article of a page, or every main element, the page is
    parsed again without the names around them.
    """
    root = Element("", "", None)
    stack, blocks, line = [root], [], []
    around: dict[str, list[set[int]]] = {"article": [], "main": []}

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append((stack[-1], text))
            stack[-1].text += f"{text}\n"
        line.clear()

    for token in _TOKEN.finditer(html):
        if text := token["text"]:
            if not stack[-1].other:
                line.append(text if "&" not in text else unescape(text))
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if any(e.tag == tag for e in stack):
                if tag in BLOCKS:
                    end_block()
                while stack.pop().tag != tag:
                    pass
            continue
        if tag == "br":
            line.append(" ")
        if tag in VOID and tag != "hr":
            continue
        words = " ".join(v.strip("\"'").lower() for _, v in _ATTRIBUTE.findall(token["attributes"])) if token["attributes"] else ""
        if tag in BLOCKS:
            while stack[-1].tag in ENDED_BY[tag]:
                end_block()
                stack.pop()
            end_block()
        named = token.start() if tag not in HOLDERS and token.start() not in unnamed and names_other(words) else None
        if tag not in BLOCKS and tag not in OTHER_ELEMENTS and named is None:
            continue
        if tag in around and not any(e.tag in OTHER_ELEMENTS for e in stack):
            around[tag].append({e.named for e in stack if e.named is not None})
        if tag != "hr":
            stack.append(Element(tag, words, stack[-1], named))
    end_block()
    hiding = frozenset().union(*(place for places in around.values() if all(places) for place in places))
    return parse(html, unnamed | hiding) if hiding else (root, blocks)


def match(a: Element, b: Element) -> Iterator[tuple[Element, Element]]:
    """Pairs of elements that correspond, by simple tree matching.

    Children keep their order. Equal labels at either end of two lists are
    paired at once; the rest is paired so that most elements correspond.
    """
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        yield a, b
        x, y = a.children, b.children
        head = tail = 0
        while head < min(len(x), len(y)) and x[head].label == y[head].label:
            head += 1
        while tail < min(len(x), len(y)) - head and x[-1 - tail].label == y[-1 - tail].label:
            tail += 1
        todo += zip(x[:head], y[:head])
        todo += zip(x[len(x) - tail :], y[len(y) - tail :])
        todo += _best_pairs(x[head : len(x) - tail], y[head : len(y) - tail])


def _best_pairs(x: list[Element], y: list[Element]) -> Iterator[tuple[Element, Element]]:
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, p in enumerate(x):
        for j, q in enumerate(y):
            best[i + 1][j + 1] = best[i][j] + 1 if p.label == q.label else max(best[i][j + 1], best[i + 1][j])
    i, j = len(x), len(y)
    while i and j:
        if x[i - 1].label == y[j - 1].label:
            i, j = i - 1, j - 1
            yield x[i], y[j]
        elif best[i - 1][j] >= best[i][j - 1]:
            i -= 1
        else:
            j -= 1


def different_pages(parsed: list[tuple[Element, list[tuple[Element, str]]]]) -> list[Element]:
    """Pages without near copies of earlier ones, whose articles would look like a template."""
    kept: list[tuple[Element, set[str], int]] = []
    for page, blocks in parsed:
        texts = {text for _, text in blocks}
        size = sum(map(len, texts))
        for _, others, other_size in kept:
            if min(size, other_size) >= COPY_SHARE * max(size, other_size):
                shared = sum(map(len, texts & others))
                if shared >= COPY_SHARE * (size + other_size - shared):
                    break
        else:
            kept.append((page, texts, size))
    return [page for page, *_ in kept]


def layout_parts(page: Element) -> set[str]:
    """Where a page's sections and named elements lie, without numbers in their names."""
    parts, todo = set(), [page]
    while todo:
        parent = todo.pop()
        for child in parent.children:
            if child.tag in SECTIONS or not child.label.endswith(" "):
                parts.add(f"{parent.label}>{child.label}")
            if child.children:
                todo.append(child)
    return {re.sub("[0-9]+", "", part) for part in parts}


def by_layout(parsed: list[tuple[Element, list[tuple[Element, str]]]]) -> list[list[tuple[Element, list[tuple[Element, str]]]]]:
    """Pages that are built alike, each with the first such page."""
    layouts: list[tuple[set[str], list]] = []
    for page in parsed:
        parts = layout_parts(page[0])
        for others, pages in layouts:
            if len(parts & others) >= LAYOUT_SHARE * len(parts | others):
                pages.append(page)
                break
        else:
            layouts.append((parts, [page]))
    return [pages for _, pages in layouts]


def template_elements(parsed: list[tuple[Element, list[tuple[Element, str]]]]) -> set[int]:
    """Identities of the elements whose text is the same on nearly all of these pages."""
    different = different_pages(parsed)
    if len(different) <= TEMPLATE_PAGES:
        return set()
    first, *rest = different
    same = Counter(id(a) for page in rest for a, b in match(first, page) if a.text and a.text == b.text)
    template = {a for a, n in same.items() if n >= TEMPLATE_SHARE * len(rest)}
    return {id(b) for page, _ in parsed for a, b in match(first, page) if id(a) in template and a.text == b.text} if template else set()


def varying_sizes(page: Element, fixed: set[int]) -> dict[int, int]:
    """Characters outside the template in each element and all it contains."""
    order = [page]
    for element in order:
        order += element.children
    sizes: dict[int, int] = {}
    for element in reversed(order):
        own = 0 if id(element) in fixed else len(element.text)
        sizes[id(element)] = own + sum(sizes[id(child)] for child in element.children)
    return sizes


def article_slots(parsed: list[tuple[Element, list[tuple[Element, str]]]], fixed: set[int]) -> set[int]:
    """Identities of all elements in the article's slot, for pages of one layout.

    From the root down, the slot is the first section that holds nearly all of
    the varying text, but not all of it. There may be none.
    """
    different = different_pages(parsed)
    if len(different) <= TEMPLATE_PAGES:
        return set()
    first, weights = different[0], Counter()
    sizes = {id(page): varying_sizes(page, fixed) for page, _ in parsed}
    for page in different:
        for a, b in match(first, page):
            weights[id(a)] += sizes[id(page)][id(b)]
    slot, outer = first, None
    while slot is not None and (outer is None or weights[id(slot)] == weights[id(outer)]):
        outer = slot
        slot = max((c for c in outer.children if c.tag in SECTIONS), key=lambda c: weights[id(c)], default=None)
    if slot is None or weights[id(slot)] < SLOT_SHARE * weights[id(outer)]:
        return set()
    found = []
    for page, _ in parsed:
        size = sizes[id(page)]
        found += [b for a, b in match(first, page) if a is slot and 2 * size[id(b)] >= size[id(page)]]
    for element in found:
        found += element.children
    return set(map(id, found))


def main_texts(pages: list[str]) -> list[str]:
    """The article of each page of a host, one block a line.

    Constant text inside an element that is marked as the article, such as a
    standing heading, is part of it.
    """
    parsed = [parse(page) for page in pages]
    fixed = template_elements(parsed)
    # What is constant in one layout only doesn't stand out among all pages.
    if len(layouts := by_layout(parsed)) > 1:
        fixed = fixed.union(*map(template_elements, layouts))
    unmarked = [pages for pages in layouts if not all(any(e.main for e, _ in blocks) for _, blocks in pages)]
    held = set().union(*(article_slots(pages, fixed) for pages in unmarked))
    out = []
    for _, blocks in parsed:
        slots = [(e, text) for e, text in blocks if not e.other and (e.main or id(e) not in fixed)]
        inside = [text for e, text in slots if e.main] or [text for e, text in slots if id(e) in held]
        out.append("\n".join(inside or [text for _, text in slots]))
    return out


def _extractor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract(rows: list[tuple]) -> pa.RecordBatch:
        texts = main_texts([html or "" for *_, html in rows])
        return pa.RecordBatch.from_arrays([pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.string()), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("peers", "group", "id", "url", "html"))):
            if rows and row[:2] != rows[-1][:2]:
                yield extract(rows)
                rows = []
            rows.append(row)
            # What stays is enough for a group, so that the last one isn't short.
            if len(rows) == 2 * GROUP_PAGES:
                yield extract(rows[:GROUP_PAGES])
                rows = rows[GROUP_PAGES:]
    if rows:
        yield extract(rows)


def host_groups(rows: DataFrame) -> DataFrame:
    """Pages of ``(host, id, url, html)`` dealt into groups to be aligned.

    A host with n pages has n / ``GROUP_PAGES`` groups, and a hash of its id
    and URL picks a page's group, whatever else the table holds. Hosts that
    are a large share of all pages are counted beforehand, to spread them over
    many tasks; all others are counted where their pages meet.
    """
    draw = F.xxhash64("id", "url")
    most = max(GROUP_PAGES, int(rows.count() * LARGE_HOST))
    large = rows.groupBy("host").agg(F.floor(F.count("*") / GROUP_PAGES).alias("groups")).where(F.col("groups") * GROUP_PAGES > most)
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn("peers", F.xxhash64("host", F.pmod(draw, "groups")))
    met = F.floor(F.count("*").over(Window.partitionBy("peers")) / GROUP_PAGES)
    groups = F.coalesce("groups", F.greatest(met, F.lit(1)))
    return dealt.repartition("peers").select("peers", F.pmod(draw, groups).alias("group"), "id", "url", "html").sortWithinPartitions("peers", "group", "id", "url")


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col`` and ``text``.

    Pages of a host are aligned in groups of ``GROUP_PAGES`` or somewhat more,
    and each group has a template of its own, so that no task holds a whole host. Groups
    with too few different pages have no template; their slots are told by
    their names alone.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. A null or empty
    page has an empty text; a null URL is a host of its own. Rows that repeat
    an id are treated one by one, and other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))
    texts = host_groups(rows).mapInArrow(lean(_extractor), "id long, url string, text string")
    return texts.withColumnsRenamed({"id": id_col, "url": url_col})
