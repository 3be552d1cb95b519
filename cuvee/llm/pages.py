"""Main text of web pages, with repeated boilerplate found by suffix arrays.

Markup (``article``, ``nav``, ``footer``, ``class="cookie-notice"`` ...) says which
blocks of a page may be its main text.  The token streams of these blocks, of every
page, go into suffix arrays per host: suffixes that begin alike are neighbours there,
so a run that occurs on several distinct pages shows as a neighbourhood with several
pages.  Such a run is boilerplate if half of the host's pages have it between text of
their own.  Copies of an article with another advert or date, and passages that a few
pages quote, are no boilerplate and stay.

A large host has several arrays, each over a part of its pages.  A run that half of all
pages have is on half of the pages of at least one part, so the arrays name every run
that can be boilerplate.  These few are then counted over the whole host.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.common import stored, written

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>",
    re.DOTALL,
)
# Elements whose content is not markup; it ends at their own end tag only.
RAW = ("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")
RAW_END = {name: re.compile(rf"</{name}[^>]*>", re.IGNORECASE) for name in RAW}
# Elements that never show main text.
OMITTED = {
    "head", "template", "noscript", "button", "select", "dialog", "svg", "object", "audio", "video", "canvas", "datalist",
    "label",
}
# Elements beside the main text.  They count from their end tag on: one that is never closed may hold the whole page.
BESIDE_TEXT = {"nav", "footer", "aside", "menu"}
# Elements that hold others and are matched with their end tags.
CONTAINERS = OMITTED | BESIDE_TEXT | {"form", "html", "body", "header", "main", "article", "section", "div", "ul", "ol", "table", "span"}
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS - {"span", "label", "svg", "button", "select", "object", "audio", "video", "canvas", "datalist"} | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption",
    "address", "hr", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "fieldset", "legend", "details", "summary",
    "center", "hgroup", "search",
}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu"}
# Words in class and id names that mark parts around the article.
AROUND = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe",
    "subscription", "paywall", "share", "sharing", "social", "sidebar", "widget", "widgets", "menu", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "footer", "masthead", "topbar", "toolbar",
    "related", "recommended", "recommendations", "login", "signup", "search",
}
READERS = {"comment", "comments", "disqus", "reply", "replies", "respond"}
# Words that go with those above in the name of such a part: "share-buttons", but not "social-history".
COMPANIONS = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "inline",
    "inner", "items", "left", "link", "links", "list", "outer", "page", "panel", "post", "posts", "reader", "right", "section",
    "site", "slot", "stories", "top", "unit", "user", "wrap", "wrapper",
}
NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

# In names like "has-sidebar" the word says what is beside the element.
BESIDE = {"has", "with", "no"}

NEVER, AROUND_IT, OPEN, ARTICLE, TEASER = range(5)


def _part(tag: str, attributes: str, outer: int) -> int | None:
    """What an element's text is: never shown as main text, around the article, article, or None for the same as outside.

    An article inside a part around it still counts, inside hidden parts and
    reader comments it does not.
    """
    if outer == NEVER or tag in OMITTED:
        return NEVER
    names: list[set[str]] = []
    role, hidden, body = "", False, False
    if attributes and not attributes.isspace():
        for match in ATTRIBUTE.finditer(attributes):
            name = match[1].lower()
            value = match[2] or match[3] or match[4] or ""
            if name in ("class", "id"):
                names += [{w.lower() for w in NAME.findall(n)} for n in value.split()]
            elif name == "role":
                role = value.strip().lower()
            elif name == "itemprop":
                body = value.strip() == "articleBody"
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                hidden = True
            elif name == "style":
                hidden = hidden or re.search(r"display\s*:\s*none", value) is not None
    if outer == ARTICLE:
        # Articles have sections of any name, so here the whole name must say so.
        names = [n for n in names if n <= AROUND | READERS | COMPANIONS]
    words = set().union(*names)
    named = set() if tag in ("html", "body") or words & BESIDE else words
    if hidden or named & READERS and tag != "main":
        return NEVER
    if tag in BESIDE_TEXT:
        return None
    if tag in ("article", "main") or role in ("main", "article") or body:
        return ARTICLE
    if role in ROLES or named & AROUND or (tag == "header" and outer != ARTICLE):
        return AROUND_IT
    return None


def _without_forms(blocks: list[tuple[int, int, str, int]], in_article: list[bool]) -> list[tuple[int, int, str, int]]:
    """``blocks`` without those of forms; the last field is a block's form, counted from 1.

    A form stays if it holds the whole article that it stands in, or without such an
    article most of the page's text, as where a whole page is one form.
    """
    if not in_article:
        return blocks
    sizes = {ARTICLE: [0] * (len(in_article) + 1), None: [0] * (len(in_article) + 1)}
    for part, _, text, form in blocks:
        sizes[None][form] += len(text)
        if part == ARTICLE:
            sizes[ARTICLE][form] += len(text)
    stays = {0}
    for form, inside in enumerate(in_article, 1):
        own = sizes[ARTICLE if inside else None]
        if own[form] == sum(own) if inside else 2 * own[form] > sum(own):
            stays.add(form)
    return [b for b in blocks if b[3] in stays]


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The page's text blocks in order, and whether the page marks its article.

    With a marked article these are its blocks, otherwise all blocks that markup
    leaves undecided.  Character references are decoded, white space inside a block
    is one space, and empty blocks are left out.  End tags may be missing.  Articles
    within a closed ``nav``, ``aside`` or the like are teasers, unless there are no others.
    Closed forms go, see :func:`_without_forms`; those that hold an article stay.
    """
    # What each block is, where the article around it begins, its text, and the closed form it is in.
    blocks: list[tuple[int, int, str, int]] = []
    forms: list[bool] = []
    pieces: list[str] = []
    # Open containers, what their text is, where the article around it begins, where they
    # begin and the blocks before them; text outside any is undecided.
    stack: list[tuple[str, int, int, int, int]] = [("", OPEN, 0, 0, 0)]

    def flush() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append((stack[-1][1], stack[-1][2], text, 0))
            pieces.clear()

    at = 0
    while at < len(html):
        match = MARKUP.search(html, at)
        end = match.start() if match else len(html)
        if end > at and stack[-1][1] > AROUND_IT:
            pieces.append(unescape(html[at:end]))
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in BLOCKS:
            flush()
            if stack[-1][0] == "head":
                stack.pop()  # its end tag may be left out
        elif tag == "br":
            pieces.append(" ")
        if match[1]:
            if tag in CONTAINERS and any(e[0] == tag for e in stack):
                while (closed := stack.pop())[0] != tag:
                    pass
                _, _, _, begin, before = closed
                if tag in BESIDE_TEXT:
                    blocks[before:] = [(TEASER, a, t, f) for p, a, t, f in blocks[before:] if p == TEASER or p == ARTICLE and a >= begin]
                elif tag == "form" and not any(p == TEASER or p == ARTICLE and a >= begin for p, a, _, _ in blocks[before:]):
                    forms.append(stack[-1][1] == ARTICLE)
                    blocks[before:] = [(p, a, t, len(forms)) for p, a, t, _ in blocks[before:]]
        elif tag in RAW:
            closing = RAW_END[tag].search(html, at)
            at = closing.end() if closing else len(html)
        elif tag in CONTAINERS and not match[3].endswith("/"):
            _, outer, article, _, _ = stack[-1]
            part = _part(tag, match[3], outer)
            stack.append((tag, outer if part is None else part, at if part == ARTICLE else article, at, len(blocks)))
    flush()
    blocks = _without_forms(blocks, forms)
    for wanted in (ARTICLE, TEASER):
        if found := [text for part, _, text, _ in blocks if part == wanted]:
            return found, True
    return [text for part, _, text, _ in blocks if part == OPEN], False


def _begins(tokens: list[str], run: int) -> list[int]:
    """A hash for every ``run`` tokens in a row."""
    encoded = [t.encode("utf-8", "replace") for t in tokens]
    return [xxhash.xxh64_intdigest(b" ".join(encoded[i : i + run])) >> 1 for i in range(len(encoded) - run + 1)]


def _page_key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``codes`` begin, in sorted order.

    Prefix doubling: each pass sorts the suffixes that are still tied by twice as many codes.
    """
    size = len(codes)
    order = np.argsort(codes, kind="stable")
    places = np.arange(size)
    first = np.ones(size, dtype=bool)
    first[1:] = codes[order[1:]] != codes[order[:-1]]
    # The rank of a suffix is the place of the first one that begins alike.
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    tied, depth = places[~(first & np.append(first[1:], True))], 1
    while len(tied):
        starts = order[tied]
        after = starts + depth
        key = rank[starts] * (size + 1) + np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        by = np.argsort(key)
        starts, key = starts[by], key[by]
        order[tied] = starts
        first = np.append(True, key[1:] != key[:-1])
        rank[starts] = np.maximum.accumulate(np.where(first, tied, 0))
        tied, depth = tied[~(first & np.append(first[1:], True))], 2 * depth
    return order


def frequent_runs(texts: list[str], run: int, least: float) -> list[int]:
    """Hashes of the runs of ``run`` tokens that at least ``least`` of the distinct ``texts`` have."""
    pages = [t.split() for t in texts]
    sizes = np.array([len(p) + 1 for p in pages])
    ends = np.cumsum(sizes)
    codes = np.empty(ends[-1], dtype=np.int64)
    inside = np.ones(len(codes), dtype=bool)
    inside[ends - 1] = False
    # Every page ends with a code of its own, so no run goes on into the next page.
    codes[inside] = pd.factorize(np.array([t for p in pages for t in p], dtype=object))[0]
    codes[~inside] = len(codes) + np.arange(len(pages))
    order = suffix_array(codes)
    alike = np.arange(len(order) - 1)
    for depth in range(run):
        alike = alike[codes[order[alike] + depth] == codes[order[alike + 1] + depth]]
    new = np.ones(len(order), dtype=bool)
    new[alike + 1] = False
    neighbourhood = np.cumsum(new) - 1
    large = np.flatnonzero(np.bincount(neighbourhood)[neighbourhood] >= least)
    page = np.searchsorted(ends, order[large], side="right")
    held = pd.DataFrame({"at": neighbourhood[large], "page": page, "start": order[large]})
    held = held[ends[page] - 1 - held["start"] >= run].groupby("at").agg({"page": "nunique", "start": "first"})
    begins = held.loc[held["page"] >= least, "start"]
    found = np.searchsorted(ends, begins, side="right")
    offsets = begins - (ends - sizes)[found]
    return [_begins(pages[p][i : i + run], run)[0] for p, i in zip(found, offsets, strict=True)]


def _distinct_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Main text by markup, each text of a host once a task, so that many copies are not all sent on."""
    seen = set()
    for rows in batches:
        out = []
        for html, host, parts in zip(rows["html"], rows["host"], rows["parts"], strict=True):
            text = " ".join(page_blocks(html or "")[0])
            page = _page_key(text)
            if text and (host, page) not in seen:
                seen.add((host, page))
                out.append((host, parts, page % parts, page, text))
        yield pd.DataFrame(out, columns=["host", "parts", "part", "page", "text"])


def _part_runs(run: int, least_pages: int, least_share: float):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.drop_duplicates("page")["text"].tolist()
        least = max(least_share * len(texts), least_pages if rows["parts"].iloc[0] == 1 else 1)
        return pd.DataFrame({"host": rows["host"].iloc[0], "start": frequent_runs(texts, run, least)})

    return find


def _places(run: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for html, host, starts in zip(rows["html"], rows["host"], rows["starts"], strict=True):
                text, wanted = " ".join(page_blocks(html or "")[0]), set(starts)
                if text:
                    tokens = text.split()
                    found = [(i, s) for i, s in enumerate(_begins(tokens, run)) if s in wanted]
                    out.append((host, _page_key(text), len(tokens), [i for i, _ in found], [s for _, s in found]))
            yield pd.DataFrame(out, columns=["host", "page", "size", "positions", "starts"])

    return find


def _free(size: int, positions: Iterable[int], run: int) -> np.ndarray:
    """Which of ``size`` tokens no run that begins at ``positions`` covers."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.asarray(positions, dtype=np.int64), 1)
    np.add.at(change, np.asarray(positions, dtype=np.int64) + run, -1)
    return np.cumsum(change)[:-1] == 0


def _mostly_own(run: int):
    @F.pandas_udf("boolean")
    def own(sizes: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([2 * int(_free(n, p, run).sum()) >= n for n, p in zip(sizes, positions, strict=True)], dtype=bool)

    return own


def _without_runs(blocks: list[str], starts: set[int], run: int) -> list[str]:
    tokens = [b.split() for b in blocks]
    begins = _begins([t for words in tokens for t in words], run)
    free, at, kept = _free(sum(map(len, tokens)), [i for i, s in enumerate(begins) if s in starts], run), 0, []
    for words in tokens:
        left = [w for w, f in zip(words, free[at : at + len(words)], strict=True) if f]
        at += len(words)
        if left:
            kept.append(" ".join(left))
    return kept


def _texts(run: int):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = []
            for html, starts in zip(rows["html"], rows["starts"], strict=True):
                blocks = page_blocks(html or "")[0]
                texts.append("\n".join(blocks if starts is None else _without_runs(blocks, set(starts), run)))
            yield pd.DataFrame({"page_id": rows["page_id"].astype("Int64"), "url": rows["url"], "text": texts})

    return extract


def _by_host(runs: DataFrame) -> DataFrame:
    """Each host's runs in one row; as a table of known size, so that a small one is not joined by a shuffle of the pages."""
    return written(runs.groupBy("host").agg(F.collect_set("start").alias("starts")))


def boilerplate_runs(pages: DataFrame, run: int, least_pages: int, least_share: float, part_chars: int) -> DataFrame:
    """``host`` and ``starts``, the hashes of its boilerplate runs, for hosts that have any; ``pages`` has ``host`` and ``html``."""
    sizes = pages.select("host", F.xxhash64("html").alias("page"), F.length("html").alias("chars")).distinct()
    sizes = sizes.groupBy("host").agg(F.count("page").alias("pages"), F.sum("chars").alias("chars"))
    # Parts of few pages would name most of their text.
    parts = F.greatest(F.lit(1), F.least(F.ceil(F.col("chars") / part_chars), F.floor(F.col("pages") / 64))).cast("long")
    sizes = written(sizes.where(F.col("pages") >= least_pages).select("host", parts.alias("parts")))
    texts = pages.join(sizes, "host").select("host", "html", "parts").mapInPandas(
        _distinct_texts, "host string, parts long, part long, page long, text string"
    )
    named = texts.groupBy("host", "part").applyInPandas(_part_runs(run, least_pages, least_share), "host string, start long")

    held = pages.join(_by_host(named), "host").select("host", "html", "starts").mapInPandas(
        _places(run), "host string, page long, size int, positions array<int>, starts array<long>"
    )
    held = stored(held.dropDuplicates(["host", "page"]))
    places = held.select("host", "page", "size", F.explode(F.arrays_zip("positions", "starts")).alias("at"))
    places = places.select("host", "page", "size", F.col("at.positions").alias("position"), F.col("at.starts").alias("start"))

    def common(places: DataFrame, hosts: DataFrame) -> DataFrame:
        holders = places.groupBy("host", "start").agg(F.countDistinct("page").alias("holders")).join(hosts, "host")
        enough = (F.col("holders") >= least_pages) & (F.col("holders") >= F.col("pages") * least_share)
        return holders.where(enough).select("host", "start")

    hosts = held.groupBy("host").agg(F.count("page").alias("pages"))
    shared = stored(places.join(common(places, hosts), ["host", "start"]))
    covered = shared.groupBy("host", "page", "size").agg(F.collect_list("position").alias("positions"))
    copies = stored(covered.where(~_mostly_own(run)("size", "positions")).select("host", "page"))
    own = held.join(copies, ["host", "page"], "left_anti").groupBy("host").agg(F.count("page").alias("pages"))
    return _by_host(common(shared.join(copies, ["host", "page"], "left_anti"), own))


def main_text(
    pages: DataFrame, run: int = 12, least_pages: int = 3, least_share: float = 0.5, part_chars: int = 2_000_000
) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; null html counts as empty.

    Of the text that markup leaves, runs of ``run`` or more tokens are removed that at least
    ``least_pages`` pages of the host have, and ``least_share`` of them.  Only distinct
    pages count.  The same must hold among the pages that are mostly other text, so copies
    and near-copies do not make each other boilerplate.  One suffix array covers about
    ``part_chars`` characters of html.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    found = boilerplate_runs(pages, run, least_pages, least_share, part_chars)
    texts = pages.join(found, "host", "left").select("page_id", "url", "html", "starts").mapInPandas(
        _texts(run), "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
