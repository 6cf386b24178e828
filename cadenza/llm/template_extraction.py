"""Main text of web pages by template deduction over the pages of a host.

Pages of a host come from one template.  Its tokens (elements at their places in the page, and
texts that never change) occur together: in the same pages, equally often.  Tokens with the same
occurrence vector form an equivalence class; a class in many pages of a host is part of its
template, and what stands between its tokens are slots.  The template tells which element holds the
article where no article or main element does, and which texts of the boxes in an article are
headings and labels of the site.  Menus, footers, adverts, comments and the like are left out.

An article that many urls of a host carry repeats like a template, but is none: pages with the same
content count once, and text that stands in an article outside any box is never template text.

Occurrence vectors are compared by a hash that adds up over pages, so a host's pages are never
brought together, however many there are.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.url_templates import host_of
from cadenza.session import materialized

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and classes, ids and roles that say the same of all but NOT_ASIDE.
ASIDE = frozenset("head title nav footer aside form button dialog menu iframe".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb comment comments cookie cookies footer menu nav navbar "
                        "newsletter notice popup promo related share sidebar social sponsored subscribe widget".split())
#: Words that may follow or precede one of these in a name that says the same.
PARTS = frozenset("area bar block box button buttons container form group holder inner item items link links list panel "
                  "section slot thread title unit wrap wrapper".split())
#: Elements that set off a part of an article.
BOXES = frozenset("details div dl ol section table ul".split())
#: Elements that hold a piece of text and are no place for a whole article.
PIECES = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
MAIN = frozenset(["article", "main"])
NOT_ASIDE = MAIN | {"html", "body"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def is_aside_name(name: str) -> bool:
    """Whether a class, id or role marks menus, comments and the like: ``comment-list``, but not ``no-comments``."""
    parts = re.split("[-_]+", name)
    return not ASIDE_NAMES.isdisjoint(parts) and all(p in ASIDE_NAMES or p in PARTS for p in parts)


class Page:
    """The elements of a page in order, each with its parent, and the texts of its blocks.

    ``places`` name an element by all elements around it; those made from one template agree.
    """

    def __init__(self, page: str | None):
        self.kinds, self.parents, self.places, self.aside = [""], [0], [0], [False]
        self.texts: list[tuple[int, str]] = []  # the innermost element, and the text
        named: list[int] = []
        around = [0]
        opened: Counter[str] = Counter()  # elements of ``around`` by name
        text: list[str] = []
        at = 0
        for token in TOKEN.finditer(page or ""):
            if token.start() > at:
                text.append(html.unescape(page[at:token.start()]))
            at = token.end()
            name = (token[3] or "").lower()
            if not name or name in INLINE:
                continue
            self._close(around[-1], text)
            if token[2]:
                before = opened[name]
                while before and opened[name] == before:
                    opened[self.kinds[around.pop()]] -= 1
            elif name not in VOID and not token[4].endswith("/"):
                if name == "p" and self.kinds[around[-1]] == "p":
                    opened[self.kinds[around.pop()]] -= 1  # a paragraph ends where the next begins
                parent = around[-1]
                words = sorted({w for value in NAMES.findall(token[4]) for w in value.strip("\"'").lower().split()})
                if name not in NOT_ASIDE and any(map(is_aside_name, words)):
                    named.append(len(self.kinds))
                around.append(len(self.kinds))
                opened[name] += 1
                self.kinds.append(name)
                self.parents.append(parent)
                self.places.append(_token(self.places[parent], name, *(w for w in words if w.isalpha())))
                self.aside.append(name in ASIDE)
        if page and at < len(page):
            text.append(html.unescape(page[at:]))
        self._close(around[-1], text)
        self._mark(named)

    def _close(self, element: int, text: list[str]) -> None:
        if joined := " ".join("".join(text).split()):
            self.texts.append((element, joined))
        text.clear()

    def _mark(self, named: list[int]) -> None:
        """Find what lies in an article, and what aside.  A name counts only if no article is inside the element."""
        holds_main = [kind in MAIN for kind in self.kinds]
        for e in range(len(self.kinds) - 1, 0, -1):
            holds_main[self.parents[e]] |= holds_main[e]
        for e in named:
            self.aside[e] |= not holds_main[e]
        self.article, self.boxed = [False], [False]
        for e in range(1, len(self.kinds)):
            kind, parent = self.kinds[e], self.parents[e]
            self.aside[e] |= self.aside[parent] or kind == "header" and not self.article[parent]
            self.article.append(self.article[parent] or kind in MAIN)
            self.boxed.append(self.boxed[parent] or self.article[parent] and kind in BOXES)

    def sizes(self) -> list[int]:
        """Characters of text in each element, without what lies aside."""
        found = [0] * len(self.kinds)
        for e, text in self.texts:
            found[e] += 0 if self.aside[e] else len(text)
        for e in range(len(found) - 1, 0, -1):
            found[self.parents[e]] += found[e]
        return found

    def within(self, place: int) -> list[bool]:
        """Whether each element lies in one at this place."""
        found = [False]
        for e in range(1, len(self.kinds)):
            found.append(found[self.parents[e]] or self.places[e] == place)
        return found


def _token(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


def template_tokens(page: str | None) -> tuple[int, list[tuple[int, int, int]]]:
    """A hash of the page's texts outside menus and the like, and its tokens.

    Tokens are ``(token, place, size)``: its places with the characters that they hold, and its
    texts with size 0.  A token includes how often it occurs.
    """
    read = Page(page)
    held: Counter[int] = Counter()
    for place, kind, size in zip(read.places[1:], read.kinds[1:], read.sizes()[1:]):
        held[place] += 0 if kind in PIECES else size
    counts, texts = Counter(read.places[1:]), Counter((read.places[e], text) for e, text in read.texts)
    tokens = [(_token(place, n), place, held[place]) for place, n in counts.items()]
    tokens += [(_token(*text, n), text[0], 0) for text, n in texts.items()]
    return _token(*(text for e, text in read.texts if not read.aside[e])), tokens


def main_text(page: str | None, template: frozenset[int] = frozenset(), root: int | None = None) -> str:
    """The main text of a page: that of its articles, or else of the element at the place ``root``.

    A page with neither gives all its text.  Texts of menus and the like are left out, and so are
    those in ``template``, unless they stand in an article outside any box.
    """
    read = Page(page)
    own = [(e, text) for e, text in read.texts if not read.aside[e]]
    inside = read.article
    if not any(inside[e] for e, _ in own):
        inside = read.within(root) if root is not None else []
        if not any(inside[e] for e, _ in own if inside):
            inside = [True] * len(read.kinds)
    counts = Counter((read.places[e], text) for e, text in read.texts) if template else Counter()

    def constant(e: int, text: str) -> bool:
        return bool(template) and (read.boxed[e] or not read.article[e]) and (
            _token(read.places[e], text, counts[read.places[e], text]) in template)

    return " ".join(text for e, text in own if inside[e] and not constant(e, text))


def deduce_templates(pages: DataFrame, url_col: str, html_col: str, support: float = 0.5, least_pages: int = 5) -> DataFrame:
    """``(host, template, root)`` of each host that has a template.

    ``template`` holds the tokens of the equivalence classes in at least ``support`` of a host's
    pages.  A class needs two tokens and ``least_pages`` pages, and pages of a host with the same
    content are one page.  ``root`` is the place in the template that holds most of the text
    of all pages as closely as possible.
    """
    @F.pandas_udf("struct<content:long,tokens:array<struct<token:long,place:long,size:long>>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        found = map(template_tokens, texts)
        return pd.DataFrame([(content, [{"token": t, "place": p, "size": n} for t, p, n in tokens]) for content, tokens in found],
                            columns=["content", "tokens"])

    hosted = pages.select(host_of(F.col(url_col)).alias("host"), read(F.col(html_col)).alias("page"))
    contents = materialized(hosted.groupBy("host", F.col("page.content").alias("content"))
                            .agg(F.min("page.tokens").alias("tokens")), "page-contents")
    vectors = materialized(
        contents.select("host", "content", F.inline("tokens")).groupBy("host", "token", "place")
        .agg(F.count("*").alias("n"), F.bit_xor("content").alias("vector"), F.sum("size").alias("size"))
        .where(F.col("n") >= least_pages), "page-tokens")
    sizes = contents.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = vectors.join(sizes, "host").where(F.col("n") >= support * F.col("pages"))
    most = F.struct("size", "place")
    classes = frequent.groupBy("host", "n", "vector").agg(
        F.collect_list("token").alias("tokens"), F.collect_list(most).alias("places")).where(F.size("tokens") > 1)
    templates = classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"),
                                            F.flatten(F.collect_list("places")).alias("places"))
    closest = F.array_min(F.filter("places", lambda p: 2 * p["size"] > F.array_max("places")["size"]))
    return templates.select("host", "template", closest["place"].alias("root"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` per page, with the main text of its whole html; empty for null or none.

    Character references are decoded and white space is one space.  Repeated rows get a row each.
    """
    templates = materialized(deduce_templates(pages, url_col, html_col), "templates")

    @F.pandas_udf("string")
    def texts(sources: pd.Series, templates: pd.Series, roots: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, frozenset(() if tokens is None else tokens.tolist()), None if tokens is None else root)
                          for page, tokens, root in zip(sources, templates, roots)], dtype="object")

    hosted = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          host_of(F.col(url_col)).alias("host"))
    return hosted.join(templates, "host", "left").select("id", "url", texts("html", "template", F.coalesce("root", F.lit(0))).alias("text"))
