"""Main text of web pages, found with a site style tree.

The pages of one host are built from the same template. Their element trees
are merged: elements with the same tags and classes from the root down are one
node of the host's style tree, which counts its pages and the different texts
seen there. A node whose content hardly varies from page to page (low entropy)
belongs to the template, not to any article, and its branch is cut from every
page of the host. How a branch presents itself counts as well: menus, footers,
forms, adverts and the like name their purpose in the tag, class, id or role.
Such a name alone never takes the article away: a branch that holds an article or
a main heading and nearly all of the page's text stays, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.llm.texts import Texts, expand_texts, stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that are never part of an article. A form may be one, or wrap the whole page.
ASIDE = frozenset("nav footer aside script style noscript template head title button select textarea dialog iframe svg object".split())
# Words in a class, id or role that name such a part.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|footer|masthead"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|disqus|replies|search|login|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Elements by which a branch with a misleading name is known to hold an article.
ARTICLE = frozenset("article main h1".split())
# A branch with an article that is cut by its name alone has at most this many times the text left without it.
MOST_CUT = 10
# Elements that an opening tag of the same group ends.
SIBLINGS = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Branch:
    """A branch whose name says that it is no article, inside of branch ``outer`` if that is one too."""

    outer: Branch | None
    own: int = 0
    size: int = 0
    article: bool = False
    shown: bool = False


@dataclass
class Element:
    """An open element: its place in the style tree, and whether its text is skipped or belongs to a named branch."""

    tag: str
    style: str
    in_article: bool
    skipped: bool
    branch: Branch | None


class PageBlocks(HTMLParser):
    """Text blocks of a page outside of menus, scripts and the like, with their place in the style tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", "", False, False, None)]
        self.tags: Counter[str] = Counter()
        self.blocks: list[tuple[str, str, Branch | None]] = []
        self.branches: list[Branch] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1].style, text, self.open[-1].branch))
        self.parts = []

    def close_from(self, depth: int) -> None:
        self.tags.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.parts.append(" " if tag == "br" else "")
        else:
            self.end_block()
            self.close_siblings(tag)
        if tag in VOID:
            return
        above = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        branch = above.branch
        if tag == "form" or (names and PURPOSE.search(names)):
            branch = Branch(branch)
            self.branches.append(branch)
        if branch is not None and tag in ARTICLE:
            branch.article = True
        # A digest of the styles from the root down, so that deep pages don't have long paths.
        classes = " ".join(v for k, v in attrs if v and k == "class")
        style = above.style if tag in INLINE else xxhash.xxh64_hexdigest(f"{above.style}/{tag}.{classes}")
        skipped = above.skipped or tag in ASIDE or (tag == "header" and not above.in_article)
        self.open.append(Element(tag, style, above.in_article or tag in ("article", "main"), skipped, branch))
        self.tags[tag] += 1

    def close_siblings(self, tag: str) -> None:
        """End an open element that cannot hold ``tag``; a paragraph holds no other block."""
        ended = SIBLINGS.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ended:
                self.close_from(depth)
                return
            if self.open[depth].tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag]:
            depth = next(d for d in range(len(self.open) - 1, 0, -1) if self.open[d].tag == tag)
            self.close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(place in the style tree, text) of the blocks of a page in their order; white space within a block is one space."""
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    left = 0
    for _, text, branch in parser.blocks:
        if branch is None:
            left += len(text)
        else:
            branch.own += len(text)
    # Inner branches come after outer ones.
    for branch in reversed(parser.branches):
        branch.size += branch.own
        if branch.outer is not None:
            branch.outer.size += branch.size
            branch.outer.article |= branch.article
    for branch in parser.branches:
        reachable = branch.outer is None or branch.outer.shown
        if reachable and branch.article and branch.size > MOST_CUT * left:
            branch.shown = True
            left += branch.own
    return [(style, text) for style, text, branch in parser.blocks if branch is None or branch.shown]


def host_of(url: str) -> F.Column:
    """The host name in a URL, lower-cased; empty for a null or unreadable URL."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _html(rows: pa.RecordBatch) -> list[str]:
    return ["" if x is None else x for x in rows.column("html").to_pylist()]


def style_nodes(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """The merged trees of all hosts: for each node its pages and the entropy of their content.

    Returns ``host``, ``path``, ``pages`` and ``importance``: the entropy of
    the texts found there relative to its largest value, 1 when each page has
    its own and 0 when all have the same. Pages of a host with the same blocks
    throughout count as one: a copy repeats its article too, so it is no sign
    of a template.
    """

    def make_worker():
        def nodes(rows: pa.RecordBatch, texts: Texts) -> dict:
            hosts, copies, paths, contents = [], [], [], []
            for host, html in zip(rows.column("host").to_pylist(), _html(rows), strict=True):
                found: dict[str, int] = {}
                for path, text in page_blocks(html):
                    found[path] = xxhash.xxh64_intdigest(text, found.get(path, 0))
                hosts += [host] * len(found)
                copies += [xxhash.xxh64_intdigest(repr(list(found.items())))] * len(found)
                paths += found
                contents += found.values()
            return {
                "host": pa.array(hosts, pa.string()),
                "page": np.array(copies, np.uint64).view(np.int64),
                "path": pa.array(paths, pa.string()),
                "content": np.array(contents, np.uint64).view(np.int64),
            }

        return nodes

    rows = pages.select(host_of(url_col).alias("host"), F.col(html_col).alias("html"))
    seen = expand_texts(rows, "html", "host string, page long, path string, content long", make_worker).distinct()
    kinds = seen.groupBy("host", "path", "content").agg(F.count("*").cast("double").alias("n"))
    nodes = kinds.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeats"))
    entropy = 1 - F.col("repeats") / (F.col("pages") * F.log("pages"))
    return nodes.select("host", "path", "pages", F.when(F.col("pages") > 1, entropy).otherwise(1.0).alias("importance"))


def extract_main_text(
    pages: DataFrame, url_col: str, html_col: str, least_pages: int = 8, least_importance: float = 0.3
) -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its code points, to every row.

    Blocks are joined by an empty line. A branch of less than
    ``least_importance`` is cut where the host has it on ``least_pages`` pages
    or more; rarer ones say too little about the template. Pages without a
    readable URL belong to no site, and nothing is cut from them as its template.
    A null page has an empty text. Added columns replace those of the same name.
    """
    template = style_nodes(pages, url_col, html_col).where((F.col("host") != "") & (F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    cut = stored(template.groupBy("host").agg(F.collect_set("path").alias("cut")), "site-templates")
    kept = [f for f in pages.schema.fields if f.name not in ("text", "n_chars")]
    columns = F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("page")
    rows = pages.select(columns, host_of(url_col).alias("host"), F.col(html_col).alias("html")).join(cut, "host", "left")
    row_type = rows.schema["page"].dataType.simpleString()

    def make_worker():
        def extract(rows: pa.RecordBatch, texts: Texts) -> dict:
            found = []
            for html, template in zip(_html(rows), rows.column("cut").to_pylist(), strict=True):
                branches = tuple(template or ())
                found.append("\n\n".join(text for path, text in page_blocks(html) if path not in branches))
            return {"page": rows.column("page"), "text": pa.array(found, pa.string()), "n_chars": np.array([len(x) for x in found], np.int64)}

        return extract

    done = expand_texts(rows.select("page", "html", "cut"), "html", f"page {row_type}, text string, n_chars long", make_worker)
    return done.select("page.*", "text", "n_chars")


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(pages.select("page_id", "url", "html"), "url", "html")
    return found.select("page_id", "url", "text", "n_chars")
