"""Main text of web pages, with the help of a style tree for each site.

The documents of one host are merged into a tree: a node for each place in the
markup, with how often each presentation (its sequence of child elements) and
each content occurs there.  Where both hardly vary from page to page, their
entropy is near zero and the branch is furniture such as a slogan or a notice,
which no page needs.  What remains of a page is its article, by the elements'
meaning: menus, page headers, footers, asides, forms, adverts and reader
comments go.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wakeline.llm.common import Scratch, table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section select summary table tbody td tfoot th thead tr ul""".split())
FURNITURE = frozenset("aside button dialog fieldset footer form head header menu nav search select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
FURNITURE_NAMES = frozenset("""ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice overlay pagination popup
    promo promotion recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.1


@dataclass
class Node:
    """An open element: where it stands, whether it is furniture, and whether it lies in the page's main part."""

    tag: str
    path: str
    furniture: bool = False
    main: bool = False
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A stretch of text, its place in the tree, and the branches it lies in.

    A heading is no branch of its own: articles may well share one, such as "Summary".
    """

    text: str
    path: str
    furniture: bool
    main: bool
    above: tuple[str, ...]


def read_page(page: str | None) -> tuple[list[Block], list[tuple[str, str]]]:
    """Text blocks of a page in order, and the presentation of every element: its place and its child elements."""
    stack = [Node("", "")]
    blocks: list[Block] = []
    styles: list[tuple[str, str]] = []
    words: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            top = stack[-1]
            blocks.append(Block(text, top.path, top.furniture, top.main, tuple(n.path for n in stack[1:] if n.tag not in HEADINGS)))

    def close(at: int) -> None:
        for node in stack[at:]:
            styles.append((node.path, " ".join(node.children)))
        del stack[at:]

    page, done = page or "", 0
    for m in MARKUP.finditer(page):
        words.append(page[done:m.start()])
        done = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if m[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                close(at)
            continue
        ends = CLOSES.get(tag, {"p", *(HEADINGS if tag in HEADINGS else ())})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag not in ("p", *CLOSES):
                break
        if tag != "hr":
            stack.append(opened(tag, m[4], stack[-1]))
    words.append(page[done:])
    end_block()
    close(1)
    return blocks, styles


def opened(tag: str, attributes: str, parent: Node) -> Node:
    """The element's node.  Inside the main part only whole names mean furniture: ``article-header`` may hold the title."""
    named = " ".join(NAMES.findall(attributes)).lower() if "=" in attributes else ""
    names = re.findall(r"[a-z]+", named)
    furniture = parent.furniture or bool(attributes and HIDDEN.search(attributes))
    if tag not in ("html", "body", "main"):
        furniture |= not FURNITURE_NAMES.isdisjoint(re.findall(r"[^\s\"']+", named) if parent.main else names)
    furniture |= tag in FURNITURE and not (tag == "header" and parent.main)
    step = ".".join([tag, *names])
    parent.children.append(step)
    return Node(tag, f"{parent.path}/{step}", furniture, parent.main or tag in ("article", "main"))


def number(text: str) -> int:
    """A text's 64-bit hash as a signed number."""
    return (xxh3_64_intdigest(text.encode("utf-8", "replace")) + (1 << 63)) % (1 << 64) - (1 << 63)


def site_branches(pages: DataFrame) -> DataFrame:
    """``host`` and its ``dull`` branches, as hashes of their places.

    ``pages`` has ``host`` and ``html``.  A branch's importance is the larger of the
    entropies of its presentation and of its content, each as a share of the most that
    its number of pages allows.  Fewer than eight pages show nothing.  Pages of a host
    with the same text outside the furniture count once, so that copies of an article
    don't pass for furniture.
    """

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"], strict=True):
                blocks, styles = read_page(page)
                texts: dict[str, list[str]] = {}
                for b in blocks:
                    for path in b.above:
                        texts.setdefault(path, []).append(b.text)
                seen = [(number(path), number("\n".join(parts)), True) for path, parts in texts.items()]
                seen += [(number(path), number(style), False) for path, style in styles if path in texts]
                if seen:
                    rows.append((host, number("\n".join(b.text for b in blocks if not b.furniture)), *map(list, zip(*seen, strict=True))))
            yield pd.DataFrame(rows, columns=["host", "page", "branch", "seen", "content"])

    found = pages.where("host is not null").select("host", "html").mapInPandas(
        observe, "host string, page long, branch array<long>, seen array<long>, content array<boolean>")
    distinct = found.groupBy("host", "page").agg(F.min(F.struct("branch", "seen", "content")).alias("one"))
    counts = distinct.select("host", F.inline(F.arrays_zip("one.branch", "one.seen", "one.content")).alias("branch", "seen", "content"))
    counts = counts.groupBy("host", "branch", "content", "seen").agg(F.count("*").alias("n"))
    n = F.sum("n")
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (n * F.log(n))
    nodes = counts.groupBy("host", "branch", "content").agg(n.alias("pages"), F.when(n > 1, entropy).otherwise(1.0).alias("importance"))
    dull = nodes.groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))
    return dull.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE)).groupBy("host").agg(F.collect_list("branch").alias("dull"))


def main_text(page: str | None, dull: set[int]) -> str:
    """The article's blocks, two line ends between them; the whole page's if no element marks an article.

    Blocks in ``dull`` branches go, but a branch that holds all the text is never dull.
    """
    blocks = [b for b in read_page(page)[0] if not b.furniture]
    if any(b.main for b in blocks):
        blocks = [b for b in blocks if b.main]
    if dull and blocks:
        whole = set(blocks[0].above).intersection(*(b.above for b in blocks))
        blocks = [b for b in blocks if dull.isdisjoint(number(path) for path in b.above if path not in whole)]
    return "\n\n".join(b.text for b in blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages`` (``url``, ``html``): the main text, empty if there is none or ``html`` is null.

    Pages without a host in their URL are judged by their markup alone.  An
    existing column ``text`` is replaced.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    sites = pages.select("html", F.when(host != "", host).alias("host"))
    branches = Scratch(pages.sparkSession).save(site_branches(sites)).select("host", "dull")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "text"]).alias("page")
    joined = pages.select(row, host.alias("host")).join(branches, "host", "left")

    @F.pandas_udf("string")
    def extract(page: pd.Series, dull: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set() if d is None else set(d)) for p, d in zip(page, dull, strict=True)], dtype=object)

    return joined.select("page", extract("page.html", "dull").alias("text")).select("page.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
