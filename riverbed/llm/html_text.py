"""Main text of web pages with the help of a site style tree.

The pages of one host share a template. Merging their element trees shows, for each container in the
template, how much its content and its inner layout vary from page to page, measured as entropy. Containers
that always say the same are notices and menus whatever they are called; those that differ carry the
article. Branches of low importance are removed from every page, together with elements whose tag or
name states such a role, since adverts and comments vary as much as articles do. Headings, list items and
cells go or stay with their container, so a subheading that many articles share is kept.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.inputs import read_table
from riverbed.session import materialize

#: A container in a host's template is removed if its importance, from 0 to 1, is less. It is 1 if content varies
#: as much as ``LEAST_PAGES`` different texts do, however many pages there are.
IMPORTANT = 0.2
#: A container that fewer different pages have shows no template.
LEAST_PAGES = 10
#: How fast the weight of a place's layout grows with the number of layouts seen there.
DAMPING = 0.9

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike strong "
                   "sub sup time tt u var wbr br".split())
#: Elements that group blocks.
CONTAINERS = frozenset("div section article main ul ol dl table details fieldset center".split())
#: Elements that hold the article.
ARTICLE = frozenset(["article", "main"])
#: Elements that never hold article text.
CHROME = frozenset("head title nav footer aside form button select option input label fieldset iframe object canvas svg menu dialog".split())
#: Words of class, id and role attributes that state such a role, if the other words only say where or what it is.
CHROME_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar "
                         "breadcrumb breadcrumbs header masthead footer sidebar aside cookie cookies consent gdpr notice notification alert popup modal "
                         "overlay newsletter subscribe signup login related recommended share sharing social comment comments reply replies respond disqus "
                         "pagination pager widget toolbar search complementary contentinfo".split())
NEUTRAL_NAMES = frozenset("area bar block bottom box column container content footer inner item left link links list main outer page panel post right "
                          "section site slot text top unit widget wrap wrapper".split())
#: An open element of the key's kind ends when one of the named kinds starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|xmp)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(eq=False)
class Element:
    """``marks`` are the elements around the text here, from the outside in, whose tag or name states a role."""
    tag: str
    path: str
    article: bool
    marks: tuple[Element, ...] = ()
    containers: tuple[Element, ...] = ()
    children: list[str] = field(default_factory=list)
    holds_article: bool = False


def states_role(names: str) -> bool:
    """Whether one of the names, such as ``sidebar`` or ``site-footer`` but not ``has-sidebar``, states a role."""
    return any(words & CHROME_NAMES and words <= CHROME_NAMES | NEUTRAL_NAMES for words in (set(WORDS.findall(n)) for n in names.split()))


@dataclass
class Block:
    """A run of text between two block-level tags."""
    element: Element
    text: str


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    page = page or ""
    stack = [Element("", "", False)]
    found: list[Block] = []
    run: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            found.append(Block(next(e for e in reversed(stack) if e.tag not in INLINE), text))

    at = 0
    for m in TOKEN.finditer(page):
        run.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            run.append(" ")
        if tag not in INLINE:
            close()
        if m["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if tag in INLINE and stack[k].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == "p" or tag in ENDS.get(stack[k].tag, ()):
                    del stack[k:]
                    break
                if stack[k].tag not in INLINE:
                    break
        above = stack[-1]
        names = " ".join(filter(None, (x for g in NAMES.findall(m["attributes"]) for x in g))).lower()
        # The heading of an article stands in a header of its own.
        chrome = tag not in ("html", "body") and (tag in CHROME or states_role(names) or (tag == "header" and not above.article))
        if tag == "h1" or tag in ARTICLE and not chrome:
            for e in above.marks:
                e.holds_article = True
        label = f"{tag}.{names}" if names else tag
        above.children.append(label)
        if tag not in VOID and not m["attributes"].endswith("/"):
            path = above.path if tag in INLINE else f"{above.path}>{label}"
            new = Element(tag, path, above.article or tag in ARTICLE, above.marks, above.containers)
            new.marks += (new,) if chrome else ()
            new.containers += (new,) if tag in CONTAINERS else ()
            stack.append(new)
    run.append(page[at:])
    close()
    return found


def without_chrome(found: list[Block]) -> list[Block]:
    """The blocks outside elements whose tag or name states a role.

    If hardly any text is left, and the largest of those elements holds an article or a main heading, then
    it is a wrapper with a misleading name, and only what is marked inside it goes.
    """
    wrappers: set[Element] = set()
    while True:
        kept, marked = [], Counter()
        for b in found:
            mark = next((e for e in b.element.marks if e not in wrappers), None)
            if mark is None:
                kept.append(b)
            else:
                marked[mark] += len(b.text)
        largest = max(marked, key=marked.get, default=None)
        if largest is None or not largest.holds_article or 10 * sum(len(b.text) for b in kept) >= marked[largest]:
            return kept
        wrappers.add(largest)


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def style_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``(host, page, path, text, layout)``: what each container of a page says and how it is laid out, as digests."""
    for batch in batches:
        out = []
        for site, page in zip(batch["host"], batch["html"]):
            texts, layouts = defaultdict(list), defaultdict(dict)
            for b in without_chrome(blocks(page)):
                for e in b.element.containers:
                    texts[e.path].append(b.text)
                    layouts[e.path].update(dict.fromkeys(e.children))
            same = digest(page or "") if texts else 0
            out += [(site, same, path, digest("\n".join(t)), digest(" ".join(layouts[path]))) for path, t in texts.items()]
        yield pd.DataFrame(out, columns=["host", "page", "path", "text", "layout"])


def unimportant_places(pages: DataFrame) -> DataFrame:
    """``(host, places)``: the containers of each host's style tree whose content and layout hardly vary.

    Copies of a page count once.
    """
    nodes = pages.mapInPandas(style_nodes, "host string, page long, path string, text long, layout long").distinct()
    counts = materialize(nodes.groupBy("host", "path", "text", "layout").agg(F.count(F.lit(1)).alias("n")), "html_text")

    def spread(by: str) -> DataFrame:
        each = counts.groupBy("host", "path", by).agg(F.sum("n").alias("n"))
        entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
        return each.groupBy("host", "path").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"), F.least(F.lit(1.0), entropy / math.log(LEAST_PAGES)).alias(by))

    content = spread("text").where(F.col("total") >= LEAST_PAGES).select("host", "path", "text")
    layout = spread("layout").select("host", "path", "layout", F.pow(F.lit(DAMPING), F.col("kinds") - 1).alias("weight"))
    importance = F.col("weight") * F.col("text") + (1 - F.col("weight")) * F.greatest("layout", "text")
    return content.join(layout, ["host", "path"]).where(importance < IMPORTANT).groupBy("host").agg(F.collect_list("path").alias("places"))


def article_text(page: str | None, places: set[str]) -> str:
    kept = [b for b in without_chrome(blocks(page)) if not any(e.path in places for e in b.element.containers)]
    inside = [b for b in kept if b.element.article]
    size = lambda some: sum(len(b.text) for b in some)
    return "\n".join(b.text for b in (inside if 2 * size(inside) >= size(kept) else kept))


def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [article_text(page, set(() if places is None else places)) for page, places in zip(batch["html"], batch["places"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": pd.Series(texts, dtype=object, index=batch.index),
                            "n_chars": pd.Series(map(len, texts), dtype="int64", index=batch.index)})


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order, one per line. If a page marks an article that holds
    half of its text or more, text outside it is left out. A null or empty page has an empty text. Pages without a valid
    address form one host. Notices and menus that neither tag nor name tells are found only in containers
    that ``LEAST_PAGES`` different pages of a host have. Repeated rows stay and get equal texts.
    """
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", site.alias("host"))
    places = materialize(unimportant_places(pages.select("host", "html")), "html_text")
    return (pages.join(places, "host", "left").select("page_id", "url", "html", "places")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, folder, "pages"))
