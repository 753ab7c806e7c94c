"""Main text of web pages, by deducing the template that pages of one host share.

Each page is read as containers (page elements that hold others) and blocks of
text. Containers whose occurrence vectors over a host's pages are equal form an
equivalence class. Classes whose members occur once on each of their pages are
valid: they nest into the host's template. The innermost template container
that holds all text in which the host's pages differ is the slot of the article;
its text is returned, without parts whose element or name marks them as
something else.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import unused
from tidemark.session import work_dir

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that run on within a block of text; all others end it.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong "
             "sub sup time tt u var wbr".split())
CONTAINERS = set("body main article section div header footer nav aside form ul ol dl table figure details "
                 "fieldset dialog menu".split())
#: Elements, and words in class, id or role names, that hold something other than the article.
ASIDE_ELEMENTS = set("nav header footer aside form menu dialog fieldset button select".split())
ASIDE_NAMES = set("ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                  "comments consent cookie cookies disqus footer header masthead menu modal nav navbar navigation "
                  "newsletter notice notices popup privacy promo promotion related reply replies respond share "
                  "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """Each block of text in page order: its containers, whether one marks it as aside, and the text."""
    # Every page has one body, whether or not its tag is there.
    path: list[tuple[str, str, bool]] = [("body", "body", False)]
    parts: list[str] = []
    at = 0
    page = page or ""

    def flush() -> Iterator[tuple[tuple[str, ...], bool, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(name for _, name, _ in path), any(aside for _, _, aside in path), text

    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        element = (tag[3] or "").lower()
        if not element:
            continue
        if element in INLINE:
            if element == "br":
                parts.append(" ")
            continue
        yield from flush()
        if element == "body" or element not in CONTAINERS and element not in ASIDE_ELEMENTS:
            continue
        if tag[2]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth][0] == element:
                    del path[depth:]
                    break
        elif not tag[4].endswith("/"):
            words = [w for m in _NAMES.finditer(tag[4]) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())]
            # Names of the main part or an article tell of the page's layout; an article inside another is a comment.
            if element == "main" or element == "article" and all(e != "article" for e, _, _ in path):
                words = []
            # A header inside the article holds its title.
            titled = element == "header" and any(e in ("article", "main") for e, _, _ in path)
            aside = element in ASIDE_ELEMENTS and not titled or bool(ASIDE_NAMES.intersection(words))
            name = ".".join([element, *(w for w in words if w and not w.isdigit())])
            path.append((element, name, aside))
    parts.append(page[at:])
    yield from flush()


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """The article's slot for each host: host, slot (names of nested containers, joined by spaces).

    pages has page_id, url and html. Only one row for each page and container is
    shuffled, summed up before.
    """

    def containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, text in zip(*(c.to_pylist() for c in batch.columns)):
                sizes: dict[str, list] = {}
                last: tuple[str, ...] = ()
                for path, aside, found in blocks(text):
                    for depth in range(1, len(path) + 1):
                        size = sizes.setdefault(" ".join(path[:depth]), [0, None])
                        size[0] += path[:depth] != last[:depth]
                    if not aside:
                        size[1] = zlib.crc32(found.encode("utf-8", "replace"), size[1] or 0)
                    last = path
                rows += [(host, page, slot, n, own) for slot, (n, own) in sizes.items()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["host", "page", "slot", "times", "own"])

    # own is a checksum of the text right in the container, outside those within it.
    found = pages.select(_host("url").alias("host"), F.xxhash64("page_id", "url").alias("page"), "html").mapInArrow(
        containers, "host string, page long, slot string, times long, own long")
    # Equal occurrence vectors have equal exclusive ors of (page, times), which partial sums can build.
    slots = found.groupBy("host", "slot").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"),
        F.max("times").alias("times"), F.count("own").alias("texts"), (F.min("own") < F.max("own")).alias("differs"))
    slots = slots.withColumn("slot", F.split("slot", " ")).checkpoint()
    # Only what most pages of the host repeat word for word can lie outside the slot.
    told = slots.join(slots.groupBy("host").agg(F.max("pages").alias("all")), "host").filter(
        "texts > 0 and (differs or texts * 2 <= all or all = 1)")
    # What the first and the last path have in common, all paths between them have too.
    ends = told.groupBy("host").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    classes = slots.join(ends, "host").filter(
        (F.slice("first", 1, F.size("slot")) == F.col("slot")) & (F.slice("last", 1, F.size("slot")) == F.col("slot"))
    ).groupBy("host", "vector").agg(F.max("times").alias("times"), F.max_by("slot", F.size("slot")).alias("inner"))
    return classes.filter("times = 1").groupBy("host").agg(
        F.array_join(F.max_by("inner", F.size("inner")), " ").alias("slot"))


def article(page: str | None, slot: str | None) -> str:
    """The text of a page's slot, a line for each block; of the whole page if it lacks the slot."""
    found = [(" ".join(path) + " ", text) for path, aside, text in blocks(page) if not aside]
    inside = [text for path, text in found if path.startswith(f"{slot} ")]
    return "\n".join(inside or [text for _, text in found])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of each page: adds text, replacing a column of this name.

    pages has page_id, url and html. A null or empty page gives an empty text. A
    page without a host, or alone on it, is judged by its own containers.
    """
    # Written out, so that Spark knows the size when it chooses how to join.
    path = work_dir(pages.sparkSession, "page_templates")
    templates(pages).write.parquet(path)
    host, slot_name = unused(pages, "template_host"), unused(pages, "template_slot")
    known = pages.sparkSession.read.parquet(path).select(F.col("host").alias(host), F.col("slot").alias(slot_name))

    @F.arrow_udf("string")
    def texts(page: pa.Array, slot: pa.Array) -> pa.Array:
        return pa.array([article(p, s) for p, s in zip(page.to_pylist(), slot.to_pylist())], pa.string())

    rest = [F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"]
    return pages.join(known, _host("url") == F.col(host), "left").select(
        *rest, texts(F.col("html"), F.col(slot_name)).alias("text"))
