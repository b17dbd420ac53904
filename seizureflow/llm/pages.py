"""Main text of web pages, by differences between neighbouring pages of a host.

Pages are read as lines, one for each block of text. Within a host they are ordered by URL path and
compared with their neighbour: the longest common subsequence aligns their lines, and lines that both
have are the site's, not the page's. Furniture that names itself in the markup (menus, footers,
adverts, ...) often has other words on each page; it is aligned by its place in the markup, and left
out on pages without a neighbour too. Inside an article or main element a shared line goes only if
most pages of the host have it: two articles may well share a paragraph. It stays if shared lines are
half of the text or more: then the neighbour is a near copy, and they are the page's own. So is the
text of pages of which a neighbour shares every line.

Null and empty html has no text. Pages without a host are compared with each other. Only hashes of
lines are sorted and compared, so a host of any size is spread over many tasks.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import stored
from seizureflow.llm.urls import host_of, path_of

#: Comments, elements whose content isn't markup, and tags.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                    re.I | re.S)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = set("nav header footer aside form menu button select dialog".split())
#: Words in a class, id or role that mark furniture.
NAMES = re.compile(r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?\b_*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
                   r"nav\w*|menu|breadcrumbs?|sidebar|(?<!article[-_])(?<!entry[-_])(?<!post[-_])(?<!story[-_])(?:footer|header)|comments?|disqus|related|share|social|search|login|complementary|contentinfo)(?:\b|_)", re.I)
MAIN = {"article", "main"}
#: Share of the text in article and main elements from which a neighbour that has it is a near copy.
NEAR_COPY = 0.5


class Line(NamedTuple):
    """key: the text, or the place in the markup for furniture (own is None). own: in an article or main element."""

    key: str
    text: str
    own: bool | None


def lines_of(page: str) -> list[Line]:
    lines: list[Line] = []
    words: list[str] = []
    main, skipped, depth, place = 0, "", 0, ""

    def end_block() -> None:
        text = " ".join(references.unescape("".join(words)).split())
        words.clear()
        if text:
            lines.append(Line(place, "", None) if skipped else Line(text, text, main > 0))

    at = 0
    for tag in MARKUP.finditer(page):
        words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            words.append(" ")
        closing = bool(tag[2])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                # a paragraph or list item also ends where the next one begins
                if depth == 0 or not closing and name in ("p", "li"):
                    end_block()
                    skipped, depth = "", 0
            if skipped or closing:
                continue
        if name in MAIN:
            main = max(0, main + (-1 if closing else 1))
        elif not closing and name not in EMPTY and (name in FURNITURE or name != "body" and name != "html" and tag[4] and NAMES.search(tag[4])):
            end_block()
            skipped, depth, place = name, 1, f"<{name}{tag[4]}>"
    words.append(page[at:])
    end_block()
    return lines


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in a of a longest common subsequence of a and b."""
    places = defaultdict(list)
    for j, value in enumerate(b):
        places[value].append(j)
    ends: list[int] = []  # last place in b of the best subsequence of each length
    links: list[tuple[int, tuple | None]] = []
    for i, value in enumerate(a):
        for j in reversed(places.get(value, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            ends[k : k + 1], links[k : k + 1] = [j], [link]
    found, link = [], links[-1] if links else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.pieces(batches, "html"):
        lines = [lines_of(page or "") for page in batch.column("html").to_pylist()]
        texts = tx.texts_of(pa.array([line.key for own in lines for line in own], pa.string()))
        spans = tx.Words(texts.offsets[:-1], texts.offsets[1:], texts.offsets[:-1])
        hashes = iter(tx.hash_words(texts, spans, tx.BYTE_HASH).view("int64").tolist())
        keys = [[next(hashes) for _ in own] for own in lines]
        open_, main = ([[i for i, line in enumerate(own) if line.own is kind] for own in lines] for kind in (False, True))
        sizes = [[len(line.text) for line in own if line.own] for own in lines]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(keys, pa.list_(pa.int64())),
                                          *(pa.array(x, pa.list_(pa.int32())) for x in (open_, main, sizes))],
                                         names=["page_id", "host", "path", "keys", "open", "main", "sizes"])


def _shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shared = [], []
        for page, keys, open_, main, sizes, other, site in zip(*(batch.column(c).to_pylist() for c in ("page_id", "keys", "open", "main", "sizes", "other", "site"))):
            same = set(common_lines(keys, other))
            if same.issuperset(open_) and same.issuperset(main):
                continue
            gone = [i for i in open_ if i in same]
            if sum(size for i, size in zip(main, sizes) if i in same) < NEAR_COPY * sum(sizes):
                gone += [i for i in main if i in same and keys[i] in (site or ())]
            if gone:
                ids.append(page)
                shared.append(gone)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], names=["page_id", "gone"])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows from 0 in the given order, without bringing them together in one task."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("nth")), "ordered")
    sizes = dict(ranges.groupBy("range").count().collect())
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    firsts = F.create_map(*(F.lit(x).cast("long") for pair in before.items() for x in pair)) if before else F.create_map().cast("map<long,long>")
    return ranges.withColumn("number", F.col("nth").bitwiseAND((1 << 33) - 1) + firsts[F.col("range").cast("long")]).drop("range", "nth")


def extract_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text (its blocks joined by newlines) and n_chars of every page."""
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    lines = stored(named.mapInArrow(_hashed_lines, "page_id long, host string, path string, keys array<long>, open array<int>, main array<int>, sizes array<int>"), "lines")
    order = _numbered(lines, "host", "path", "page_id")
    # neighbours are pairs in the order of each host; an odd last page is compared with the one before it
    hosts = order.groupBy("host").agg(F.min("number").alias("first"), F.count("*").alias("pages"))
    # lines that most pages have in their main text; a host has at most twice as many as a page has lines
    own = lines.select("host", F.explode(F.array_distinct(F.transform("main", lambda i: F.col("keys")[i]))).alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
    site = own.join(hosts, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("key").alias("site"))
    hosts = hosts.join(site, "host", "left")
    nth = F.col("number") - F.col("first")
    pair = F.greatest(F.lit(0), F.least(F.floor(nth / 2), F.floor(F.col("pages") / 2) - 1))
    within = Window.partitionBy("host", "pair").orderBy("number")
    # dealt by pair, so that a large host doesn't land in one task
    paired = order.join(hosts, "host").withColumn("pair", pair).repartition("host", "pair").withColumn("other", F.coalesce(F.lead("keys").over(within), F.lag("keys").over(within)))
    gone = stored(paired.where("other is not null and size(open) + size(main) > 0").select("page_id", "keys", "open", "main", "sizes", "other", "site")
                  .mapInArrow(_shared_lines, "page_id long, gone array<int>"), "shared-lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches, "html"):
            texts = []
            for page, shared in zip(batch.column("html").to_pylist(), batch.column("gone").to_pylist()):
                shared = set(shared or ())
                texts.append("\n".join(line.text for i, line in enumerate(lines_of(page or "")) if line.own is not None and i not in shared))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").join(gone, "page_id", "left").mapInArrow(run, "page_id long, url string, text string, n_chars long")
