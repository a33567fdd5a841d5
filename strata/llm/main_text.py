"""Main text of web pages, by markup and by comparison with the nearest page.

A page is read into lines, one per block element.  Elements that never hold the
article (menus, footers, forms, scripts) are left out, and so are elements that
name such a part in their class, id or role.

* A page with an ``article`` or ``main`` element is the text inside it.
* Any other page is compared with the page before it in URL order on the same
  host, or the one after it for the first page of a stretch.  Both pages' lines
  are aligned by their longest common subsequence, and shared lines, which come
  from the site's template, are deleted.  A copy of the page itself, which
  shares every line, is no template and deletes nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.capture_index import url_key

_RAW = frozenset({"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg"})
_LEFT_OUT = frozenset({"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object"})
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CONTAINERS = frozenset({"article", "main"})
_LEFT_OUT_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    header masthead menu modal nav navbar navigation newsletter notice notification popup promo promotion related share sharing sidebar
    social sponsor sponsored subscribe toolbar""".split()
)

_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^<>"']+|"[^"]*"|'[^']*')*+)>""")
_NAMING = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

Line = tuple[str, bool]


def _is_left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join("".join(filter(None, m.groups())) for m in _NAMING.finditer(attributes)).lower()
    return not _LEFT_OUT_NAMES.isdisjoint(_NAME_WORD.findall(names)) and tag not in _INLINE


def page_lines(html: str) -> list[Line]:
    """The lines of a page that may be main text, and whether each stands inside
    an ``article`` or ``main`` element."""
    lines: list[Line] = []
    parts: list[str] = []
    inside = 0
    skipped, depth = "", 0

    def end_line() -> None:
        if line := _SPACE.sub(" ", unescape("".join(parts))).strip():
            lines.append((line, inside > 0))
        parts.clear()

    at = 0
    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if not skipped:
            parts.append(html[at:start])
        if start == len(html):
            break
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html.startswith(("<!", "<?"), start):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
            continue
        found = _TAG.match(html, start)
        if not found:
            if not skipped:
                parts.append("<")
            at = start + 1
            continue
        at, closing, tag = found.end(), bool(found[1]), found[2].lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped:
            opens_article = tag in _CONTAINERS and not closing and not _is_left_out(tag, found[3], False)
            if tag == skipped:
                depth += -1 if closing else 1
            if depth and not (opens_article and skipped in _LEFT_OUT and not inside):
                continue
            skipped = ""
            if not opens_article:
                continue
        if tag not in _INLINE:
            end_line()
        if closing:
            inside -= tag in _CONTAINERS and inside > 0
        elif tag not in _VOID and not found[3].endswith("/"):
            if _is_left_out(tag, found[3], inside > 0):
                skipped, depth = tag, 1
            else:
                inside += tag in _CONTAINERS
    end_line()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for k, line in enumerate(b):
        places[line].append(k)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for k, line in enumerate(a):
        for place in reversed(places.get(line, ())):
            at = bisect_left(ends, place)
            chain = (k, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(place)
                chains.append(chain)
            else:
                ends[at], chains[at] = place, chain
    out, chain = set(), chains[-1] if chains else None
    while chain:
        out.add(chain[0])
        chain = chain[1]
    return out


def main_text(lines: list[Line], nearest: list[Line] | None) -> str:
    """Text of a page, given the lines of the nearest page on its host."""
    if any(inside for _, inside in lines):
        return " ".join(line for line, inside in lines if inside)
    texts = [line for line, _ in lines]
    shared = shared_lines(texts, [line for line, _ in nearest]) if nearest else set()
    if len(shared) == len(texts):
        shared = set()
    return " ".join(line for k, line in enumerate(texts) if k not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Expects ``page_id``, ``url`` and ``html``; other columns are not looked at.
    A NULL or empty html gives an empty text, and a page without a URL is
    compared with others that have none.  Repeated rows each return a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple[str, list[Line]] | None = None
        for batch in batches:
            hosts = [key.partition(")")[0] for key in batch.column(3).to_pylist()]
            pages = [page_lines(html.as_py() or "") for html in batch.column(2)]
            texts = []
            for k, (host, lines) in enumerate(zip(hosts, pages)):
                near = before if before and before[0] == host else None
                if near is None and k + 1 < len(pages) and hosts[k + 1] == host:
                    near = (host, pages[k + 1])
                texts.append(main_text(lines, near and near[1]))
                before = (host, lines)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    ordered = rows.withColumn("key", url_key(F.col("url"))).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
