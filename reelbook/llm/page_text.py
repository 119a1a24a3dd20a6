"""Main text of web pages, without their menus, adverts and other boilerplate.

Markup settles most of it: blocks inside an article or main element are the text, and
elements for menus, forms, notices, adverts or comments are not. Pages without an article
element need evidence from their site. The words around the articles of all its pages form
one stream, whose suffixes are sorted; a sequence of eight words or more that begins
suffixes of distinct pages is boilerplate. Such sequences go, and the unique runs stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import table
from reelbook.session import materialize

REPEATED_WORDS = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre
section summary table tbody td tfoot th thead tr ul""".split())
_OUTSIDE = frozenset("nav header footer aside form menu dialog button select head".split())
_OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner
breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo
promotion related search share sharing sidebar social sponsor sponsored subscribe widget
widgets""".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_outside(tag: str, attributes: str) -> bool:
    if tag in _OUTSIDE:
        return True
    if not attributes or tag in ("html", "body", "main") or tag in _VOID:
        return False
    names = " ".join(x or y or z for x, y, z in _NAMES.findall(attributes)).lower().split()
    # A heading "section-header" or a paragraph "share-price" is text: there, all parts must fit.
    fit = all if tag in _TEXT_BLOCKS else any
    return any(fit(part in _OUTSIDE_NAMES for part in re.split("[_-]+", name)) for name in names)


def blocks(html: str) -> list[tuple[str, str]]:
    """(place, text) of the page's blocks: "main" in an article, "loose" elsewhere, else "outside"."""
    found: list[tuple[str, str]] = []
    parts: list[str] = []
    outside, depth = "", 0  # the element whose content is left out, and how often it is nested
    within: Counter[str] = Counter()  # blocks open inside it
    inside, seen_main, at = 0, False, 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(("outside" if outside else "main" if inside else "loose", text))

    for token in _TOKEN.finditer(html):
        parts.append(html[at:token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing, attributes = token[2] or token[5], token[4] or token[7] or ""
        if tag in _BLOCKS or tag in _OUTSIDE:
            flush()
        elif tag == "br":
            parts.append(" ")
        is_main = tag in ("article", "main")
        if outside and tag in _BLOCKS:
            if outside == "p":  # any block ends a paragraph
                ended = not closing or tag != "p"
            elif closing:  # the end of a parent ends all that it holds
                ended = tag not in ("p", outside) and not within[tag]
            else:
                ended = tag == outside == "li" and not within["ul"] + within["ol"]
            if ended:
                outside, depth = "", 0
            elif tag != outside and (not closing or within[tag]):
                within[tag] += -1 if closing else 1
        if outside:
            if is_main and not closing and not seen_main and not _is_outside(tag, attributes):
                outside, depth = "", 0  # an element left open before the article
            else:
                depth += (tag == outside) * (-1 if closing else 1)
                if depth == 0:
                    outside = ""
                continue
        if closing:
            inside -= is_main and inside > 0
        elif _is_outside(tag, attributes):
            outside, depth = tag, 1
            within.clear()
        elif is_main:
            inside, seen_main = inside + 1, True
    parts.append(html[at:])
    flush()
    return found


def _parsed(pages: DataFrame) -> DataFrame:
    """Per row: page_id, url, host, key, ``text`` of its article (null without one), and the
    other blocks: ``frame`` (all of them) and ``loose`` (those that markup leaves open)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                found = blocks(html)
                main = [t for place, t in found if place == "main"]
                rows.append(("\n".join(main) if main else None,
                             [t for place, t in found if place != "main"],
                             [] if main else [t for place, t in found if place == "loose"]))
            out = pd.DataFrame(rows, columns=["text", "frame", "loose"])
            yield pd.concat([batch.drop(columns="html"), out], axis=1).astype({"page_id": "Int64"})

    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][^:]*://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"),
                        F.xxhash64("page_id", "url", html).alias("key"), html.alias("html")).mapInPandas(
        run, "page_id long, url string, host string, key long, text string, "
             "frame array<string>, loose array<string>")


def _sequences(texts: list[str], length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; sequences may run over blocks."""
    words = np.fromiter((xxhash.xxh64_intdigest(w) for t in texts for w in t.split()), np.uint64)
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        out = (out ^ words[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _site_sequences(parsed: DataFrame, length: int) -> DataFrame:
    """(host, sequence) for word sequences that distinct pages of a host share.

    A task concatenates the streams of the pages it holds and sorts their suffixes; of
    suffixes that begin alike one row leaves it, with the first and last page. These rows
    meet by sequence, so a site of any size is spread over all tasks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            streams = [_sequences(list(frame), length) for frame in batch["frame"]]
            page = np.repeat(np.arange(len(batch)), [len(s) for s in streams])
            if not len(page):
                continue
            host = pd.factorize(batch["host"])[0][page]
            stream = np.concatenate(streams)
            keys = batch["key"].to_numpy()[page]
            order = np.lexsort((keys, stream, host))  # suffixes by site and their first words
            same = (np.diff(stream[order]) == 0) & (np.diff(host[order]) == 0)
            first = np.flatnonzero(np.concatenate([[True], ~same]))
            last = np.append(first[1:], len(order)) - 1
            yield pd.DataFrame({"host": batch["host"].to_numpy()[page[order[first]]],
                                "sequence": stream[order[first]],
                                "low": keys[order[first]], "high": keys[order[last]]})

    return (parsed.select("host", "key", "frame")
            .mapInPandas(run, "host string, sequence long, low long, high long")
            .groupBy("host", "sequence").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .filter("low != high").select("host", "sequence"))


def extract_pages(pages: DataFrame, length: int = REPEATED_WORDS) -> DataFrame:
    """Per row: page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one line feed in page order. Null html and pages without text
    give an empty text. Repeated rows count as one page of their site.
    """
    parsed = _parsed(pages)  # parsed again for each use, which is cheaper than storing all texts
    open_rows = materialize(parsed.filter(F.size("loose") > 0).drop("text", "frame"), "open-pages")
    open_pages = open_rows.select("key", "host", "loose").dropDuplicates(["key"])

    @F.pandas_udf("array<long>")
    def sequences(loose: pd.Series) -> pd.Series:
        return pd.Series([_sequences(list(x), length) for x in loose])

    @F.pandas_udf("string")
    def unique_runs(loose: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for texts, common in zip(loose, repeated, strict=True):
            found = _sequences(list(texts), length)
            covered = np.zeros(sum(len(t.split()) for t in texts), bool)
            for start in np.flatnonzero(np.isin(found, [] if common is None else common)):
                covered[start:start + length] = True
            kept, at = [], 0
            for text in texts:
                words = text.split()
                left = [w for w, c in zip(words, covered[at:], strict=False) if not c]
                at += len(words)
                kept += [" ".join(left)] if left else []
            out.append("\n".join(kept))
        return pd.Series(out)

    repeated = (open_pages.select("key", "host", F.explode(F.array_distinct(sequences("loose"))).alias("sequence"))
                .join(_site_sequences(parsed, length), ["host", "sequence"])
                .groupBy("key").agg(F.collect_list("sequence").alias("repeated")))
    settled = open_pages.join(repeated, "key", "left").select(
        "key", unique_runs("loose", "repeated").alias("unique"))
    judged = open_rows.join(settled, "key", "left").select("page_id", "url", F.coalesce("unique", F.lit("")).alias("text"))
    others = parsed.filter(F.size("loose") == 0).select("page_id", "url", F.coalesce("text", F.lit("")).alias("text"))
    return others.unionByName(judged).withColumn("n_chars", F.length("text").cast("long"))


def query_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_pages(table(spark, tables_dir, "pages"))
