"""Judging web addresses by the template of their path.

Explicit rules decide the addresses they fit, and label them for the rest. Each host has a
tree of path segments. Segments that hold only a small part of their node's pages, such as
article numbers, become one wildcard; the tree then has few branches, however many pages the
host has. Sibling branches that divide their pages in the same way, with labels that don't
contradict each other, are merged, so that a section without labels is judged with its like.
A template is rejected when few of its labelled pages are allowed ones. The share is smoothed
towards allowing, so it takes several blocked pages, and a host without labels is never
rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.llm.corpus import table
from reelbook.session import materialize

# (host with its subdomains, start of the path, verdict)
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
TREE_DEPTH = 6        # what follows in a longer path counts as one segment
LITERAL_SHARE = 0.05  # a segment with less of its node's pages becomes a wildcard
LITERAL_PAGES = 5
WILDCARD = "*"
SAME_DIVISION = 0.25  # largest distance between the page shares of branches that merge
SAME_PURITY = 0.3     # and between their shares of allowed pages
PRIOR_PAGES = 5       # allowed pages added to each template's labelled ones
LEAST_PURITY = 0.3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null address or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(size, rule, verdict) of the longest rule that fits, or null."""
    fits = [F.when(((host == of) | host.endswith("." + of)) & path.startswith(start),
                   F.struct(F.lit(len(of + start)).alias("size"), F.lit(of + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for of, start, verdict in rules]
    return F.greatest(*fits, F.lit(None), F.lit(None))


def _generalised(urls: DataFrame) -> DataFrame:
    """``urls`` (host, segments, ...) with ``template``, an array of segments and wildcards.

    One level of all trees at a time. A node keeps its larger segments, at most twenty, so a
    busy host's segments are counted where they lie and never gathered.
    """
    urls = urls.withColumn("template", F.array().cast("array<string>"))
    depth = urls.agg(F.max(F.size("segments"))).first()[0] or 0
    node = ["host", "template"]
    for level in range(depth):
        urls = materialize(urls, "url-level")
        inner = urls.filter(F.size("segments") > level)
        children = inner.groupBy(*node, F.col("segments")[level].alias("segment")).agg(F.count("*").alias("pages"))
        most = Window.partitionBy(*node).orderBy(F.desc("pages"), "segment")
        large = (children.filter(F.col("pages") >= LITERAL_PAGES).withColumn("place", F.row_number().over(most))
                 .filter(F.col("place") <= int(1 / LITERAL_SHARE)))
        whole = inner.groupBy(*node).agg(F.count("*").alias("whole"))
        literals = (large.join(whole, node).filter(F.col("pages") >= LITERAL_SHARE * F.col("whole"))
                    .groupBy(*node).agg(F.collect_set("segment").alias("literals")))
        here = F.col("segments")[level]
        step = F.when(F.array_contains("literals", here), here).otherwise(F.lit(WILDCARD))
        urls = urls.join(literals, node, "left").withColumn("template", F.when(
            F.size("segments") > level, F.array_append("template", F.coalesce(step, F.lit(WILDCARD))))
            .otherwise(F.col("template"))).drop("literals")
    return materialize(urls, "url-templates")


class Branch:
    """Pages, and allowed and blocked ones, below one node of a host's tree."""

    def __init__(self):
        self.pages = self.allowed = self.blocked = 0
        self.children: defaultdict[str, Branch] = defaultdict(Branch)
        self.rows: list[int] = []  # the templates that end here

    def add(self, segments: list[str], row: int, counts: tuple[int, int, int]) -> None:
        self.pages += counts[0]
        self.allowed += counts[1]
        self.blocked += counts[2]
        if segments:
            self.children[segments[0]].add(segments[1:], row, counts)
        else:
            self.rows.append(row)

    def purity(self) -> float:
        return (self.allowed + PRIOR_PAGES) / (self.allowed + self.blocked + PRIOR_PAGES)

    def division(self) -> dict[tuple, float]:
        """Share of the pages by where they end: here or in one of the branches below."""
        shares = {(): (self.pages - sum(c.pages for c in self.children.values())) / self.pages}
        for name, child in self.children.items():
            shares |= {(name, *end): child.pages / self.pages * share for end, share in child.division().items()}
        return shares

    def like(self, other: Branch) -> bool:
        mine, theirs = self.division(), other.division()
        apart = sum(abs(mine.get(k, 0) - theirs.get(k, 0)) for k in mine.keys() | theirs.keys()) / 2
        labelled = self.allowed + self.blocked and other.allowed + other.blocked
        return apart <= SAME_DIVISION and not (labelled and abs(self.purity() - other.purity()) > SAME_PURITY)

    def absorb(self, other: Branch) -> None:
        self.pages += other.pages
        self.allowed += other.allowed
        self.blocked += other.blocked
        self.rows += other.rows
        for name, child in other.children.items():
            self.children[name].absorb(child)

    def merge_alike(self) -> None:
        """Joins similar children, labelled ones first, then those of each joined child.

        A child that is like several that differ in labels joins the one with most allowed pages.
        """
        merged: dict[str, Branch] = {}
        order = sorted(self.children.items(), key=lambda c: (-(c[1].allowed + c[1].blocked), c[0]))
        for name, child in order:
            fitting = max((m for m in merged if merged[m].like(child)), key=lambda m: merged[m].purity(), default=None)
            if fitting is None:
                merged[name] = child
            else:
                merged[f"{fitting}|{name}"] = merged.pop(fitting)
                merged[f"{fitting}|{name}"].absorb(child)
        self.children = defaultdict(Branch, merged)
        for child in merged.values():
            child.merge_alike()

    def judged(self, path: str = "") -> Iterator[tuple[int, str, float]]:
        """(row, merged template, purity) of every template below."""
        ending = Branch()
        ending.allowed = self.allowed - sum(c.allowed for c in self.children.values())
        ending.blocked = self.blocked - sum(c.blocked for c in self.children.values())
        for row in self.rows:
            yield row, path or "/", ending.purity()
        for name, child in self.children.items():
            yield from child.judged(f"{path}/{name}")


def _judge_host(templates: pd.DataFrame) -> pd.DataFrame:
    root = Branch()
    for row, t in enumerate(templates.itertuples()):
        root.add(list(t.template), row, (t.pages, t.allowed, t.blocked))
    root.merge_alike()
    judged = pd.DataFrame(root.judged(), columns=["row", "merged", "purity"]).set_index("row").sort_index()
    return templates[["host", "template"]].assign(merged=judged["merged"].to_numpy(), purity=judged["purity"].to_numpy())


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, template and purity.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits the page, named
    in ``rule``, else ``block`` where the template's smoothed share of allowed pages is below
    0.3. A rule fits its host and all subdomains if the path starts with the rule's. Rules are
    a short list, tried one by one. Null addresses and those without ``://`` have an empty host
    and path. Repeated pages count as often as they are there.
    """
    host, path = address_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    segments = F.filter(F.split("path", "/", TREE_DEPTH + 1), lambda s: s != "")
    urls = urls.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"), segments.alias("segments"))
    urls = _generalised(urls)
    templates = urls.groupBy("host", "template").agg(
        F.count("*").alias("pages"), F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked"))
    judged = templates.groupBy("host").applyInPandas(
        _judge_host, "host string, template array<string>, merged string, purity double")
    method = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return urls.join(judged, ["host", "template"]).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", method).alias("verdict"), F.col("merged").alias("template"), "purity")


def query_judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_urls(table(spark, tables_dir, "pages"))
