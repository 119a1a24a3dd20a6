"""Groups of near-duplicate documents by HyperMinHash signatures.

A signature has 128 registers. The top bits of a shingle's hash choose the register, which
keeps the smallest remaining hash in 16 bits: the number of leading zeros and the bits
after them. Four registers make a band; documents that share a band are candidates. The
registers also give an estimate of the similarity, corrected for registers that are equal
by chance, which settles clearly different pairs. All others are compared on their full
shingle sets.

Documents with the same set are one text class. Within a bucket every class is first
compared with one of them only; then just those pairs are left whose classes are not
yet in one group, so a large group of copies never expands into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.components import connected_components
from reelbook.llm.corpus import carried, table
from reelbook.session import materialize

REGISTERS = 128
BAND = 4  # registers in a band: 32 bands miss a pair of similarity 0.8 once in 20 million
MANTISSA = 10  # bits after the leading zeros; the other 6 count the zeros
_SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
# For each register the order in which an empty one looks for a filled one.
_DONORS = np.argsort(np.random.default_rng(1).random((REGISTERS, REGISTERS)), axis=1)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, with A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle; without words, none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, min(len(words), 1))
    out = np.full(count, min(len(words), width), np.uint64)
    for k in range(min(len(words), width)):
        out = (out ^ hashes[k:k + count]) * _SPREAD[0]
        out ^= out >> np.uint64(29)
    for shift, factor in ((30, _SPREAD[1]), (27, _SPREAD[2])):
        out = (out ^ (out >> np.uint64(shift))) * factor
    return np.unique(out ^ (out >> np.uint64(31)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """128 registers of 16 bits. Empty ones copy a filled one, chosen alike in every document.

    Filled ones stay as they are, so they also line up with those of a document that has
    other empty registers or none.
    """
    bits = np.uint64(64 - REGISTERS.bit_length() + 1)
    register = (hashes >> bits).astype(np.int64)
    first = np.flatnonzero(np.diff(register, prepend=-1))  # sorted: the smallest of its register
    rest = (hashes[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.float64)
    mantissa, exponent = np.frexp(np.maximum(rest, 1))
    packed = ((int(bits) - exponent).astype(np.int64) << MANTISSA) | (
        (mantissa * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    out = np.full(REGISTERS, -1)
    out[register[first]] = packed
    if len(first) < REGISTERS:
        donor = _DONORS[np.arange(REGISTERS), (out >= 0)[_DONORS].argmax(axis=1)]
        out = np.where(out >= 0, out, out[donor])
    return out.astype("<u2")


def sketch(hashes: np.ndarray) -> np.ndarray:
    """512 bits, in eight numbers: whether an odd number of shingles falls on each."""
    odd = np.bincount((hashes & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def _may_link(percent: int):
    """False only where two sets, of ``sketch`` and ``sketch_b``, can't be similar enough.

    Shared shingles cancel out, so each bit in which the sketches differ stands for at
    least one shingle that only one set has; a link allows few of those.
    """
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(8)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("n_shingles_b"))


def _first_shared_band():
    """Whether ``registers`` and ``registers_b`` are equal in no band before ``band``."""
    return F.expr(f"""forall(sequence(0, {REGISTERS // BAND - 1}), i -> i >= band OR
        substring(registers, i * {2 * BAND} + 1, {2 * BAND}) != substring(registers_b, i * {2 * BAND} + 1, {2 * BAND}))""")


def estimated_similarity(a: bytes, b: bytes) -> float:
    """Share of equal registers, less those that different texts have equal by chance."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    zeros = np.bincount(x >> MANTISSA, minlength=64) / REGISTERS
    others = np.bincount(y >> MANTISSA, minlength=64) / REGISTERS
    chance = float(zeros @ others) / (1 << MANTISSA)
    return (float((x == y).mean()) - chance) / (1 - chance)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc, version (hash of the text), n_shingles, node (digest of the set), registers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, width)
                node = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                rows.append((len(found), node, signature(found).tobytes() if len(found) else None, sketch(found)))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "registers", "sketch"])
            yield pd.concat([batch[["doc", "version"]], out], axis=1)

    return (carried(docs).select("doc", F.xxhash64("text").alias("version"), "text")
            .mapInPandas(run, "doc long, version long, n_shingles long, node binary, registers binary, "
                  "sketch array<long>"))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int,
              percent: int) -> DataFrame:
    """Pairs (a, b) of classes whose full sets are at least ``percent`` similar."""

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        # Six standard errors below the limit; small sets fill few registers of their own.
        limit = percent / 100
        margin = 6 * np.sqrt(limit * (1 - limit) / np.minimum(n, REGISTERS))
        return pd.Series([estimated_similarity(x, y) for x, y in zip(a, b, strict=True)]) >= limit - margin

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        last, known, out = None, None, []
        for x, y in zip(a, b, strict=True):
            if x != last:
                last, known = x, shingles(x, width)
            other = shingles(y, width)
            common = len(np.intersect1d(known, other, assume_unique=True))
            out.append(100 * common >= percent * (len(known) + len(other) - common))
        return pd.Series(out)

    side = lambda s: classes.select(F.col("node").alias(s), F.struct(
        "doc", "version", "n_shingles", "registers").alias(f"of_{s}"))
    text = lambda s: texts.select("doc", "version", F.col("text").alias(f"text_{s}"))
    same = lambda s: (F.col(f"doc_{s}").eqNullSafe(F.col("doc"))
                      & (F.col(f"version_{s}") == F.col("version")))
    likely = (pairs.join(side("b"), "b").join(side("a"), "a")
              .filter(100 * F.least("of_a.n_shingles", "of_b.n_shingles")
                      >= percent * F.greatest("of_a.n_shingles", "of_b.n_shingles"))
              .filter(possible("of_a.registers", "of_b.registers",
                               F.least("of_a.n_shingles", "of_b.n_shingles")))
              .select("a", "b", *[F.col(f"of_{s}.{c}").alias(f"{c}_{s}")
                                  for s in "ab" for c in ("doc", "version")]))
    return (likely.join(text("b"), same("b")).drop("doc", "version").join(text("a"), same("a"))
            .filter(linked("text_a", "text_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: doc_id, version, n_shingles, component_id and kept.

    Documents are linked when the shared part of their shingle sets is at least
    ``percent`` of the union; component_id is the smallest doc_id reachable and ``kept``
    marks the document that has it. Documents without words stay alone. Repeated rows
    share their result; a row without a doc_id is kept when no document with one is in its
    component.
    """
    rows = materialize(signatures(docs, width), "signatures")
    classes = materialize(
        rows.filter(F.col("node").isNotNull()).groupBy("node")
        .agg(F.min(F.struct(F.isnull("doc"), "doc", "version")).alias("at"), F.min("doc").alias("least"),
             F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
             F.first("sketch").alias("sketch"))
        .select("node", "at.doc", "at.version", "least", "n_shingles", "registers", "sketch"), "classes")
    texts = carried(docs).select("doc", F.xxhash64("text").alias("version"), "text")
    # Rows without an id are told apart by their text alone, so each text is there once.
    texts = texts.filter("doc IS NOT NULL").union(texts.filter("doc IS NULL").dropDuplicates(["version"]))
    buckets = ["band", "key"]
    bands = F.expr(f"""inline(transform(sequence(0, {REGISTERS // BAND - 1}), i -> struct(
        i AS band, substring(registers, i * {2 * BAND} + 1, {2 * BAND}) AS key)))""")
    members = classes.select("node", bands)
    shared = members.groupBy(*buckets).agg(F.count("*").alias("size")).filter("size > 1")
    members = materialize(members.join(shared, buckets), "members")
    # A bucket's hub is the class that meets most others, in one order for all bands: the text
    # that many were copied from gathers them all, and a class meets few different hubs.
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = (members.join(reach, "node").groupBy(*buckets)
            .agg(F.max_by("node", F.struct("reach", "node")).alias("hub")))
    members = materialize(members.drop("size").join(hubs, buckets), "members")
    stars = members.filter(F.col("node") != F.col("hub")).select(
        F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_verified(stars, classes, texts, width, percent), "links")

    # Pairs within a bucket whose classes are still in different groups, each from its first band.
    grouped = (members.join(connected_components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (grouped.groupBy(*buckets).agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter(F.col("low") != F.col("high")).select(*buckets))
    compared = ["n_shingles", "sketch", "registers"]
    grouped = materialize(grouped.filter(F.col("node") != F.col("hub")).join(mixed, buckets).drop("hub")
                          .join(classes.select("node", *compared), "node"), "grouped")
    other = grouped.select(*buckets, F.col("node").alias("b"),
                           *[F.col(c).alias(f"{c}_b") for c in ("component", *compared)])
    pairs = (grouped.join(other, buckets).filter(F.col("component") < F.col("component_b"))
             .filter((100 * F.col("n_shingles") >= percent * F.col("n_shingles_b"))
                     & (100 * F.col("n_shingles_b") >= percent * F.col("n_shingles")) & _may_link(percent)
                     & _first_shared_band())
             .select(F.col("node").alias("a"), "b"))
    more = materialize(_verified(pairs, classes, texts, width, percent), "links")
    found = (classes.select("node", "least")
             .join(connected_components(links.union(more)), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(smallest, "component").select("node", "component_id")
    return (rows.join(found, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc"))
                        .otherwise(F.col("component_id")))
            .select(F.col("doc").alias("doc_id"), "version", "n_shingles", "component_id",
                    F.col("doc").eqNullSafe(F.col("component_id")).alias("kept")))


def query_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=85).drop("version")
