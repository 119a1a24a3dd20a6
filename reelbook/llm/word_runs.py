"""Finding passages that repeat a few words over and over.

A run is a stretch of words that is periodic: words ``period`` apart are equal. Runs are
found with a dictionary of basic factors, which names every stretch of 1, 2, 4, 8, ... words
so that equal stretches share a name. The names of one length follow from pairs of names of
the length before. Where a stretch of a run comes again, its next occurrence lies exactly one
period further, and so do the one after it and those of its neighbours. So for each length,
successors no further away than the length form arithmetic progressions, and each unbroken
series of neighbours with the same distance is one run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.corpus import carried

SHORTEST_RUN = 6     # words
FEWEST_PERIODS = 4   # the proof that a series of successors is a whole run needs three
WORDS_AT_ONCE = 200_000  # texts are named together up to this many words; a longer one alone


def periodic_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``symbols`` are the words of one or several texts in a row, as numbers; no number may
    stand in two texts.
    """
    found = [np.empty((0, 3), np.int64)]
    at, names, length = np.arange(len(symbols)), symbols, 1
    while len(at):
        order = np.argsort(names, kind="stable")
        places, ordered = at[order], names[order]
        same = ordered[1:] == ordered[:-1]
        step = np.diff(places)
        near = same & (step <= length) & (2 * step > length)  # each period belongs to one length
        found.append(_series(places[:-1][near], step[near], length))

        recurs = np.append(same, False) | np.insert(same, 0, False)
        label = np.insert(np.cumsum(~same), 0, 0)
        named = np.full(len(symbols) + length, -1)
        named[places[recurs]] = label[recurs]
        at = np.flatnonzero((named[:-length] >= 0) & (named[length:] >= 0))
        names = named[at] * (label[-1] + 1) + named[at + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _series(starts: np.ndarray, periods: np.ndarray, length: int) -> np.ndarray:
    """The runs behind neighbouring ``starts`` whose stretch of ``length`` comes again after ``periods``."""
    order = np.argsort(starts)
    starts, periods = starts[order], periods[order]
    breaks = (np.diff(starts) != 1) | (np.diff(periods) != 0)
    first = np.flatnonzero(np.insert(breaks, 0, True)[:len(starts)])
    last = np.flatnonzero(np.append(breaks, True)[:len(starts)])
    whole = starts[last] - starts[first] + length + periods[first]
    runs = np.column_stack([starts[first], whole, periods[first]])
    return runs[whole >= np.maximum(SHORTEST_RUN, FEWEST_PERIODS * periods[first])]


def _judged(texts: list[list[bytes]]) -> Iterator[tuple]:
    """Per text: starts, lengths and periods of its runs, and its words without the repeats."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ids = np.fromiter((numbers[w] for words in texts for w in words), np.int64, int(sizes.sum()))
    runs = periodic_runs(ids + np.repeat(np.arange(len(texts)), sizes) * len(numbers))
    ends = np.cumsum(sizes)
    repeats = np.zeros(len(ids) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(repeats) == 0
    cuts = np.searchsorted(runs[:, 0], np.insert(ends, 0, 0))
    for words, end, low, high in zip(texts, ends, cuts[:-1], cuts[1:], strict=True):
        begin = end - len(words)
        if high > low:
            words = [w for w, s in zip(words, stays[begin:end], strict=True) if s]
        mine = runs[low:high]
        yield mine[:, 0] - begin, mine[:, 1], mine[:, 2], b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents as carried, plus ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` is an array of (start, length, period) in words, by start and period: every
    stretch of at least six words and four periods that is periodic with this smallest period
    and can't be extended. ``collapsed`` keeps of each run only its first period, with words
    joined by one space; a word stays unless a run repeats it. Null and empty texts have no
    words and no runs. Repeated rows are judged alike, each on its own. A text is never cut:
    one task holds the text at hand and a few numbers for each of its words.
    """

    @F.pandas_udf("n_words long, start array<long>, length array<long>, period array<long>, collapsed string")
    def judge(column: pd.Series) -> pd.DataFrame:
        rows, waiting, words = [], [], 0
        for text in column:
            waiting.append(text.encode().split())
            words += len(waiting[-1])
            if words >= WORDS_AT_ONCE:
                rows += [(len(w), *found) for w, found in zip(waiting, _judged(waiting), strict=True)]
                waiting, words = [], 0
        rows += [(len(w), *found) for w, found in zip(waiting, _judged(waiting), strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])

    found = carried(docs).select("row", "doc", judge("text").alias("found"))
    return found.select("row", "doc", "found.n_words",
                        F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
                        "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its most repetitive run, and digests of all runs and of the collapsed text.

    The run with the most periods counts, then the earliest, then the one with the shortest
    period; without a run its four columns are null. A run is written as
    ``start,length,period`` on a line of its own.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"),
        r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r.start, r.length, r.period)), "")
    period = -F.col("best.period")
    return collapse_runs(docs).withColumn("best", best).select(
        F.col("doc").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length"), period.alias("period"),
        F.floor(F.lit(1000) * F.col("best.length") / period).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
