"""Packing tokenized documents into sequences of fixed length.

Best-fit decreasing gives the first packing. A local search then takes the emptiest
sequence and gives its pieces away: a piece moves where it fits, is exchanged for one
smaller piece of another sequence, or two are exchanged for one. Every step fills a fuller
sequence further, so the sum of squared fills grows, until the emptiest one is empty.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbook.llm.corpus import WORD_GAPS, carried, table, tokenizer_file
from reelbook.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_GROUP = 20_000  # packed together in one task; costs at most about one sequence each
END_MARK = "\0"
# How the vocabulary splits words in lower case: endings after an apostrophe, letters, single
# digits, other characters. The same for ASCII alone is faster.
WORD_PARTS = regex.compile(r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)\s*")
ASCII_PARTS = re.compile(r"('s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+)\s*", re.ASCII)
SPACE = regex.compile(r"\A\s+")


class TokenEncoder:
    """Ids of whole texts as little-endian 32-bit bytes, equal to the tokenizer's own.

    The vocabulary merges pairs of neighbours in the order of their ids, and marks the last
    character of each part of a word. tiktoken merges in the same order and several times
    faster, with a zero byte as the mark. Texts that hold a zero byte, the name of a special
    token or characters unknown to Python's Unicode tables go through the tokenizer itself.
    """

    def __init__(self, tokenizer_path: str):
        self.path = tokenizer_path
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.unlike_words = [t.content for t in tokenizer.get_added_tokens_decoder().values()] + [END_MARK]
        byte_of = _bytes_by_letter()
        ranks = {}
        for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
            ends = token.endswith("</w>")
            raw = bytes(byte_of[c] for c in token.removesuffix("</w>"))
            ranks[raw + END_MARK.encode() * ends] = number
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks,
                                        special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Loaded when a text needs it, as it takes more memory than all the rest."""
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.unlike_words) or (
                not text.isascii() and "Cn" in map(unicodedata.category, set(text))):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if text.isascii():
            parts = ASCII_PARTS.sub(rf"\1{END_MARK}", text.lower().lstrip(WORD_GAPS))
        else:  # lower() alone would turn a capital sigma at a word's end into another letter
            lower = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            parts = WORD_PARTS.sub(rf"\1{END_MARK}", SPACE.sub("", lower))
        return self.merges.encode_to_numpy(parts).astype("<u4", copy=False).tobytes()


def _bytes_by_letter() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> TokenEncoder:
    return TokenEncoder(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``tokens`` ids per document: doc_id, piece, start, length, ids_crc32.

    Each document's ids end with id 1. Only longer documents are cut, into full pieces and
    a rest. Null text counts as empty and gives the end id alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        end = struct.pack("<I", END_ID)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"].astype("Int64"), batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})

    return carried(docs).select("doc", "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers by best-fit decreasing."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)  # bins with this much room left
    rooms = 0  # bit r is set while a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins


def empty_by_swaps(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fewer bins where moves and swaps out of the emptiest ones can empty them."""
    fill = np.array([int(lengths[b].sum()) for b in bins], dtype=np.int64)
    least = -(-int(fill.sum()) // capacity)
    home = np.empty(len(lengths), dtype=np.int64)
    for number, items in enumerate(bins):
        home[items] = number
    count = len(bins)
    for donor in np.argsort(fill, kind="stable").tolist():
        if count <= least:
            break
        open_items = np.flatnonzero((fill[home] < capacity) & (home != donor))
        while fill[donor]:
            mine = sorted(np.flatnonzero(home == donor), key=lambda i: -lengths[i])
            singles = [(i,) for i in mine]
            couples = list(zip(mine, mine[1:], strict=False))
            if not _give(singles + couples, donor, open_items, home, fill, lengths, capacity):
                break
        count -= not fill[donor]
    order = np.argsort(home, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(home[order])) + 1)]


def _give(offers, donor, open_items, home, fill, lengths, capacity) -> bool:
    """One step out of ``donor`` that makes the sum of squared fills grow."""
    room = capacity - fill
    room[donor] = -1
    for offer in offers:
        size = int(lengths[list(offer)].sum())
        fits = np.flatnonzero((room >= size) & (fill >= fill[donor]))
        if len(fits):  # move: to the fullest bin with room
            target, back = int(fits[np.argmin(room[fits])]), None
        else:  # exchange for a smaller piece, where that fills the other bin best
            theirs = lengths[open_items]
            swaps = open_items[(theirs < size) & (theirs + room[home[open_items]] >= size)
                               & (fill[home[open_items]] >= fill[donor])]
            if not len(swaps):
                continue
            back = int(swaps[np.lexsort((lengths[swaps], lengths[swaps] + room[home[swaps]]))[0]])
            target = int(home[back])
            home[back] = donor
        home[list(offer)] = target
        moved = size - (int(lengths[back]) if back is not None else 0)
        fill[target] += moved
        fill[donor] -= moved
        return True
    return False


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS,
                per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` (with column ``length``) plus sequence_id and gapless offset.

    Pieces are dealt evenly, whatever their document, into groups of about ``per_group``;
    each group is packed in one task, so memory does not grow with the input.
    """
    pieces = materialize(pieces, "pieces")  # so that a repeated task deals them alike
    groups = max(1, -(-pieces.count() // per_group))
    names = [f"`{c}`" for c in pieces.columns]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(dtype=np.int64)
        bins = empty_by_swaps(best_fit(lengths, tokens), lengths, tokens)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.fromiter(map(len, bins), dtype=np.int64)
        ends = np.cumsum(lengths[order])
        firsts = np.cumsum(sizes) - sizes
        before = np.repeat((ends - lengths[order])[firsts], sizes)
        first_id = int(group["_group"].iloc[0]) << 32
        return group.drop(columns="_group").iloc[order].assign(
            sequence_id=first_id + np.repeat(np.arange(len(bins)), sizes),
            offset=ends - lengths[order] - before)

    schema = ", ".join(f"{n} {t}" for n, t in zip(names, dict(pieces.dtypes).values(), strict=True))
    number = F.monotonically_increasing_id()
    dealt = F.pmod(number.bitwiseAND((1 << 33) - 1) + F.spark_partition_id() * 7919, F.lit(groups))
    return (pieces.withColumn("_group", dealt).groupBy("_group")
            .applyInPandas(run, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of all documents with their sequence and place in it."""
    return pack_pieces(token_pieces(docs, tokenizer_path, tokens), tokens)


def query_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(table(spark, tables_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json"))
