"""Best-fit decreasing packing of tokenised documents into sequences of fixed length.

Only the lengths matter for where a piece goes, and there are no more lengths than a sequence has tokens. So the whole
corpus is packed at once from the number of pieces of each length: the longest pieces first, each into the open
sequence with the least room that still holds it, found through a segment tree over the remaining capacities.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundspark.llm.common import numbered, remember_alone, stored, with_package

PIECES = "doc_id long, piece int, start long, length long, tokens binary"
#: The split of the vocabulary's pre-tokeniser, applied to lower-cased text.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = regex.compile(r"[\x21-\x7E\xA1-ž--[<|>İı]]*", flags=regex.VERSION1)
REMEMBERED = 400_000


class OpenBins:
    """Segment tree over remaining capacities 0..n-1: which of them some open sequence has."""

    def __init__(self, n: int) -> None:
        self.leaves = 1 << max(1, (n - 1).bit_length())
        self.any = [False] * (2 * self.leaves)

    def mark(self, room: int, present: bool) -> None:
        at = room + self.leaves
        self.any[at] = present
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        at = length + self.leaves
        if self.any[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.any[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.any[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Pack ``counts[length]`` pieces of each length; sequences that are alike are handled together.

    Row (length, first, each, sequence, offset) says: from number ``first`` on, pieces of ``length`` fill the sequences
    from ``sequence`` on, ``each`` of them one after the other in every sequence, starting at ``offset``.
    """
    open_: list[deque[tuple[int, int]]] = [deque() for _ in range(capacity + 1)]
    tree, plan, fresh = OpenBins(capacity + 1), [], 0

    def give(room: int, sequence: int, n: int) -> None:
        if n and room:
            open_[room].append((sequence, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                sequence, n = fresh, -(-left // (capacity // length))
                fresh += n
            else:
                sequence, n = open_[room].popleft()
                if not open_[room]:
                    tree.mark(room, False)
            each = room // length
            plan.append((length, first, each, sequence, capacity - room))
            full, rest = divmod(min(left, n * each), each)
            give(room - each * length, sequence, full)
            give(room - rest * length, sequence + full, int(rest > 0))
            give(room, sequence + full + (rest > 0), n - full - (rest > 0))
            first += full * each + rest
            left -= full * each + rest
    return pd.DataFrame(plan, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable letter: itself, or the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    free = iter(range(0x100, 0x200))
    return {b: chr(b) if b in shown else chr(next(free)) for b in range(256)}


class WordEncoder:
    """Token ids of whole texts, by encoding each different word once.

    White space always separates tokens in this vocabulary, so the ids of a text are those of its words in a row.
    Words of plain Latin letters and signs go straight to the library's merge model; others through its full encoder.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            letters = text.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(letters)], dtype="<u4").tobytes()
            if len(self.parts) >= REMEMBERED:
                self.parts.clear()
            self.parts[text] = ids
        return ids

    def word(self, raw: bytes) -> bytes:
        text = raw.decode()
        if len(text) < 200 and PLAIN.fullmatch(text):
            ids = b"".join(map(self.part, PARTS.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        self.words[raw] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        known = self.words.get
        return b"".join([known(w) or self.word(w) for w in (text or "").encode().split()])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its memory of words serves all tasks."""
    remember_alone("packing", _encoders.clear)
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, closed by ``end_id``; documents over ``capacity`` tokens are cut into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids). Null and empty texts consist of ``end_id`` alone. ``vocabulary`` is the path
    of the tokeniser file, which every executor can read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out: list[tuple] = []
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = ids.text(text) + end
                    out += [(doc, k, k * capacity, len(piece) // 4, piece) for k, piece in enumerate(
                        tokens[i:i + 4 * capacity] for i in range(0, len(tokens), 4 * capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "tokens"])

    return with_package(docs.select("doc_id", "text")).mapInArrow(encode, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, packing all of them into as few sequences as best fit needs.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read twice; other columns are
    carried along. The Spark driver sees one count per length, and the plan it sends out has a few rows per length.
    """
    with_package(pieces)
    counts = dict(pieces.groupBy("length").count().collect())
    plan = plan_packing(counts, capacity)
    key = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()
    order = np.argsort(key)
    key, plan = key[order], plan.iloc[order].reset_index(drop=True)
    shared = pieces.sparkSession.sparkContext.broadcast((key, {c: plan[c].to_numpy() for c in plan}))

    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, rows = shared.value
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + number.to_numpy(), side="right") - 1
        row, inside = np.divmod(number.to_numpy() - rows["first"][at], rows["each"][at])
        return pd.DataFrame({"sequence_id": rows["sequence"][at] + row,
                             "offset": rows["offset"][at] + inside * length.to_numpy()})

    place = F.pandas_udf(look_up, "sequence_id long, offset long")
    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_number")
    return (ranked.withColumn("_at", place("length", "_number"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack all documents: one row per piece with its tokens and its place.

    Columns as in :func:`tokenised_pieces` plus ``sequence_id`` and ``offset``. Pieces of one sequence follow each
    other without gaps. Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    return place_pieces(stored(tokenised_pieces(docs, vocabulary, capacity, end_id), "pieces"), capacity)
