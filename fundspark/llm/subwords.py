"""Byte-pair encoding of whole texts by certain cuts, and decoding.

A merge only ever builds tokens of the vocabulary. So two neighbouring symbols that stand side by side inside no token
can never be merged across, and a text may be cut there before any merging. The fragments are short, recur all over a
corpus and are encoded independently; their ids in a row are those of the text. White space stands inside no token either,
so the first cuts are those between words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from fundspark.llm.common import remember_alone, with_package

REMEMBERED = 200_000
ROWS = 256
#: The vocabulary's own split of words, for words of printable ASCII in lower case.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PRINTABLE = re.compile(rb"[!-~]*")


class Remembered(dict):
    """A dictionary that computes missing entries and starts afresh when it is full."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class FragmentEncoder:
    """Encodes and decodes with the vocabulary file at ``path``, whose words end in a suffix of their own."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, special = described["model"], described["added_tokens"]
        self.tokenizer = Tokenizer.from_file(path)
        self.closing = self.tokenizer.model
        self.inner = models.BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]])
        suffix = model["end_of_word_suffix"]
        self.together = {token[i:i + 2] for token in (t.removesuffix(suffix) for t in model["vocab"])
                         for i in range(len(token) - 1)}
        self.special = {t["content"]: t["id"] for t in special}
        self.around_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)")
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.pieces = Remembered(self.encode_piece)
        self.words = Remembered(self.encode_word)

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut wherever no token holds both neighbours."""
        cuts = [i for i in range(1, len(piece)) if piece[i - 1:i + 1] not in self.together]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one word piece, written in the vocabulary's letters; only its last fragment takes the suffix."""
        *inner, last = self.fragments(piece)
        tokens = [t for fragment in inner for t in self.inner.tokenize(fragment)] + self.closing.tokenize(last)
        return np.array([t.id for t in tokens], dtype="<u4").tobytes()

    def encode_word(self, raw: bytes) -> bytes:
        if PRINTABLE.fullmatch(raw) and b"<|" not in raw:
            return b"".join(map(self.pieces.__getitem__, ASCII_PIECES.findall(raw.decode().lower())))
        found = []
        for part in filter(None, self.around_special.split(raw.decode())):
            if part in self.special:
                found.append(np.array([self.special[part]], dtype="<u4").tobytes())
            else:
                split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))
                found += [self.pieces[piece] for piece, _ in split]
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        return b"".join(map(self.words.__getitem__, (text or "").encode().split()))

    def decode(self, ids: bytes) -> str:
        """The tokens' text, put together by the file's decoder; without one they are joined by spaces."""
        tokens = [self.names[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]
        return self.tokenizer.decoder.decode(tokens) if self.tokenizer.decoder else " ".join(tokens)


_encoders: dict[str, FragmentEncoder] = {}


def encoder(path: str) -> FragmentEncoder:
    """One encoder per Python worker, so that its memory of words serves all tasks."""
    remember_alone("subwords", _encoders.clear)
    if path not in _encoders:
        _encoders[path] = FragmentEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every whole ``text``.

    ``vocabulary`` is the path of a tokeniser file that every executor can read. The names of its special tokens count as
    these tokens; none is added. Null, empty and blank texts have no ids. Repeated rows give repeated rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = pa.array([known.encode(t.as_py()) for t in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_package(docs.select("doc_id", "text")).mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids`` as :func:`encode_documents` returns them) with the decoded ``text``.

    Missing and empty ids decode to the empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                text = pa.array([known.decode(i.as_py() or b"") for i in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return with_package(encoded.select("doc_id", "ids")).mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
