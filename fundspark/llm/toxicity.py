"""Toxic spans by a linear-chain conditional random field, summed up to document scores.

Labels exist for documents only. Words and word beginnings that are far more common in toxic documents than in others
mark the tokens that make them toxic, and these labelled tokens train the field. Its forward and backward passes give
every token's probability of being toxic in its context. Tokens above one half form the offending spans, and a
calibrated sum over the document is its score.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import remember_alone, with_package

SCORES = "struct<score:double,toxic_words:bigint,spans:array<struct<start:int,end:int>>>"
BEGINNINGS = range(3, 9)
MARKS = string.punctuation
REMEMBERED = 400_000
#: Longest token sequence to train on; longer documents are several ones. Scoring takes whole documents.
SEQUENCE = 256
#: Documents whose tokens are scored together.
PART = 1024


def features(word: str) -> list[str]:
    """The word without case and outer punctuation, and its beginnings."""
    bare = word.strip(MARKS).lower()
    return [f"{bare}$", *(bare[:n] for n in BEGINNINGS if n <= len(bare))] if bare else []


@dataclass
class Chain:
    """The field: a weight per cue, a bias, and transition weights between clean (0) and toxic (1) tokens."""

    cues: dict[str, float]
    bias: float = -3.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))
    known: dict[bytes, float] = field(default_factory=dict)

    def leaning(self, word: bytes) -> float:
        """How much the word itself speaks for toxic, as a difference of log potentials."""
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = [self.cues[f] for f in features(word.decode()) if f in self.cues]
            value = self.known[word] = self.bias + max(found, default=0.0)
        return value


def token_odds(leanings: list[np.ndarray], moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward odds of toxic against clean for all tokens of several documents, end to end.

    Both passes go over all documents at once, token by token; ``order`` gives each document's first token.
    """
    lengths = np.array([len(x) for x in leanings], dtype=np.int64)
    pull = np.exp(np.concatenate([*leanings, np.zeros(1)]))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    first, sizes = starts[order], lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(1, int(sizes.max(initial=0)) + 1), side="right")
    a = np.exp(moves)
    forward, backward = np.ones(len(pull)), np.ones(len(pull))
    odds = np.ones(len(first))
    for t, n in enumerate(alive.tolist()):
        at, odds = first[:n] + t, odds[:n]
        if t:
            odds = (a[0, 1] + a[1, 1] * odds) / (a[0, 0] + a[1, 0] * odds)
        odds = odds * pull[at]
        forward[at] = odds
    last = starts[order] + sizes - 1
    odds = np.ones(len(first))
    for t, n in enumerate(alive.tolist()):
        at, odds = last[:n] - t, odds[:n]
        if t:
            odds = odds * pull[at + 1]
            odds = (a[1, 0] + a[1, 1] * odds) / (a[0, 0] + a[0, 1] * odds)
        backward[at] = odds
    return forward[:-1], backward[:-1], starts


def count_features(documents: list[list[bytes]], toxic: np.ndarray, halves: np.ndarray) -> list[tuple[Counter, Counter]]:
    """For each half of the sample, in how many toxic and in how many other documents each feature occurs.

    Features that no toxic document has are left out.
    """
    counts = [(Counter(), Counter()) for _ in range(2)]
    for label in (1, 0):
        for words, half in ((documents[i], halves[i]) for i in np.flatnonzero(toxic == label)):
            own = {f for word in set(words) for f in features(word.decode())}
            counts[half][0 if label else 1].update(
                own if label else [f for f in own if f in counts[0][0] or f in counts[1][0]])
    return counts


def find_cues(toxic: Counter, other: Counter, base: float) -> dict[str, float]:
    """Features too common in toxic documents for chance, with their log odds.

    Twice the log-likelihood gain over the share ``base`` must exceed what the best of all the features would reach if
    none meant anything.
    """
    least, cues = 2 * np.log(max(len(toxic), 2)), {}
    for name, yes in toxic.items():
        n = yes + other[name]
        share = yes / n
        gain = yes * np.log(share / base) + (n - yes) * np.log(max(1 - share, 1e-12) / (1 - base))
        if share > 0.5 and 2 * gain >= least:
            cues[name] = float(np.log((yes + 0.5) / (n - yes + 0.5)))
    return cues


def fit_chain(documents: list[list[bytes]], toxic: np.ndarray, cues: dict[str, float], rounds: int = 40) -> Chain:
    """Fit the field to tokens labelled by the ``cues`` they hold, by gradient ascent on the conditional likelihood."""
    chain = Chain(cues)
    some = [i for i in np.argsort(-toxic, kind="stable")[:2 * int(toxic.sum())] if documents[i]]
    if not chain.cues or not some:
        return chain
    strength, marked = [], []
    for i in some:
        own = np.array([chain.leaning(w) - chain.bias for w in documents[i]])
        pieces = np.array_split(own, -(-len(own) // SEQUENCE))
        strength += pieces
        marked += [(piece > 0) & (toxic[i] == 1) for piece in pieces]
    truth = np.concatenate(marked).astype(float)
    flat = np.concatenate(strength)
    inner = np.ones(len(flat), dtype=bool)
    inner[np.cumsum([len(s) for s in strength]) - 1] = False
    before = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[before].astype(int), truth[before + 1].astype(int)), 1)
    scale, bias, moves, n = 1.0, chain.bias, chain.moves, len(flat)
    mean, square = np.zeros(6), np.zeros(6)
    for turn in range(1, rounds + 1):
        forward, backward, _ = token_odds([scale * s + bias for s in strength], moves)
        likely = forward * backward / (1 + forward * backward)
        a, odds = np.exp(moves), backward[before + 1] * np.exp(scale * flat[before + 1] + bias)
        pairs = np.array([np.full(len(before), a[0, 0]), a[0, 1] * odds, a[1, 0] * forward[before],
                          a[1, 1] * forward[before] * odds])
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slope = np.concatenate([[((truth - likely) * flat).sum(), (truth - likely).sum()], (seen - expected).ravel()])
        slope = slope / n - 1e-4 * np.concatenate([[scale, bias], moves.ravel()])
        mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope**2
        move = 0.3 * (mean / (1 - 0.8**turn)) / (np.sqrt(square / (1 - 0.95**turn)) + 1e-8)
        scale, bias, moves = scale + move[0], bias + move[1], np.clip(moves + move[2:].reshape(2, 2), -6, 6)
    return Chain({name: scale * value for name, value in chain.cues.items()}, float(bias), moves)


def evidence(chain: Chain, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document: a constant, the log of its expected toxic tokens and its highest probability; then all tokens'
    probabilities and where each document starts."""
    forward, backward, starts = token_odds([np.fromiter(map(chain.leaning, words), dtype=float, count=len(words))
                                            for words in documents], chain.moves)
    likely = forward * backward / (1 + forward * backward)
    out = np.column_stack([np.ones(len(documents)), np.full(len(documents), np.log(1e-2)), np.zeros(len(documents))])
    full = np.flatnonzero([len(words) > 0 for words in documents])
    if len(full):
        out[full, 1] = np.log(1e-2 + np.add.reduceat(likely, starts[full]))
        out[full, 2] = np.maximum.reduceat(likely, starts[full])
    return out, likely, starts


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(x.shape[1]), slope)
    return weights


def train_chain(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> Chain:
    """Train on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    At most ``sample`` of them, chosen by a hash of their id, come to the Spark driver with their whole texts. The
    score is calibrated on documents that the field was not trained on, by splitting the sample in two. Null labels
    count as missing. Without labels of both kinds every document later gets the share of toxic ones as its score.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    documents = [(r["text"] or "").encode().split() for r in rows]
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        return Chain({}, calibration=np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    seen, halves = np.zeros((len(rows), 3)), np.arange(len(rows)) % 2
    counts, base = count_features(documents, toxic, halves), float(toxic.mean())
    for half in (0, 1):
        learn, judge = halves == half, halves != half
        part = fit_chain([d for d, x in zip(documents, learn) if x], toxic[learn], find_cues(*counts[half], base))
        seen[judge] = evidence(part, [d for d, x in zip(documents, judge) if x])[0]
    chain = fit_chain(documents, toxic, find_cues(counts[0][0] + counts[1][0], counts[0][1] + counts[1][1], base))
    chain.calibration = logistic(seen, toxic)
    chain.known = {}
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``toxicity``: a struct of the score from 0 to 1, the number of toxic words and their spans.

    ``docs`` has ``text``; all its columns and rows are kept. Spans are runs of toxic words, as positions of the first
    word and the one after the last. Null and empty texts have no words, and the score of a text without evidence. A column
    ``toxicity`` of ``docs`` is replaced. Only texts go to Python and only scores come back.
    """
    with_package(docs)
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    shape = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def judged(texts: pa.Array) -> pa.Array:
        words = [(t.as_py() or "").encode().split() for t in texts]
        seen, likely, starts = evidence(shared.value, words)
        scores = 1 / (1 + np.exp(-np.clip(seen @ shared.value.calibration, -30, 30)))
        toxic = likely > 0.5
        spans = []
        for start, own in zip(starts.tolist(), words):
            flags = toxic[start:start + len(own)]
            edges = np.flatnonzero(np.diff(flags.view(np.int8), prepend=0, append=0)) if flags.any() else []
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()),
             pa.array(spans, pa.list_(shape))], names=["score", "toxic_words", "spans"])

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remember_alone("toxicity", shared.value.known.clear)
        for texts in batches:
            yield pa.concat_arrays([judged(texts.slice(at, PART)) for at in range(0, len(texts), PART)])

    score_texts = F.arrow_udf(score, SCORES).asNondeterministic()
    return docs.withColumn("toxicity", score_texts("text"))
