"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, tokens are not. Word beginnings that are far more frequent in toxic documents of
a bounded training sample mark the tokens to learn from; the field then learns weights for word
beginnings and for the step from token to token. Forward-backward marginals give the chance that a token
is toxic, and a logistic function of their sum and maximum gives the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loanshelf.llm.text import ALPHANUMERIC, RangeHash, Words, lower_ascii, mix, text_slices, words

SAMPLE_ROWS = 4000
FEATURE_BITS = 18
PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
_STEPS = 256


def chain_states(matrices: np.ndarray) -> np.ndarray:
    """States x[t] = x[t - 1] @ matrices[t] of a two-state chain from x = (1/2, 1/2), each scaled to sum 1.

    The sequence is cut into columns that advance together: first their products, then the state that
    enters each column, then all states.
    """
    n = len(matrices)
    columns = -(-n // _STEPS)
    padded = np.broadcast_to(np.eye(2), (columns * _STEPS, 2, 2)).copy()
    padded[:n] = matrices
    steps = np.ascontiguousarray(padded.reshape(columns, _STEPS, 2, 2).transpose(1, 2, 3, 0))

    def advance(x: np.ndarray, m: np.ndarray) -> np.ndarray:
        x = np.stack([x[..., 0, :] * m[0, 0] + x[..., 1, :] * m[1, 0], x[..., 0, :] * m[0, 1] + x[..., 1, :] * m[1, 1]], axis=-2)
        return x / x.reshape(-1, columns).sum(axis=0)

    product = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, columns))
    for m in steps:
        product = advance(product, m)
    state, entering = np.array([0.5, 0.5]), np.empty((2, columns))
    for i in range(columns):
        entering[:, i] = state
        state = state @ product[:, :, i]
        state /= state.sum()
    result = np.empty((_STEPS, 2, columns))
    for i, m in enumerate(steps):
        result[i] = entering = advance(entering, m)
    return result.transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class ToxicityModel:
    """Weights of hashed word beginnings, of the first state and the steps between states, and of the document score."""

    features: np.ndarray
    steps: np.ndarray
    begin: np.ndarray
    score: np.ndarray


def token_features(data: np.ndarray, found: Words) -> np.ndarray:
    """Slots of the features of each token: the whole word and its beginnings."""
    hashes, size = RangeHash(data), found.end - found.start
    slots = [hashes.of(found.start, found.end)]
    for length in PREFIX_BYTES:
        slots.append(mix(hashes.of(found.start, found.start + np.minimum(size, length)) + np.minimum(size, length).astype(np.uint64)))
    return (np.stack(slots, axis=1) & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)


def _marginals(model: ToxicityModel, slots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each token to be toxic, and of each pair of states at it and the token before. `first`: tokens that begin a document."""
    if not len(slots):
        return np.zeros(0), np.zeros((0, 2, 2))
    toxic = np.exp(np.clip(model.features[slots].sum(axis=1, dtype=np.float64), -30, 30))
    matrices = np.broadcast_to(np.exp(model.steps), (len(slots), 2, 2)).copy()
    matrices[first] = np.exp(model.begin)
    matrices[:, :, 1] *= toxic[:, None]
    forward = chain_states(matrices)
    backward = np.full((len(slots), 2), 0.5)
    backward[:-1] = chain_states(matrices[:0:-1].transpose(0, 2, 1))[::-1]
    before = np.concatenate([[[0.5, 0.5]], forward[:-1]])
    pairs = before[:, :, None] * matrices * backward[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return pairs[:, :, 1].sum(axis=1), pairs


def _evidence(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each document: one, the log of its expected toxic tokens, and the largest chance."""
    total = np.diff(np.concatenate([[0], np.cumsum(chance)])[bounds])
    most = np.zeros(len(bounds) - 1)
    full = np.diff(bounds) > 0
    if full.any():
        most[full] = np.maximum.reduceat(chance, bounds[:-1][full])
    return np.stack([np.ones(len(most)), np.log(np.maximum(total, 0) + 0.01), most], axis=1)


def _token_labels(slots: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic documents with a feature that is rare in the others: found in five toxic documents, thirty times as often."""
    size = 1 << FEATURE_BITS
    labelled = np.zeros(len(slots), dtype=bool)
    for column in slots.T:
        seen = np.unique(doc.astype(np.int64) * size + column)
        by_class = [np.bincount(seen[toxic[seen // size] == y] % size, minlength=size) for y in (False, True)]
        ratio = (by_class[1] + 0.5) / (toxic.sum() + 1) / ((by_class[0] + 0.5) / ((~toxic).sum() + 1))
        labelled |= ((by_class[1] >= 5) & (ratio >= 30))[column]
    return labelled & toxic[doc]


def _whole_documents(first: np.ndarray, tokens: int, size: int = 200_000) -> np.ndarray:
    """Cuts of a run of documents into parts of about `size` tokens, to bound memory."""
    return np.unique(np.concatenate([[0], first[np.searchsorted(first // size, np.arange(1, tokens // size + 1)).clip(max=max(len(first) - 1, 0))] if len(first) else [], [tokens]])).astype(np.int64)


def fit_field(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Learns the field from two of three documents by gradient steps (Adam), and the document score from the others."""
    doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    learn = np.arange(len(toxic)) % 3 > 0
    use = learn[doc]
    kept, kept_doc = slots[use], doc[use]
    labels = _token_labels(kept, kept_doc, toxic & learn).astype(np.int64)
    first = np.flatnonzero(np.diff(np.concatenate([[-1], kept_doc])) > 0)
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)), np.zeros(2), np.zeros(3))
    inner = np.ones(len(labels), dtype=bool)
    inner[first] = False
    before = np.concatenate([[0], labels[:-1]]) if len(labels) else labels
    parts = [model.features, model.steps, model.begin]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    cuts = _whole_documents(first, len(labels))
    for step in range(1, rounds + 1 if len(labels) else 1):
        gradients = [-0.01 * model.features, np.bincount(2 * before[inner] + labels[inner], minlength=4).reshape(2, 2).astype(float),
                     np.bincount(labels[first], minlength=2).astype(float)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            begins = first[np.searchsorted(first, a):np.searchsorted(first, b)] - a
            chance, pairs = _marginals(model, kept[a:b], begins)
            gradients[0] += np.bincount(kept[a:b].ravel(), np.repeat(labels[a:b] - chance, kept.shape[1]), 1 << FEATURE_BITS)
            gradients[1] -= pairs[inner[a:b]].sum(axis=0)
            gradients[2] -= pairs[begins].sum(axis=(0, 1))
        for part, gradient, (mean, square) in zip(parts, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            part += 0.3 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    starts = bounds[:-1][np.diff(bounds) > 0]
    cuts = _whole_documents(starts, len(slots))
    chances = [_marginals(model, slots[a:b], starts[np.searchsorted(starts, a):np.searchsorted(starts, b)] - a)[0] for a, b in zip(cuts[:-1], cuts[1:])]
    evidence, target = _evidence(np.concatenate([np.zeros(0), *chances]), bounds)[~learn], toxic[~learn]
    for _ in range(25):
        chance = 1 / (1 + np.exp(-evidence @ model.score))
        curve = (evidence * (chance * (1 - chance))[:, None]).T @ evidence + 0.05 * np.eye(3)
        model.score += np.linalg.solve(curve, evidence.T @ (target - chance) - 0.05 * model.score)
    return model


def fit_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits the model on at most `sample_rows` different labelled texts, half of them toxic if there are enough."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).select("doc_id", "toxic", F.xxhash64("doc_id").alias("turn"))
    chosen = None
    for toxic in (0, 1):
        half = known.where(F.col("toxic") == toxic).orderBy("turn", "doc_id").limit(sample_rows // 2)
        chosen = half if chosen is None else chosen.unionByName(half)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")  # at most sample_rows
    sample = rows.groupBy(F.xxhash64("text").alias("turn")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).toArrow().sort_by("turn")
    slots, sizes = [np.zeros((0, len(PREFIX_BYTES) + 1), np.int32)], []
    for part in text_slices(iter(sample.to_batches())):
        data = lower_ascii(part.data)
        found = words(data, part.bounds, ALPHANUMERIC)
        slots.append(token_features(data, found))
        sizes.append(np.diff(found.bounds))
    return fit_field(np.concatenate(slots), np.concatenate([[0], *sizes]).cumsum(), sample["toxic"].to_numpy() == 1)


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Scores every row of `docs` (doc_id, text; other columns are ignored) for toxicity.

    The model learns from rows of `labels` (doc_id, toxic) where `learn_from`, an expression over doc_id, is
    true. Returns doc_id, score from 0 to 1, and spans: start and end, in UTF-8 bytes of the text, of the runs
    of tokens that are more likely toxic than not. Null, empty and wordless texts have no spans and the score
    of a text without evidence. Without labels all scores are 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_model(docs, labels.where(learn_from), sample_rows))  # a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            data = lower_ascii(part.data)
            found = words(data, part.bounds, ALPHANUMERIC)
            first = found.bounds[:-1][np.diff(found.bounds) > 0]
            chance, _ = _marginals(model, token_features(data, found), first)
            scores = 1 / (1 + np.exp(-_evidence(chance, found.bounds) @ model.score))
            marked = chance > 0.5
            begins = marked & ~np.concatenate([[False], marked[:-1]])[:len(marked)]
            begins[first] = marked[first]
            start = np.flatnonzero(begins)
            run = np.cumsum(begins) - 1
            last = np.zeros(len(start), dtype=np.int64)
            last[run[marked]] = np.flatnonzero(marked)
            at = part.bounds[found.doc[start]]
            spans = pa.StructArray.from_arrays([pa.array(found.start[start] - at), pa.array(found.end[last] - at)], ["start", "end"])
            ends = np.searchsorted(start, found.bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), pa.array(scores), pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start: bigint, end: bigint>>")
