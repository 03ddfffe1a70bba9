"""Quality of documents, learned from labels of whole documents by their passages.

A document is a bag of passages.  Each passage is encoded by its pairs of neighbouring bytes; a
gated attention, learned together with the encoding, weighs the passages, and the weighted
passage representation is scored.  So a label of a long document can rest on the few
passages that earn it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a passage, the numbers that describe one, and those that encode it.
PASSAGE_BYTES = 512
PAIRS = 512
FEATURES = PAIRS + 3
ENCODED = 32
#: Text that is encoded at once, to bound the memory of very long documents.
BYTES_AT_ONCE = 1 << 21
#: Passages, evenly spread, by which a document takes part in the learning.
LEARNED_PASSAGES = 32


def passage_features(data: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """A row for each passage of ``data`` (bytes); ``passages`` are their sizes.

    Hashed pairs of bytes, scaled to unit length, are followed by how much the pairs repeat, the
    share of different ones and the passage's size.
    """
    owner = np.repeat(np.arange(len(passages)), passages)
    pair = data[:-1].astype(np.uint32) << 8 | data[1:]
    bucket = (pair * np.uint32(2654435769) >> np.uint32(32 - (PAIRS - 1).bit_length())).astype(np.int64)
    inside = owner[:-1] == owner[1:]
    counts = np.bincount((owner[:-1] * PAIRS + bucket)[inside], minlength=len(passages) * PAIRS)
    counts = counts.reshape(-1, PAIRS).astype(np.float32)
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    repeats = np.sqrt((counts**2).sum(1, keepdims=True)) / total
    different = np.count_nonzero(counts, axis=1)[:, None] / total
    return np.hstack([np.sqrt(counts / total), repeats * 4, different, total / PASSAGE_BYTES]).astype(np.float32)


def passage_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each passage of texts with these ``lengths``, and passages of each text, one at least."""
    number = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    sizes = np.full(int(number.sum()), PASSAGE_BYTES)
    last = np.cumsum(number) - 1
    sizes[last] = lengths - (number - 1) * PASSAGE_BYTES
    return sizes, number


class Model(NamedTuple):
    """Weights of the encoding, of the attention with its gate, and of the score."""

    encode: np.ndarray
    shift: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray
    bias: np.ndarray

    def encoded(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encode + self.shift)

    def pooled(self, encoded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The score of each document, whose passages start at ``first``, and the steps to it."""
        attended, gated = np.tanh(encoded @ self.attend), _sigmoid(encoded @ self.gate)
        logits = attended * gated @ self.weigh
        number = np.diff(np.append(first, len(encoded)))
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), number))
        attention = raised / np.repeat(np.add.reduceat(raised, first), number)
        whole = np.add.reduceat(attention[:, None] * encoded, first)
        return _sigmoid(whole @ self.judge + self.bias), whole, attention, attended, gated, number

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Model:
        """How the mean log loss changes with each weight."""
        encoded = self.encoded(features)
        score, whole, attention, attended, gated, number = self.pooled(encoded, first)
        error = (score - labels) / len(labels)
        to_whole = np.repeat(error, number)[:, None] * self.judge
        to_attention = (to_whole * encoded).sum(1)
        mean = np.repeat(np.add.reduceat(attention * to_attention, first), number)
        to_logit = attention * (to_attention - mean)
        to_attended = to_logit[:, None] * self.weigh * gated * (1 - attended**2)
        to_gated = to_logit[:, None] * self.weigh * attended * gated * (1 - gated)
        to_encoded = attention[:, None] * to_whole + to_attended @ self.attend.T + to_gated @ self.gate.T
        inner = to_encoded * (1 - encoded**2)
        return Model(
            features.T @ inner,
            inner.sum(0),
            encoded.T @ to_attended,
            encoded.T @ to_gated,
            (attended * gated).T @ to_logit,
            whole.T @ error,
            np.array([error.sum()]),
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(bags: list[np.ndarray], labels: np.ndarray, passes: int = 30, seed: int = 1) -> Model:
    """Fit a model to documents, each given by its passages' features, with labels 0 and 1."""
    draw = np.random.default_rng(seed)
    shapes = [(FEATURES, ENCODED), (ENCODED,), (ENCODED, ENCODED), (ENCODED, ENCODED), (ENCODED,), (ENCODED,), (1,)]
    model = Model(*(draw.normal(0, 1 / np.sqrt(s[0]), s) if i not in (1, 6) else np.zeros(s) for i, s in enumerate(shapes)))
    mean, square = ([np.zeros(s) for s in shapes] for _ in range(2))
    step, batch = 0, 64
    if not bags:
        return Model(*map(np.zeros, shapes))
    for _ in range(passes):
        order = draw.permutation(len(bags))
        for some in np.split(order, range(batch, len(order), batch)):
            step += 1
            sizes = np.array([len(bags[i]) for i in some])
            gradients = model.gradients(np.concatenate([bags[i] for i in some]), np.cumsum(sizes) - sizes, labels[some])
            changed = []
            for i, (weight, gradient) in enumerate(zip(model, gradients, strict=True)):
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                square[i] = 0.99 * square[i] + 0.01 * gradient**2
                size = np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8
                changed.append(weight - 0.005 * (mean[i] / (1 - 0.9**step) / size + 0.001 * weight))
            model = Model(*changed)
    return Model(*(w.astype(np.float32) for w in model))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, one after another, and the size of each; NULL has none."""
    raw = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, np.diff(ends)


def _encoded_slices(data: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The passages' features, for about ``BYTES_AT_ONCE`` at a time."""
    step = BYTES_AT_ONCE // PASSAGE_BYTES
    ends = np.cumsum(sizes)
    for at in range(0, len(sizes), step):
        some = sizes[at : at + step]
        begin = ends[at] - sizes[at]
        yield passage_features(data[begin : begin + some.sum()], some)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Model:
    """Learn from the documents of ``docs`` that ``labels`` marks 0 or 1.

    At most ``sample_rows`` labelled documents take part, chosen by a hash of their ids, each
    with ``LEARNED_PASSAGES`` passages at most.  They are encoded by Spark and fitted on the
    driver.  Without any, all documents get an even score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_label"))
    chosen = known.orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(sample_rows)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(id_col, "_label", text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, lengths = _bytes(batch.column(2).slice(i, 1))
                sizes, number = passage_sizes(lengths)
                ends = np.cumsum(sizes)
                spread = np.unique(np.linspace(0, number[0] - 1, LEARNED_PASSAGES).astype(int))
                data = np.concatenate([data[ends[p] - sizes[p] : ends[p]] for p in spread])
                features = passage_features(data, sizes[spread]).astype(np.float16).tobytes()
                key = batch.column(0).slice(i, 1).cast(pa.string())
                columns = [key, batch.column(1).slice(i, 1).cast(pa.int32()), pa.array([features])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "features"])

    rows = sorted(texts.mapInArrow(encode, "id string, label int, features binary").collect())
    bags = [np.frombuffer(r["features"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return learn(bags, np.array([r["label"] for r in rows], np.float64))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs``, from its whole text.

    A NULL or empty text is one empty passage.  Repeated rows are scored each.  Other columns
    are left out; an empty table gives no row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, lengths = _bytes(batch.column(1))
            sizes, number = passage_sizes(lengths)
            encoded = [model.encoded(some) for some in _encoded_slices(data, sizes)]
            if encoded:
                scores = model.pooled(np.concatenate(encoded), np.cumsum(number) - number)[0]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return docs.select(id_col, text_col).mapInArrow(judge, f"doc_id {id_type}, score double")


def held_out_fifth(id_col: str) -> Column:
    """True for the fifth of all ids that models are tested on, never trained."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
