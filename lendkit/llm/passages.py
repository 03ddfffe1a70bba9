"""Removing passages that an earlier document has already.

Every run of ``window`` words is looked up in full-text indexes of all documents' words.
An index covers one shard.  The rarest-looking group of three words in a window, its anchor,
decides the shard, so equal windows always meet and no document is held against all shards.
Groups that many documents have make no anchors, as a passage in a third of all documents would
then fill one shard.  Windows of nothing but such groups are dealt by a digest of all their words;
each batch of documents sends such a window once.
Backward search tells how far each window matches elsewhere; windows that match whole in a
document with a smaller id are reported as intervals of that document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.llm.fm_index import FmIndex
from lendkit.llm.storage import checkpointed

ANCHOR_WORDS = 3
#: Bits and bytes of a word's number.  Of a million words, two share a number with a chance of 0.4;
#: a passage is mistaken for another only where such a pair is all that sets them apart.
WORD_BITS, WORD_BYTES = 40, 5
#: Bytes of text for each shard; an index holds about three times its words.
SHARD_BYTES = 4_000_000
#: Bytes of text that are cut into runs at a time, and of runs that are handed on at a time.  Both
#: bound a worker's memory only; a longer document is cut whole.
CUT_BYTES, SENT_BYTES = 2_000_000, 8_000_000
#: Documents, or their share if that is more, in which frequent groups of words are looked for.
#: The sample decides only which shard a window goes to, never what is found.
SAMPLED_DOCUMENTS, SAMPLED_SHARE = 4_000, 1 / 1_000
#: Sampled documents that have a frequent group, and the number of the most frequent ones set apart.
FREQUENT_FROM, FREQUENT_GROUPS = 20, 100_000
#: Bits of a group's digest by which it is told to be frequent.
MARK_BITS = 22
#: Set in the rank of frequent groups, which puts them behind all others.
LAST = np.uint64(1 << 63)
#: An odd multiplier and its inverse modulo 2**64, for digests of runs of words.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
INTERVALS = "doc_id long, start long, end long"
COLUMNS = ("docs", "starts", "lengths")
RUNS = "shard int, docs binary, starts binary, lengths binary, kinds binary, symbols binary"


def _symbols(text: str | None) -> np.ndarray:
    """A number from 1 for each word."""
    words = (text or "").encode().split()
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.maximum(digests >> np.uint64(64 - WORD_BITS), np.uint64(1))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _group_digests(symbols: np.ndarray) -> np.ndarray:
    """A digest of the ``ANCHOR_WORDS`` words that start at each position."""
    mixed = np.zeros(max(0, len(symbols) - ANCHOR_WORDS + 1), np.uint64)
    for i in range(ANCHOR_WORDS):
        mixed = (mixed ^ symbols[i : i + len(mixed)]) * np.uint64(FACTOR)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _marked(digests: list[int]) -> np.ndarray:
    """A table that tells by the first bits of a group's digest whether it is frequent."""
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[np.array(digests, np.int64).view(np.uint64) >> np.uint64(64 - MARK_BITS)] = True
    return marks


def _lowest_ranks(symbols: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """The rank of the anchor of the window that starts at each position."""
    digests = _group_digests(symbols)
    ranks = digests >> np.uint64(1) | frequent[digests >> np.uint64(64 - MARK_BITS)] * LAST
    return np.lib.stride_tricks.sliding_window_view(ranks, window - ANCHOR_WORDS + 1).min(1)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes(), 1)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _packed_ascending(numbers: np.ndarray) -> bytes:
    """Ascending numbers of words as their differences, high bytes together, which compress well."""
    steps = np.diff(numbers, prepend=np.uint64(0)).astype("<u8")
    return _packed(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].T))


def _unpacked_ascending(packed: bytes) -> np.ndarray:
    low = _unpacked(packed, np.uint8).reshape(WORD_BYTES, -1).T
    steps = np.zeros((len(low), 8), np.uint8)
    steps[:, :WORD_BYTES] = low
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


class Runs:
    """Runs of windows with one anchor, cut from documents in the order of their ids."""

    def __init__(self, ids: np.ndarray, texts: list, window: int, frequent: np.ndarray):
        words = [_symbols(t) for t in texts]
        sizes = np.array(list(map(len, words)), np.int64)
        self.symbols = np.concatenate([*words, np.zeros(window, np.uint64)])
        ends = np.cumsum(sizes)
        at = _spread(ends - sizes, np.maximum(sizes - window + 1, 0))  # where a window starts
        doc = np.repeat(np.arange(len(ids)), np.maximum(sizes - window + 1, 0))
        total = np.zeros(len(self.symbols) + 1, np.uint64)
        np.cumsum(self.symbols * _powers(FACTOR, len(self.symbols)), out=total[1:])
        inverse = _powers(INVERSE, len(self.symbols))
        digests = lambda at, lengths: (total[at + lengths] - total[at]) * inverse[at]
        anchors = _lowest_ranks(self.symbols, window, frequent)[at]
        shared = np.flatnonzero(anchors >= LAST)
        anchors[shared] = digests(at[shared], window) | LAST
        new = np.ones(len(at), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        self.anchors, self.doc, self.at = anchors[first], ids[doc[first]], at[first]
        self.lengths = np.diff(np.append(first, len(at))) + window - 1
        self.starts = self.at - (ends - sizes)[doc[first]]
        self.digests = digests(self.at, self.lengths) ^ self.lengths.astype(np.uint64)

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch, window: int, frequent: np.ndarray) -> Runs:
        """The runs of all documents of a batch, an id and a text each, cut from a few at a time."""
        ids = batch.column(0).to_numpy()
        order = np.argsort(ids, kind="stable")
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)[order]
        slices = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CUT_BYTES)) + 1
        texts = lambda part: batch.column(1).take(pa.array(part)).to_pylist()
        parts = [cls(ids[part], texts(part), window, frequent) for part in np.split(order, slices)]
        before = 0
        for part in parts:
            part.at += before
            before += len(part.symbols)
        runs = cls.__new__(cls)
        for name in list(vars(parts[0])):
            setattr(runs, name, np.concatenate([vars(part).pop(name) for part in parts]))
        return runs

    def known_before(self) -> np.ndarray:
        """True for runs that a smaller document of the batch has word for word."""
        _, first, same = np.unique(self.digests, return_index=True, return_inverse=True)
        return self.doc[first][same] < self.doc


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intervals in the order of their documents and starts, with those that overlap or touch made one."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]) | (start[1:] < start[:-1])
    return doc[new], start[new], end[np.append(new[1:], True)[: len(doc)]]


def _interval_batch(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(x.astype(np.int64)) for x in (doc, start, end)]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "end"])


def _in_several_documents(
    docs: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, window: int, frequent: np.ndarray
) -> np.ndarray:
    """True for runs whose anchor another document has too; no other run can repeat."""
    anchors = _lowest_ranks(symbols, window, frequent)[np.cumsum(lengths) - lengths]
    order = np.lexsort((docs, anchors))
    first = np.flatnonzero(np.append(True, np.diff(anchors[order]) != 0))
    last = np.append(first[1:], len(order)) - 1
    several = docs[order][first] != docs[order][last]
    found = np.zeros(len(docs), bool)
    found[order] = np.repeat(several, last - first + 1)
    return found


def repeated_in_shard(
    docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, window: int, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of all stretches whose windows also start in a smaller document."""
    common = _in_several_documents(docs, lengths, symbols, window, frequent)
    symbols = symbols[np.repeat(common, lengths)]
    docs, starts, lengths = docs[common], starts[common], lengths[common]
    if not len(docs):
        return docs, starts, starts
    at = np.cumsum(lengths + 1) - lengths - 1  # runs are set apart by a 0
    text = np.zeros(int((lengths + 1).sum()), np.uint64)
    text[_spread(at, lengths)] = symbols
    kinds, text = np.unique(text, return_inverse=True)
    index = FmIndex(text, len(kinds), window)
    run = np.repeat(np.arange(len(docs)), lengths - window + 1)
    query = _spread(at, lengths - window + 1)
    low, high = index.all_symbols(text[query + window - 1])
    matched = 1
    while True:
        elsewhere = high - low > 1  # a window always matches itself
        run, query, low, high = run[elsewhere], query[elsewhere], low[elsewhere], high[elsewhere]
        if matched == window or not len(query):
            break
        low, high = index.extend(text[query + window - 1 - matched], low, high)
        matched += 1
    if not len(query):
        return docs[:0], starts[:0], starts[:0]
    owner = docs[np.repeat(np.arange(len(docs)), lengths + 1)][index.suffixes]
    ranges, place = np.unique(low, return_index=True)
    bounds = np.stack([ranges, high[place]], 1).ravel()
    smallest = np.minimum.reduceat(np.append(owner, owner[-1]), bounds)[::2]
    repeated = smallest[np.searchsorted(ranges, low)] < docs[run]
    run, query = run[repeated], query[repeated]
    new = np.ones(len(query), bool)
    new[1:] = (np.diff(query) != 1) | (np.diff(run) != 0)
    first = np.flatnonzero(new)
    begin = (starts[run] + query - at[run])[first]
    return docs[run[first]], begin, begin + np.diff(np.append(first, len(query))) + window - 1


def frequent_groups(texts: DataFrame, documents: int) -> list[int]:
    """Digests of the most frequent groups of ``ANCHOR_WORDS`` words in a sample of the texts."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_group_digests(_symbols(text))) for text in batch.column(0).to_pylist()]
            digests, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(counts)], ["digest", "n"])

    share = min(1.0, max(SAMPLED_DOCUMENTS / max(1, documents), SAMPLED_SHARE))
    counted = texts.sample(share, seed=1).mapInArrow(groups, "digest long, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    most = counted.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "digest").limit(FREQUENT_GROUPS)
    return [r["digest"] for r in most.collect()]


def runs_by_shard(rows: DataFrame, window: int, shards: int, frequent: list[int]) -> DataFrame:
    """The runs of windows that each shard gets from each batch of ``rows``, an id and a text.

    Rows with a negative shard hold intervals that are repeated within their batch.
    """

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), *[pa.binary()] * 5]
        made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(made, ["shard", "docs", "starts", "lengths", "kinds", "symbols"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _marked(frequent)
        for batch in batches:
            runs = Runs.of_batch(batch, window, marks)
            known = runs.known_before()
            whole = _merged(runs.doc[known], runs.starts[known], (runs.starts + runs.lengths)[known])
            shard = (runs.anchors % np.uint64(shards)).astype(np.int32)
            left = np.flatnonzero(~known)
            left = left[np.argsort(shard[left], kind="stable")]
            numbers, firsts = np.unique(shard[left], return_index=True)
            # Found already: spread over all tasks by negative numbers, which are no shards.
            first_id = int(batch.column(0).to_numpy()[:1].sum())
            out = [(-1 - first_id % shards, *(_packed(x.astype(np.int64)) for x in whole), b"", b"")]
            size = 0
            for number, part in zip(numbers.tolist(), np.split(left, firsts[1:]), strict=False):
                kinds, words = np.unique(
                    runs.symbols[_spread(runs.at[part], runs.lengths[part])], return_inverse=True
                )
                columns = runs.doc[part], runs.starts[part], runs.lengths[part]
                packed = [_packed(x.astype(np.int64)) for x in columns]
                packed += _packed_ascending(kinds), _packed(words.astype(np.min_scalar_type(len(kinds))))
                out.append((number, *packed))
                size += sum(map(len, packed))
                if size >= SENT_BYTES:
                    yield sent(out)
                    out, size = [], 0
            if out:
                yield sent(out)

    return rows.mapInArrow(cut, RUNS)


def repeated_passages(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Intervals of words, ``doc_id``, ``start`` and ``end``, that documents with smaller ids have too.

    Intervals of one document may touch or overlap.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    documents, size = rows.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    shards = max(64, (size or 0) // SHARD_BYTES)
    frequent = frequent_groups(rows.select(text_col), documents)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        marks = _marked(frequent)

        def found() -> pa.RecordBatch:
            columns = [np.concatenate([_unpacked(r[name], np.int64) for r in held]) for name in COLUMNS]
            kinds = [_unpacked_ascending(r["kinds"]) for r in held]
            words = [k[_unpacked(r["symbols"], np.min_scalar_type(len(k)))] for k, r in zip(kinds, held, strict=True)]
            return _interval_batch(*repeated_in_shard(*columns, np.concatenate(words), window, marks))

        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["shard"] < 0:
                yield _interval_batch(*(_unpacked(row[name], np.int64) for name in COLUMNS))
                continue
            if held and held[0]["shard"] != row["shard"]:
                yield found()
                held.clear()
            held.append(row)
        if held:
            yield found()

    cut_up = runs_by_shard(rows, window, shards, frequent)
    return cut_up.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(search, INTERVALS)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start in a smaller document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space, for each row of ``docs``.  Words end at ASCII white space.  Windows are judged on
    the texts as given.  A NULL or empty text has no words.  A NULL id is neither smaller nor
    larger.  Rows that repeat an id must be equal; they don't count as smaller than each other.
    Other columns are left out; an empty table gives no row.
    """
    intervals = checkpointed(repeated_passages(docs, window, id_col, text_col))
    covered = intervals.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("covered"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, gone, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                stays = np.ones(len(words), bool)
                for span in spans or ():
                    stays[span["start"] : span["end"]] = False
                totals.append(len(words))
                gone.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, stay in zip(words, stays.tolist(), strict=True) if stay).decode())
            arrays = [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    joined = rows.join(covered, "doc_id", "left").select("doc_id", "text", "covered")
    return joined.mapInArrow(removed, f"doc_id {id_type}, n_words long, n_removed long, kept string")
