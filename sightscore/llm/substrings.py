"""Removal of long byte strings that occur more than once in a corpus.

Prefix doubling ranks the suffixes of all documents by their first h bytes,
then by 2h, and goes on only with those that aren't unique yet. Here a rank is
a 64-bit name (a rolling hash), so equal prefixes get equal ranks without a
global sort, and three things keep most positions out of the shuffles:

* The first ranks cover 100 bytes and are taken at anchors only. The anchor of
  a position is the smallest-named 100-byte string inside its ``length`` bytes,
  so equal strings have equal anchors at equal distances. Neighbouring
  positions share an anchor; they form a run. Runs whose anchor occurs once
  are unique and go no further.
* Runs that are equal as a whole are repeated as a whole.
* The other runs are ranked by blocks of 16 positions, by the bytes that all
  strings of a block share, and only then one by one, by the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import by_size, discard, row_key, stored

ANCHOR = 100
BLOCK = 16
SEGMENT = 1 << 20

# An odd multiplier and its inverse modulo 2^64, and random values for each byte, for two kinds of names.
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**64, (2, 256), dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Names:
    """Names of the substrings of one stretch of bytes. Those of another ``kind`` are independent."""

    _up, _down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

    def __init__(self, data: np.ndarray, kind: int = 0):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[kind][data] * self._up[: len(data)], out=self._sums[1:])

    def of(self, start, end) -> np.ndarray:
        """A name for the bytes from ``start`` to ``end``, whatever their place."""
        h = (self._sums[end] - self._sums[start]) * self._down[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _anchors(names: Names, size: int, length: int) -> np.ndarray:
    """For each position with ``length`` bytes ahead, where its anchor starts (the leftmost of equals).

    Windows of ``width`` anchors are the tail of one block and the head of the
    next, so two running minima give all of them.
    """
    width = length - ANCHOR + 1
    n = size - ANCHOR + 1
    blocks = -(-n // width)
    low = np.uint64((1 << width.bit_length()) - 1)
    order = np.full(blocks * width, 2**64 - 1, np.uint64)
    order[:n] = names.of(slice(0, n), slice(ANCHOR, size + 1))
    order = (order.reshape(blocks, width) & ~low) | np.arange(width, dtype=np.uint64)
    places = size - length + 1
    tail = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()[:places]
    head = np.minimum.accumulate(order, axis=1).ravel()[width - 1 : width - 1 + places]
    at = np.arange(places)
    first = (tail & ~low) <= (head & ~low)
    block = np.where(first, at, at + width - 1) // width * width
    return block + (np.where(first, tail, head) & low).astype(np.int64)


def _segments(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that hold every string of ``length`` bytes once."""
    step = SEGMENT - length + 1
    for start in range(0, len(data) - length + 1, step):
        yield start, data[start : start + SEGMENT]


def _text_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    for offset, data in _segments(np.frombuffer(text, np.uint8), length):
        names = Names(data)
        anchor = _anchors(names, len(data), length)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(start[1:], len(anchor))
        anchor = anchor[start]
        whole = names.of(start, end - 1 + length) + (end - start).astype(np.uint64)
        yield names.of(anchor, anchor + ANCHOR), whole, start + offset, end - start, anchor + offset


def _batch(columns: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """All runs: the document's key, the anchor's name, the run's name, its first position, its positions, its anchor."""
    out = pa.schema(
        [("id", pa.int64()), ("text", pa.int64()), ("name", pa.int64()), ("whole", pa.int64())]
        + [("start", pa.int32()), ("n", pa.int32()), ("anchor", pa.int32())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "data"):
            found = []
            for i, t, data in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "data"))):
                if data is not None and len(data) >= length:
                    for run in _text_runs(data, length):
                        found.append((np.full(len(run[0]), i), np.full(len(run[0]), t), *run))
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found)], out)

    return rows.mapInArrow(find, "id long, text long, name long, whole long, start int, n int, anchor int")


def _blocks(rows: DataFrame, length: int) -> DataFrame:
    """Blocks of the runs in the column ``runs``: what their strings share, and the name of each string."""
    kind = "id long, text long, core long, start int, names array<long>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "data"):
            keys, cores, starts, counts, all_names = [], [], [], [], []
            for i, t, data, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "data", "runs"))):
                start, n, anchor = (np.array([r[k] for r in runs]) for k in ("start", "n", "anchor"))
                for offset, part in _segments(np.frombuffer(data, np.uint8), length):
                    own = (start >= offset) & (start <= offset + len(part) - length)
                    if not own.any():
                        continue
                    names, sizes = Names(part), n[own]
                    first = np.repeat(start[own] - offset - np.cumsum(sizes) + sizes, sizes)
                    place = first + np.arange(len(first))
                    at = np.repeat(anchor[own] - offset, sizes)
                    block = (at - place) // BLOCK
                    run = np.repeat(np.arange(len(sizes)), sizes)
                    cut = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(run, prepend=-1) != 0))
                    shared = at[cut] - block[cut] * BLOCK
                    cores.append(Names(part, 1).of(shared, shared - BLOCK + 1 + length))
                    starts.append(place[cut] + offset)
                    counts.append(np.diff(cut, append=len(place)))
                    all_names.append(names.of(place, place + length))
                    keys.append((np.full(len(cut), i), np.full(len(cut), t)))
            if keys:
                ids, texts = (np.concatenate(k) for k in zip(*keys))
                ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(all_names).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(texts, pa.int64()),
                        pa.array(np.concatenate(cores).view(np.int64)),
                        pa.array(np.concatenate(starts), pa.int32()),
                        lists,
                    ],
                    names=["id", "text", "core", "start", "names"],
                )

    return rows.mapInArrow(find, kind)


def repeated_starts(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else.

    One row per document with any: its ``row_key`` fields ``id`` and ``text``,
    and ``starts``, an array of (``start``, ``n``) for n positions in a row.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    rows = docs.select(row_key(doc_id, text).alias("key"), F.col(text).cast("binary").alias("data")).select("key.*", "data")
    runs = stored(_runs(rows, length), "runs")
    common = stored(runs.groupBy("name").count().filter("count > 1").select("name"), "anchors")
    live = stored(runs.join(common, "name"), "live-runs")
    discard(runs, common)

    one = F.struct("id", "text", "start", "n", "anchor")
    classes = stored(live.groupBy("name", "whole").agg(F.count("*").alias("copies"), F.min(one).alias("one")), "classes")
    equal = live.join(classes.filter("copies > 1").select("name", "whole"), ["name", "whole"])

    # A run of its own may still share strings with runs of other classes: one run speaks for each class.
    several = stored(classes.groupBy("name").count().filter("count > 1").select("name"), "shared-anchors")
    speakers = classes.join(several, "name").select("one.*")
    speakers = stored(
        speakers.groupBy("id", "text").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs")), "speakers"
    )
    blocks = stored(_blocks(rows.dropna().join(speakers, ["id", "text"]), length), "blocks")
    cores = stored(blocks.groupBy("core").count().filter("count > 1").select("core"), "cores")
    # 32 more bits are enough: with 96, different strings don't meet by chance among 10^13.
    half = F.shiftright("core", 32).cast("int")
    places = blocks.join(cores, "core").select("id", "text", "start", "core", F.posexplode("names").alias("k", "name"))
    places = stored(places.select("id", "text", (F.col("start") + F.col("k")).alias("start"), half.alias("core"), "name"), "places")
    discard(several, speakers, blocks, cores)
    # Equal strings have equal cores, and these are names of another kind.
    names = stored(places.groupBy("core", "name").count().filter("count > 1").select("core", "name"), "names")
    single = places.join(names, ["core", "name"]).select("id", "text", "start", F.lit(1).alias("n"))
    both = equal.select("id", "text", "start", "n").unionAll(single)
    return both.groupBy("id", "text").agg(F.collect_set(F.struct("start", "n")).alias("starts"))


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Strings are judged on the input, within and across documents, overlapping
    or not, and never run over a document's end; every occurrence goes, the
    first one as well. Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``removed`` (an array of ``start`` and ``end`` in bytes) and
    ``kept``, the remaining bytes. Null texts count as empty. ``kept`` is
    binary, since a cut may fall inside a character.
    """
    starts = stored(repeated_starts(docs, length, doc_id, text), "repeated-starts")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("key"), F.col(text).cast("binary").alias("data")
    ).select("doc_id", "key.*", "data")
    joined = rows.join(starts, ["id", "text"], "left").select("doc_id", "data", "starts")
    kind = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "data"):
            sizes, spans, kept = [], [], []
            for data, found in zip(batch.column("data").to_pylist(), batch.column("starts").to_pylist()):
                data = data or b""
                removed = merged_spans(found or [], length)
                ends = [0, *(x for span in removed for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    return joined.mapInArrow(cut, kind)


def merged_spans(starts: list[dict], length: int) -> list[tuple[int, int]]:
    """The maximal spans covered by strings of ``length`` that start at the given positions."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["start"] + s["n"] - 1 + length) for s in starts):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
