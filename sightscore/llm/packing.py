"""Token ids of documents packed into training sequences of several lengths.

Each document goes to the shortest context size (tier) that takes it whole;
what is longer than the longest is cut to full sequences first. From the
longest tier down, every document opens a sequence of its tier's length, whose
gap is filled by whole documents of shorter tiers, the best fitting first, and
at last by a part of one. So every sequence is full, most documents stay in one
piece, and short documents train in short contexts once the gaps are filled.

Each task packs the documents that it encodes, in blocks of bounded size, so
texts are never shuffled. The few tokens that are left over in each task are
packed together at the end.

Sequences of one length form step groups of about equal numbers of tokens.
They are dealt out by their cost in attention, which grows with the squares of
the pieces' lengths, so that all groups of a block take about as long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import by_size, stored
from sightscore.llm.token_files import library_ids

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 18
# Tokens that a task holds before it packs them.
BLOCK_TOKENS = 1 << 22

# (document, first token, number of tokens)
Piece = tuple[int, int, int]


class Shelf:
    """Pieces by length, with the lengths in stock as the bits of one number."""

    def __init__(self, pieces: list[Piece]):
        self._by_length: dict[int, list[Piece]] = defaultdict(list)
        self._stock = 0
        for piece in pieces:
            self.put(piece)

    def put(self, piece: Piece) -> None:
        self._by_length[piece[2]].append(piece)
        self._stock |= 1 << piece[2]

    def _take(self, length: int) -> Piece:
        same = self._by_length[length]
        piece = same.pop()
        if not same:
            self._stock ^= 1 << length
        return piece

    def longest(self, limit: int) -> Piece | None:
        """The longest piece of at most ``limit`` tokens."""
        length = (self._stock & ((2 << limit) - 1)).bit_length() - 1
        return self._take(length) if length > 0 else None

    def cut(self, length: int) -> Piece | None:
        """The first ``length`` tokens of the shortest piece; the rest stays."""
        if not self._stock:
            return None
        doc, start, whole = self._take((self._stock & -self._stock).bit_length() - 1)
        self.put((doc, start + length, whole - length))
        return doc, start, length


def pack(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of documents with ``sizes`` tokens, and the pieces left over, which fill none."""
    top = tiers[-1]
    sequences = [[(d, at, top)] for d, n in enumerate(sizes) for at in range(0, n - top + 1, top)]
    shelf = Shelf([(d, n - n % top, n % top) for d, n in enumerate(sizes) if n % top])
    while first := shelf.longest(top):
        pieces, gap = [first], next(t for t in tiers if t >= first[2]) - first[2]
        while gap and (piece := shelf.longest(gap) or shelf.cut(gap)):
            pieces.append(piece)
            gap -= piece[2]
        if gap:
            return sequences, pieces
        sequences.append(pieces)
    return sequences, []


def step_groups(sequences: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence: of one length, about ``step_tokens`` in all, and about equal in cost."""
    lengths = [sum(p[2] for p in pieces) for pieces in sequences]
    costs = [sum(p[2] ** 2 for p in pieces) for pieces in sequences]
    groups, used = [0] * len(sequences), 0
    for length in sorted(set(lengths)):
        same = sorted((i for i, n in enumerate(lengths) if n == length), key=lambda i: -costs[i])
        n = -(-len(same) * length // step_tokens)
        for k, i in enumerate(same):
            row, column = divmod(k, n)
            groups[i] = used + (n - 1 - column if row % 2 else column)
        used += n
    return groups


def _ends(total: int, top: int) -> list[int]:
    """Where the last sequences end, which share ``total`` tokens: powers of two need no padding."""
    ends = list(range(top, total + 1, top))
    at = total - total % top
    for bit in reversed(range(top.bit_length())):
        if total % top >> bit & 1:
            at += 1 << bit
            ends.append(at)
    return ends


SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, step_id long, token_ids binary"
KINDS = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in SCHEMA.split(", ")])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The token ids of every whole text in training sequences, one row for each piece of a document.

    ``end_id`` closes each document; a null or empty text is only that. ``tiers``
    are powers of two, ascending. Every sequence is full at one of them, but for
    the last few, which are full at smaller powers of two.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence;
    ``step_id``, the group of sequences to train on together; and ``token_ids``
    (binary, 32 bits each, little-endian). Repeated rows are packed as often
    as they occur, each with pieces of its own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_ids(tokenizer)
        # Numbers up to 2^32 are kept for what the tasks leave over.
        sequence = step = (TaskContext.get().partitionId() + 1) << 32
        # Documents, or parts of them: id, first token, all tokens, ids.
        held: list[tuple] = []

        def rows(pieces: list[Piece], sequence: int | None, step: int | None) -> Iterator[tuple]:
            offset = 0
            for d, at, n in pieces:
                one, start, size, ids = held[d]
                yield one, start + at, n, size, sequence, offset, step, ids[at : at + n].tobytes()
                offset += n

        def packed() -> list[tuple]:
            nonlocal held, sequence, step
            sequences, rest = pack([len(h[3]) for h in held], tiers)
            groups = step_groups(sequences, step_tokens)
            out = [r for k, pieces in enumerate(sequences) for r in rows(pieces, sequence + k, step + groups[k])]
            sequence, step = sequence + len(sequences), step + max(groups, default=-1) + 1
            held = [(*held[d][:1], held[d][1] + at, held[d][2], held[d][3][at : at + n].copy()) for d, at, n in rest]
            return out

        tokens = 0
        for batch in by_size(batches, "text"):
            ids, offsets = encoder.encode_texts(batch.column("text"))
            for k, one in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[offsets[k] : offsets[k + 1]], end_id).astype("<u4")
                held.append((one, 0, len(own), own))
                tokens += len(own)
            if tokens >= BLOCK_TOKENS:
                yield from _batches(packed())
                tokens = 0
        yield from _batches(packed())
        yield from _batches([r for d in range(len(held)) for r in rows([(d, 0, len(held[d][3]))], None, None)])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    done = stored(rows.mapInArrow(write, SCHEMA), "packed")
    return done.filter("sequence_id is not null").unionByName(_pack_rest(done.filter("sequence_id is null"), tiers[-1], step_tokens))


def _pack_rest(rest: DataFrame, top: int, step_tokens: int) -> DataFrame:
    """What the tasks left over, in a row and cut into sequences."""
    # Less than a sequence from each task, so a file of `done` holds few of these rows.
    rest = rest.drop("sequence_id", "offset", "step_id").withColumn("file", F.input_file_name())
    files = rest.groupBy("file").agg(F.sum("length").alias("tokens"))
    files = files.withColumn("before", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens"))
    files = stored(files, "left-over")
    total = files.agg(F.sum("tokens")).first()[0] or 0
    placed = Window.partitionBy("file").orderBy("doc_id", "start", "doc_tokens", "token_ids").rowsBetween(Window.unboundedPreceding, 0)
    rest = rest.join(files, "file").withColumn("at", F.col("before") + F.sum("length").over(placed) - F.col("length"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.array(_ends(total, top), np.int64)
        begins = np.concatenate([[0], ends])
        for batch in batches:
            out = []
            for one, start, size, ids, at in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                done, n = 0, len(ids) // 4
                while done < n:
                    k = int(np.searchsorted(ends, at + done, "right"))
                    taken = min(n - done, int(ends[k]) - at - done)
                    piece = ids[4 * done : 4 * (done + taken)]
                    out.append((one, start + done, taken, size, k, at + done - int(begins[k]), k * top // step_tokens, piece))
                    done += taken
            yield from _batches(out)

    return rest.select("doc_id", "start", "doc_tokens", "token_ids", "at").mapInArrow(cut, SCHEMA)


def _batches(rows: list[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    for a in range(0, len(rows), size):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows[a : a + size]), KINDS)]
        yield pa.RecordBatch.from_arrays(columns, schema=KINDS)
