"""Token ids of documents in seekable compressed files.

A file holds one independent zstandard frame per document (its ids, 16 or 32
bits each, little-endian), then a skippable frame with the document ids, then
a seek table in zstandard's public seekable format: the compressed size, plain
size and checksum (low half of XXH64) of every frame, and a footer. A reader
takes the footer, the table and the document ids, and decompresses only the
frames it wants. Any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import by_size, stored
from sightscore.llm.words import WordIds, flat

# Magic numbers of zstandard's skippable frames (any of 16) and of the seekable format's footer.
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
HAS_CHECKSUMS = 0x80
INDEX_HEADER = struct.Struct("<B")
# Stands for a document id that is null.
NO_ID = -(2**63)

MANIFEST = "part int, path string, n_docs long, n_tokens long"


# Words encoded together as one text.
JOINED = 100


@functools.lru_cache(maxsize=2)
def library_ids(path: str) -> WordIds:
    """Ids by the tokenizers library with the vocabulary file ``path``, read once in each Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    whole, apart = encode(["Ab, cd"])[0], encode(["ab", ",", "cd"])[0]
    if not np.array_equal(whole, apart):
        raise ValueError(f"{path}: not a vocabulary that encodes words and marks separately and without case")
    # Every run of letters ends in an id of its own kind, which shows where words end when many are encoded at once.
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = encode([" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)])
        return ids, np.diff(np.flatnonzero(last[ids]), prepend=-1)

    return WordIds(encode, encode_letters)


class FrameWriter:
    """Writes one file, a document at a time."""

    def __init__(self, stream, width: int):
        self._out, self._width = stream, width
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._seek, self._doc_ids = bytearray(), []
        self.n_tokens = 0

    def _frame(self, frame: bytes, plain: bytes) -> None:
        self._out.write(frame)
        self._seek += struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> (8 * self._width):
            raise ValueError(f"token id {ids.max()} doesn't fit in {self._width} bytes")
        plain = ids.astype(f"<u{self._width}").tobytes()
        self._frame(self._compress(plain), plain)
        self._doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> int:
        """Write the index, the seek table and the footer; returns the number of documents."""
        index = INDEX_HEADER.pack(self._width) + np.array(self._doc_ids, dtype="<i8").tobytes()
        self._frame(HEADER.pack(INDEX_MAGIC, len(index)) + index, b"")
        frames = len(self._doc_ids) + 1
        self._out.write(HEADER.pack(SEEK_MAGIC, len(self._seek) + FOOTER.size))
        self._out.write(bytes(self._seek) + FOOTER.pack(frames, HAS_CHECKSUMS, FOOTER_MAGIC))
        return len(self._doc_ids)


def read_documents(path: str, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids from one file, in the file's order.

    With ``wanted``, only those documents' frames are read and decompressed.
    A frame that doesn't match its checksum is an error.
    """
    files, inner = pafs.FileSystem.from_uri(path)
    with files.open_input_file(inner) as file:
        size = file.size()
        frames, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{path}: no seek table with checksums at the end")
        table_at = size - FOOTER.size - 12 * frames
        table = np.frombuffer(file.read_at(12 * frames, table_at), dtype="<u4").reshape(frames, 3)
        ends = np.cumsum(table[:, 0], dtype=np.int64)
        at = int(ends[-2]) if frames > 1 else 0
        index = file.read_at(int(ends[-1]) - at, at)[HEADER.size :]
        (width,) = INDEX_HEADER.unpack(index[: INDEX_HEADER.size])
        decompress = zstandard.ZstdDecompressor().decompress
        for k, doc_id in enumerate(np.frombuffer(index[INDEX_HEADER.size :], dtype="<i8").tolist()):
            doc_id = None if doc_id == NO_ID else doc_id
            if wanted is not None and doc_id not in wanted:
                continue
            packed, plain_size, checksum = map(int, table[k])
            plain = decompress(file.read_at(packed, int(ends[k]) - packed)) if plain_size else b""
            if len(plain) != plain_size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
                raise ValueError(f"{path}: frame {k} is damaged")
            yield doc_id, np.frombuffer(plain, dtype=f"<u{width}")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    width: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode every whole text and write the ids to files in ``folder``, in ascending order of ``doc_id``.

    ``folder`` is a URI that every machine can write to. ``end_id`` closes each
    document; a null text is only that. Null document ids come first; equal
    ones are in the order of their texts' hashes. ``width`` is the number of
    bytes of an id. Returns the manifest: ``part`` (the files' order),
    ``path``, ``n_docs`` and ``n_tokens``. Only files in the manifest count: a
    task that is run again writes a new file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_ids(tokenizer)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok.zst"
        files, inner = pafs.FileSystem.from_uri(path)
        stream = writer = None
        for batch in by_size(batches, "text", 8 << 20):
            if writer is None:
                files.create_dir(inner.rpartition("/")[0], recursive=True)
                stream = files.open_output_stream(inner, compression=None)
                writer = FrameWriter(stream, width)
            ids, offsets = encoder.encode_texts(batch.column("text"))
            for k, one in enumerate(batch.column("doc_id").to_pylist()):
                writer.add(one, np.append(ids[offsets[k] : offsets[k + 1]], end_id))
        if writer is not None:
            n_docs = writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "path": [path],
                    "n_docs": [n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, MANIFEST), "manifest")


def _read(manifest: DataFrame, columns: str, batch: Callable[[list, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """What ``batch`` makes of the files' documents, a chunk at a time with the places where each starts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, start in zip(files.column("path").to_pylist(), files.column("start").to_pylist()):
                for documents in _chunks(read_documents(path)):
                    ends = start + np.cumsum([len(ids) for _, ids in documents])
                    yield batch(documents, np.concatenate([[start], ends]))
                    start = int(ends[-1])

    # One row per file: the running total over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, columns)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``token_ids``."""

    def batch(documents: list, places: np.ndarray) -> pa.RecordBatch:
        ids = np.concatenate([ids for _, ids in documents]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(places - places[0], pa.int32()), pa.array(ids))
        columns = [pa.array([d for d, _ in documents], pa.int64()), pa.array(places[:-1]), lists]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "token_ids"])

    return _read(manifest, "doc_id long, start long, token_ids array<int>", batch)


def document_checksums(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, and ``ids_crc32`` of its ids in 32 bits each."""

    def batch(documents: list, places: np.ndarray) -> pa.RecordBatch:
        checksums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in documents]
        columns = [[d for d, _ in documents], places[:-1], np.diff(places), checksums]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )

    return _read(manifest, "doc_id long, start long, n_tokens long, ids_crc32 long", batch)


def _chunks(documents: Iterator[tuple[int | None, np.ndarray]], tokens: int = 1_000_000):
    rows, held = [], 0
    for document in documents:
        rows.append(document)
        held += len(document[1])
        if held >= tokens:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows
