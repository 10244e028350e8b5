"""Byte-pair encoding and decoding of documents with a public vocabulary.

Reads ``tokenizers`` JSON files of byte-level BPE with an end-of-word suffix
(normalised by NFC and lower case, split by a pattern, no decoder). A word's
symbols form a doubly linked list. A priority queue holds the merge rank of
each adjacent pair; the lowest rank, leftmost first, is merged until the queue
is empty. Entries whose symbols have changed since are skipped when they
surface, so a word of n symbols takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sightscore.llm.common import by_size
from sightscore.llm.words import WordIds, flat


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary:
    visible Latin-1 characters stand for themselves, the others for those from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Merges, ids and splitting rules of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        # (left id, right id) -> (rank, merged id)
        self.merges = {
            (self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.characters = byte_characters()
        strings = {**self.ids, **self.added}
        by_id = [""] * (max(strings.values()) + 1)
        for string, i in strings.items():
            by_id[i] = string
        self.strings = pa.array(by_id, pa.large_string())

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of text."""
        symbols = [self.characters[b] for b in piece.encode("utf-8")]
        symbols[-1] += self.suffix
        ids = [self.ids[s] for s in symbols]
        end = len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        merges = self.merges
        queue = []
        for i in range(end - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                queue.append((found[0], i, found[1], ids[i], ids[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], ids[h], merged))
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without ASCII white space."""
        out: list[int] = []
        for part in self.added_pattern.split(word):
            if part in self.added:
                out.append(self.added[part])
                continue
            if not part.isascii():
                # one character at a time: lower case doesn't depend on neighbours
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            else:
                part = part.lower()
            for piece in self.pattern.findall(part):
                out += self.merge(piece)
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        return flat([self.encode_word(w) for w in words])


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in ``path``, read once in each Python worker."""
    return Vocabulary(path)


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(vocabulary(path).encode_words)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in an array column ``ids``.

    ``tokenizer`` is the path of the vocabulary file, the same on every
    machine. A null or empty text has an empty array. An existing column
    ``ids`` is replaced.
    """
    schema = _with_column(docs, ids, T.ArrayType(T.IntegerType(), False))
    kept = [f.name for f in schema][:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            found, offsets = _word_ids(tokenizer).encode_texts(batch.column(text))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], names=[*kept, ids])

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the vocabulary strings of ``ids`` in a row, in the column ``text``.

    Strings are joined by one space, as this kind of vocabulary file (without
    a decoder) asks for; they keep their end-of-word marks. No ids (or null)
    give an empty string. An existing column ``text`` is replaced.
    """
    schema = _with_column(docs, text, T.StringType())
    kept = [f.name for f in schema][:-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = vocabulary(tokenizer).strings
        for whole in batches:
            sizes = np.asarray(pc.fill_null(pc.list_value_length(whole.column(ids)), 0), dtype=np.int64)
            part = (np.cumsum(sizes) - sizes) // 1_000_000
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(sizes)]):
                batch = whole.slice(a, b - a)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[a:b])]), pa.int64())
                lists = pa.LargeListArray.from_arrays(offsets, strings.take(batch.column(ids).flatten()))
                joined = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), joined], names=[*kept, text])

    return docs.mapInArrow(decode, schema)
