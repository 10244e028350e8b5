"""Removal of lines that occur more than once in a corpus.

Lines are normalised and hashed, the hashes are grouped over all documents,
and every occurrence after the first goes. Lines that hold several sentences
are compared as a whole and sentence by sentence, so that a passage pasted into
the middle of a line is found too. Offsets refer to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import by_size, free_name, row_key, stored

_LINE = re.compile(r"[^\n]+")
# A part of a line up to the end of a sentence, which in some scripts no space follows.
_PART = re.compile(r"([^\n]*?(?:[.!?](?=\s)|[。！？][」』”’）]*)|[^\n]+)\s?")
CUT = "text string, removed array<struct<start:int,end:int>>, n_removed long"
# Vowel signs and accents belong to words, as do the rarer scripts as a whole; variation selectors only style a character.
_SIGNS = "".join(c for c in map(chr, range(0x300, 0xFE00)) if unicodedata.category(c) in ("Mn", "Mc")) + "\U00010000-\U0001e94f"
_SIGN = re.compile(f"[{_SIGNS}]")
_NOT_WORD = re.compile(r"[\W_]+")
_NOT_WORD_OR_SIGN = re.compile(rf"(?:[^\w{_SIGNS}]|_)+")
# Two characters of a script without spaces between words (Thai to Tibetan, Burmese, Khmer, kana, Chinese), about a word.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")


def normalised(line: str) -> str:
    """The line in lower case, with each run of anything but letters and digits as one space."""
    between = _NOT_WORD_OR_SIGN if not line.isascii() and _SIGN.search(line) else _NOT_WORD
    return between.sub(" ", line.lower()).strip()


def n_words(line: str) -> int:
    """About how many words a normalised line has, in any script."""
    return line.count(" ") + 1 + (0 if line.isascii() else len(_UNSPACED.findall(line)))


def compared(text: str, min_words: int) -> Iterator[tuple[str, tuple[int, int]]]:
    """The normalised lines of a text, and the sentences of ``min_words`` in them, with their start and end."""
    for found in _LINE.finditer(text):
        # Lines without words, such as rulers, are compared by their marks.
        line = normalised(found[0]) or "".join(found[0].split())
        if line:
            yield line, found.span()
        for part in _PART.finditer(text, *found.span()):
            if part.span(1) == found.span():
                break
            sentence = normalised(part[1])
            # A sentence with all words of its line is that line, not a copy of it.
            if sentence and sentence != line and n_words(sentence) >= min_words:
                yield sentence, part.span(1)


def without(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without ``spans`` and the white space after each, and the spans that lie in no other."""
    kept, removed, at = [], [], 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not removed or start >= removed[-1][1]:
            kept.append(text[at:start])
            removed.append((start, end))
            at = end + text[end : end + 1].isspace()
    return "".join(kept) + text[at:], removed


def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts, found):
        spans = [(span["start"], span["end"]) for span in spans.as_py() or ()]
        kept, removed = without(text.as_py(), spans) if spans else (text.as_py(), [])
        places = [{"start": start, "end": end} for start, end in removed]
        rows.append({"text": kept, "removed": places, "n_removed": sum(end - start for start, end in removed)})
    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(place)), ("n_removed", pa.int64())]))


def _lines(rows: DataFrame, min_words: int) -> DataFrame:
    """Every line, and every sentence of ``min_words`` or more: its digest, its document's rank, key and row, its start and end."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "body"):
            owners, places, digests = [], [], []
            for k, text in enumerate(batch.column("body").to_pylist()):
                for line, span in compared(text or "", min_words):
                    owners.append(k)
                    places.append(span)
                    digests.append(xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")))
            if owners:
                numbers = [*np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T, *np.array(places, np.int32).T]
                d1, d2, start, end = (pa.array(np.ascontiguousarray(c)) for c in numbers)
                documents = [batch.column(c).take(pa.array(owners)) for c in ("rank", "id", "text", "row")]
                yield pa.RecordBatch.from_arrays(
                    [d1, d2, *documents, start, end], names=["d1", "d2", "rank", "id", "text", "row", "start", "end"]
                )

    kind = rows.schema["rank"].dataType.simpleString()
    return rows.mapInArrow(find, f"d1 long, d2 long, rank {kind}, id long, text long, row long, start int, end int")


def remove_repeated_lines(
    docs: DataFrame, min_words: int = 5, rank: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with only the first occurrence of each line that isn't blank.

    Sentences of ``min_words`` words or more are compared, too, with each other
    and with whole lines. Both are equal if they are after ``normalised``. First is the smallest
    ``rank`` (by default ``doc_id``; nulls first), then the place in the
    document. Two columns are added (replacing any of their names):
    ``removed``, an array of the removed lines' ``start`` and ``end`` in
    characters of the original text, and ``n_removed``, their characters. A
    removed line takes the break or space after it along. Null texts stay null. Rows that
    repeat both id and text are copies like any other.
    """
    docs = docs.drop("removed", "n_removed")
    row, found, cut = (free_name(docs, c) for c in ("row", "found", "cut"))
    # Written once, so that every later read sees the same row numbers.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    rows = numbered.select(F.col(rank or doc_id).alias("rank"), row_key(doc_id, text).alias("key"), F.col(row).alias("row"), F.col(text).alias("body"))
    lines = stored(_lines(rows.select("rank", "key.*", "row", "body"), min_words), "lines")
    # The key decides between equal ranks however the table is stored, and the row between equal documents.
    place = F.struct("rank", "id", "text", "row", "start")
    first = lines.groupBy("d1", "d2").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1").drop("n")
    later = lines.join(stored(first, "first-lines"), ["d1", "d2"]).filter(~place.eqNullSafe(F.col("first")))
    spans = stored(later.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "end")).alias(found)), "removed-lines")
    joined = numbered.join(spans, row, "left").withColumn(cut, F.arrow_udf(_cut, CUT)(text, found))
    return joined.select(
        *(F.col(f"{cut}.text").alias(text) if c == text else F.col(c) for c in docs.columns), f"{cut}.removed", f"{cut}.n_removed"
    )
