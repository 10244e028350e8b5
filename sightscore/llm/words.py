"""Token ids of whole texts from the ids of their distinct pieces.

For tokenizers that never join characters across white space, keep runs of
letters apart from marks, and ignore case, the ids of a text are those of its
words in a row, and the ids of a word such as "Hello," are those of "hello"
and ",". Each distinct piece is encoded once by every worker that meets it,
and the ids are laid out with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces kept with their ids in each Python worker.
MEMO_PIECES = 1_000_000
# Words of Latin letters, maybe with marks at the end. Others are encoded as they are.
_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]{1,40})(?P<marks>[.,;:!?]*)$"


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each span, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordIds:
    """Ids of texts, with pieces encoded by two functions that take a list of strings.

    ``encode`` returns the ids of all pieces in a row, and how many each has.
    ``encode_letters`` does the same for pieces of lower-case letters only.
    Remembers about ``MEMO_PIECES`` pieces; when full it starts over, which
    costs time but changes no result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        encode_letters: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None,
    ):
        self._encode, self._encode_letters = encode, encode_letters or encode
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._starts, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _places_of(self, pieces: list[str], encode: Callable) -> np.ndarray:
        """Where each of the distinct ``pieces`` is remembered, encoding those that aren't yet."""
        known = self._places
        places = np.fromiter((known.get(p, -1) for p in pieces), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [pieces[i] for i in missing]
            ids, sizes = encode(new)
            places[missing] = np.arange(len(new)) + len(self._sizes)
            known.update(zip(new, places[missing].tolist()))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        return places

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct ``words`` in a row, and how many each has."""
        if len(self._sizes) > MEMO_PIECES:
            self._forget()
        parts = pc.extract_regex(words, _WORD)
        plain = np.asarray(parts.is_valid())
        # Two pieces for each word, the second one maybe without ids.
        places = np.full((len(words), 2), self._places_of([""], lambda _: (np.zeros(0, np.uint32), np.zeros(1, np.int64)))[0])
        parts = parts.drop_null()
        letters = pc.utf8_lower(pc.struct_field(parts, "letters")).dictionary_encode()
        places[plain, 0] = self._places_of(letters.dictionary.to_pylist(), self._encode_letters)[np.asarray(letters.indices)]
        marks = pc.struct_field(parts, "marks").dictionary_encode()
        places[plain, 1] = self._places_of(marks.dictionary.to_pylist(), self._encode)[np.asarray(marks.indices)]
        if not plain.all():
            places[~plain, 0] = self._places_of(words.filter(pa.array(~plain)).to_pylist(), self._encode)
        sizes = self._sizes[places]
        return self._ids[_spans(self._starts[places].ravel(), sizes.ravel())], sizes.sum(axis=1)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the ``len(texts) + 1`` offsets of the texts in them.

        A null text has no ids.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = np.asarray(pc.list_value_length(split), dtype=np.int64)
        coded = split.flatten().dictionary_encode()
        pool, sizes = self._word_ids(coded.dictionary)
        code = np.asarray(coded.indices)
        taken = sizes[code]
        ids = pool[_spans((np.cumsum(sizes) - sizes)[code], taken)]
        ends = np.concatenate([[0], np.cumsum(taken)])
        return ids, ends[np.concatenate([[0], np.cumsum(per_text)])]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``lists`` in a row, and the length of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.uint32, int(sizes.sum())), sizes
