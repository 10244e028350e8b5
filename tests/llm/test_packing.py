"""Packed sequences: every id once and in place, full sequences, balanced steps."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sightscore.llm.packing import TIERS, pack, pack_documents, step_groups


@pytest.mark.parametrize("seed", range(4))
def test_sequences_are_full_and_hold_every_token_once(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, rng.randint(1, 300), rng.randint(1, 20_000), 4096]) for _ in range(rng.choice([1, 40, 3000]))]
    sequences, rest = pack(sizes)
    assert {sum(n for *_, n in s) for s in sequences} <= set(TIERS) and sum(n for *_, n in rest) < TIERS[-1]
    seen = sorted(p for s in [*sequences, rest] for p in s)
    place = {}
    for doc, start, n in seen:
        assert place.get(doc, 0) == start and n > 0
        place[doc] = start + n
    assert place == dict(enumerate(sizes))
    # Whole documents are preferred: a sequence cuts one at most, besides the cuts at full length.
    assert len(seen) <= len(sizes) + len(sequences) + 1


def test_steps_are_of_one_length_and_of_equal_cost():
    rng = random.Random(1)
    sequences, _ = pack([int(2 ** rng.uniform(0, 13)) for _ in range(5000)])
    steps = {}
    for pieces, group in zip(sequences, step_groups(sequences, 1 << 17), strict=True):
        steps.setdefault((sum(p[2] for p in pieces), group), []).append(sum(p[2] ** 2 for p in pieces))
    assert len({g for _, g in steps}) == len(steps)
    for length in TIERS:
        same = [c for (n, _), c in steps.items() if n == length]
        assert max(map(len, same)) - min(map(len, same)) <= 1
        assert max(map(sum, same)) - min(map(sum, same)) <= 2 * length**2


def check(rows, texts, tokenizer):
    """All pieces of ``rows`` are the ids of ``texts``, and sequences have no gaps and little padding."""
    library = Tokenizer.from_file(tokenizer)
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length and len(found.setdefault(r.doc_id, [])) == r.start
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= TIERS[-1] and end & (end - 1) == 0


def test_pieces_give_back_every_document(make_docs, tokenizer):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["word", "Other,", "123", "é"], k=int(2 ** rng.uniform(0, 14)))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n"}
    rows = pack_documents(make_docs([(i, t, None) for i, t in texts.items()]), tokenizer, 2).collect()
    check(rows, texts, tokenizer)
    assert {r.sequence_id for r in rows if r.sequence_id < 1 << 32} != {r.sequence_id for r in rows}


def test_odd_and_no_rows(odd_docs, no_docs, tokenizer):
    rows = pack_documents(odd_docs, tokenizer, 2).collect()
    assert sum(r.start == 0 for r in rows) == odd_docs.count()
    assert pack_documents(no_docs, tokenizer, 2).count() == 0
