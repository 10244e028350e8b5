"""Token ids against the tokenizer library, and round trips through files."""

import random

import pyarrow.fs as pafs
import pytest
from tokenizers import Tokenizer

from sightscore.llm.bpe import decode_documents, encode_documents, vocabulary
from sightscore.llm.token_files import document_checksums, read_documents, read_token_files, write_token_files


@pytest.fixture(scope="module")
def texts():
    """Random strings, made up to hold special tokens, marks, other scripts and unusual white space."""
    rng = random.Random(9)
    parts = [*"abAB zé ÉΣσς İ12's't\t\n\x0b\x1c ​漢字🙂!!##éß", "<|endoftext|>", " hello", "World", "'LL"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + ["", None, "y" * 5000, "word " * 3000]


def test_ids_and_text_equal_the_library(make_docs, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    docs = encode_documents(make_docs([(i, t, None) for i, t in enumerate(texts)]), tokenizer)
    assert docs.columns[-1] == "token_ids" and "_key" in docs.columns
    for r in decode_documents(docs, tokenizer).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_merging_takes_the_lowest_rank_first(tokenizer):
    vocab = vocabulary(tokenizer)
    library = Tokenizer.from_file(tokenizer)
    for word in ("internationalization", "aaaaaaaaa", "thththth", "a"):
        assert vocab.merge(word) == library.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [2, 4])
def test_files_give_back_every_document_in_order(make_docs, texts, tokenizer, scratch, width):
    library = Tokenizer.from_file(tokenizer)
    manifest = write_token_files(make_docs([(i, t, None) for i, t in enumerate(texts)]), f"file://{scratch}/t", tokenizer, 2, width)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, texts, strict=True):
        assert r.token_ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert r.start == start
        start += len(r.token_ids)
    sums = {r.doc_id: r for r in document_checksums(manifest).collect()}
    assert sum(r.n_tokens for r in sums.values()) == start


def test_reader_takes_only_wanted_documents_and_notices_damage(make_docs, tokenizer, scratch):
    docs = make_docs([(i, f"text number {i}", None) for i in range(20)]).coalesce(1)
    path = write_token_files(docs, f"file://{scratch}/t", tokenizer, 2).orderBy("part").first().path
    every = dict(read_documents(path))
    one = max(every)
    assert [i for i, _ in read_documents(path, {one})] == [one]
    files, inner = pafs.FileSystem.from_uri(path)
    data = bytearray(files.open_input_file(inner).read())
    data[len(data) // 8] ^= 1
    # Deliberately corrupted copy.
    with open(f"{scratch}/damaged", "wb") as out:
        out.write(data)
    with pytest.raises(Exception):
        list(read_documents(f"file://{scratch}/damaged"))


def test_odd_and_no_rows(odd_docs, no_docs, tokenizer, scratch):
    assert encode_documents(odd_docs, tokenizer).filter("size(token_ids) = 0").count() == 3
    assert encode_documents(no_docs, tokenizer).count() == 0
    read = document_checksums(write_token_files(odd_docs, f"file://{scratch}/odd", tokenizer, 2))
    assert read.count() == odd_docs.count()
    assert read.orderBy("start").first().doc_id is None
    assert document_checksums(write_token_files(no_docs, f"file://{scratch}/none", tokenizer, 2)).count() == 0
