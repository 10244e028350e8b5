"""What the named corpus queries return, against plain versions over a small folder of tables."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from sightscore.llm import queries

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts():
    """Made up: near copies, a long shared passage, a null, an empty text and other scripts."""
    story = " ".join(f"Day {i} saw {i * 3} boats, {i * 5} men and {i * 7} gulls near pier {i + 1}." for i in range(60))
    passage = "".join(f"<{i:03}>" for i in range(90))
    return {
        3: story, 4: story + " Then it rained.", 5: story.upper(), 10: None, 11: "", 12: "two words",
        20: "Before " + passage + " after it.", 21: passage + passage[:200], 30: "Ünïcode 漢字, naïve café!\n\tEnd.", 31: "x " * 900,
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    # Made-up chats: 1 begins 2; 3 equals 2; 4 differs at once.
    chats = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hello", "hi"], 5: ["hi", None]}
    turns = [(c, n, "user" if n % 2 == 0 else "bot", t) for c, chat in chats.items() for n, t in enumerate(chat)]
    spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").write.parquet(f"{path}/conversations.parquet")
    return path


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return library, {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_token_files(spark, folder, ids):
    found, start = {r.doc_id: r for r in queries.token_file_documents(spark, folder).collect()}, 0
    for i, own in sorted(ids[1].items()):
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(own) + 1, crc([*own, 2]))
        start += len(own) + 1


def test_packed_pieces(spark, folder, ids):
    for r in queries.packed_documents(spark, folder).collect():
        own = [*ids[1][r.doc_id], 2]
        assert r.ids_crc32 == crc(own[r.start : r.start + r.length]) and r.doc_tokens == len(own)


def test_encoded_documents(spark, folder, ids):
    library, own = ids
    for r in queries.encoded_documents(spark, folder).collect():
        text = library.decode(own[r.doc_id], skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(own[r.doc_id]), sha(" ".join(map(str, own[r.doc_id]))))
        assert r.decoded_sha256 == sha(text)


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_repeated_strings(spark, folder, texts):
    data, starts = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i, d in data.items():
        for a in range(len(d) - 399):
            starts.setdefault(d[a : a + 400], []).append((i, a))
    gone = {i: np.zeros(len(d) + 1, bool) for i, d in data.items()}
    for places in starts.values():
        for i, a in places if len(places) > 1 else []:
            gone[i][a : a + 400] = True
    for r in queries.documents_without_repeated_strings(spark, folder).collect():
        d, g = data[r.doc_id], gone[r.doc_id]
        kept = bytes(np.frombuffer(d, np.uint8)[~g[:-1]])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), g.sum(), (np.diff(g.astype(int)) < 0).sum())
        assert r.kept_sha256 == sha(kept) and r.text == kept.decode()


def test_mix_is_put_in_training_order(spark, folder):
    rows = queries.mixed_sources(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    taken = sorted((at, r.doc_id, r.size, start) for r in rows for at, start in zip(r.positions, r.starts, strict=True))
    words = 0
    for _, _, size, start in taken:
        assert start == words
        words += size
    assert words == sum(r.taken for r in rows) > 0


def test_conversations(spark, folder):
    found = {r.conv_id: r for r in queries.formatted_conversations(spark, folder).collect()}
    assert sorted(found) == [2, 4, 5] and found[2].n_turns == 3
    assert found[4].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>bot\nhi<|im_end|>\n"


def test_lines_in_scripts_without_spaces_are_prose(make_docs):
    from sightscore.llm.quality import cleaned_documents

    # Made up: fourteen lines of Chinese without final marks, and one of Hindi.
    chinese = "\n".join(f"第{i}天渔船在清晨离开港口向北航行" for i in range(14))
    docs = make_docs([(1, chinese, None), (2, "\n".join([chinese, "नाव चली गई।"]), None), (3, "\n".join("首页" for _ in range(14)), None)])
    assert {r.doc_id: r.text for r in cleaned_documents(docs).collect()} == {1: chinese, 2: chinese + "\nनाव चली गई।"}


def test_pipeline_stages(spark, folder, texts, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        seen[name] = {r.doc_id for r in after.select("doc_id").collect()}
        assert set(docs.columns) <= set(after.columns)
        docs = after
    assert {3, 4, 5} <= seen["quality rules"] <= set(texts) - {10, 11, 12}
    assert len({3, 5} & seen["near-duplicates"]) == 1
    assert seen["personal data"] == seen["near-duplicates"]
    library = Tokenizer.from_file(tokenizer)
    for r in docs.collect():
        assert r.token_ids == library.encode(r.text, add_special_tokens=False).ids
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
    assert os.environ["TOKENIZER_DIR"] in queries.tokenizer_path()
