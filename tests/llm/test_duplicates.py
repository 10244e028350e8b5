"""Repeated lines and strings, and near-duplicates, against plain versions of the same rules."""

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from sightscore.llm.components import connected_components
from sightscore.llm.lines import normalised, remove_repeated_lines
from sightscore.llm.simhash import near_duplicate_groups, near_pairs, one_per_group
from sightscore.llm.substrings import remove_repeated_strings


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def copied_texts():
    """Invented texts that share passages of many lengths, some around 400 bytes, and one that repeats itself."""
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (40, 70, 80, 90, 120, 300)]
    texts = []
    for _ in range(70):
        parts = [prose(rng, rng.randint(0, 60)) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 60)
            parts.insert(rng.randint(0, len(parts)), passage[cut:] if rng.random() < 0.5 else passage)
        texts.append(rng.choice(["\n", " "]).join(parts))
    texts += [texts[0], texts[1], texts[1], "ab" * 700, "z" * 400, "z" * 401, "q" * 399, "", None]
    edge = prose(rng, 200).encode()[:400].decode(errors="ignore")
    return texts + ["left " + edge, edge + " right", edge[:-3]]


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone)))
    return out


@pytest.mark.parametrize("length", [400, 250])
def test_repeated_strings_match_every_position_checked(make_docs, copied_texts, length):
    docs = make_docs([(i, t, None) for i, t in enumerate(copied_texts)])
    got = {r.doc_id: r for r in remove_repeated_strings(docs, length).collect()}
    expected = plain_removal(copied_texts, length)
    assert len(got) == len(copied_texts)
    assert sum(n for _, n in expected) > 0
    for i, (kept, removed) in enumerate(expected):
        assert bytes(got[i].kept) == kept, i
        assert sum(b - a for a, b in got[i].removed) == removed


def test_repeated_strings_in_odd_and_no_rows(odd_docs, no_docs):
    rows = remove_repeated_strings(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_bytes for r in rows if r.doc_id in (1, 2)} == {0}
    assert [len(r.kept) for r in rows if r.doc_id == 5] == [0]
    assert remove_repeated_strings(no_docs).count() == 0


def test_first_of_equal_lines_stays(make_docs):
    docs = make_docs(
        [
            (3, "A line that many pages have.\nOwn words of the third page here", None),
            (1, "Start\nA  line, that many pages HAVE\nend", None),
            (2, "a line that many pages have\na line that many pages have\nlast", None),
            (4, "Start\nshort one\n\n---", None),
            (5, "Short one\n\n***\n---", None),
        ]
    )
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[1].text == "Start\nA  line, that many pages HAVE\nend" and got[1].removed == []
    assert got[2].text == "last"
    assert [tuple(s) for s in got[2].removed] == [(0, 27), (28, 55)] and got[2].n_removed == 54
    assert got[3].text == "Own words of the third page here"
    assert got[4].text == "short one\n\n---"
    assert got[5].text == "\n***\n"


def test_a_passage_inside_a_line_is_found(make_docs):
    passage = "The same words stand in both texts. Is that so for these words, too?"
    docs = make_docs([(1, f"First text of 3.5 pages. {passage} It ends here.", None), (2, f"Another one.  {passage}\n\nMore! {passage}", None)])
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[1].removed == []
    assert got[2].text == "Another one. \nMore! "
    assert all(docs.filter("doc_id = 2").first().text[a:b].strip() in passage for a, b in got[2].removed)


def test_a_repeated_line_goes_with_its_short_sentences(make_docs):
    line = "The ferry runs every day in summer. Not in winter. Ask us."
    docs = make_docs([(1, f"Own start\n{line}", None), (2, f"{line}\nOwn end", None), (3, "So. It. Is. As. We. Said.", None), (4, "So. It. Is. As. We. Said.", None)])
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [got[i].text for i in (1, 2, 3, 4)] == [f"Own start\n{line}", "Own end", "So. It. Is. As. We. Said.", ""]
    assert [tuple(s) for s in got[2].removed] == [(0, len(line))] and got[2].n_removed == len(line)


def test_lines_and_passages_without_spaces_are_found(make_docs):
    passage = "河上的旧桥在春天被水冲走了。"
    docs = make_docs([(1, f"第一篇文章。{passage}这里结束。", None), (2, f"另一篇。{passage}还有别的话。\nสวัสดี", None), (3, "สวัสดี\nกัน", None), (4, "กิน", None)])
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {1: f"第一篇文章。{passage}这里结束。", 2: "另一篇。还有别的话。\nสวัสดี", 3: "กัน", 4: "กิน"}


def test_equal_rows_keep_one_copy(make_docs):
    docs = make_docs([(None, "Words that all rows have", None)] * 3 + [(7, "Another text, loaded twice", None)] * 2)
    texts = [r.text for r in remove_repeated_lines(docs).collect()]
    assert sorted(texts) == ["", "", "", "Another text, loaded twice", "Words that all rows have"]


def test_a_line_is_no_copy_of_its_only_sentence(make_docs):
    text = "- . The only words of this line. -"
    assert remove_repeated_lines(make_docs([(1, text, None)])).first().text == text


def test_repeated_lines_match_a_plain_pass(make_docs, copied_texts):
    docs = make_docs([(i, t, None) for i, t in enumerate(copied_texts)])
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    seen = set()
    for i, text in enumerate(copied_texts):
        if text is None:
            assert got[i] is None
            continue
        kept = []
        for line in text.split("\n"):
            words = normalised(line)
            if not words or words not in seen:
                kept.append(line)
            seen.add(words)
        assert got[i].rstrip("\n") == "\n".join(kept).rstrip("\n"), i


def test_repeated_lines_in_odd_and_no_rows(odd_docs, no_docs):
    rows = remove_repeated_lines(odd_docs)
    assert rows.columns == [*odd_docs.columns, "removed", "n_removed"]
    # Of two equal rows the first keeps its own words; the other text under this id is no copy.
    assert sorted(r.text or "" for r in rows.filter("doc_id = 4").collect()) == ["", "another text under the same id", "some more words"]
    assert remove_repeated_lines(no_docs).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(make_docs):
    rng = random.Random(5)
    texts = [prose(rng, 150) for _ in range(25)]
    for _ in range(60):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts += [None, "", "one", "One", "two words", texts[0]]
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = components(range(len(texts)), pairs)
    docs = make_docs([(i, t, None) for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 20
    assert sorted(r.doc_id for r in one_per_group(docs).collect()) == sorted(set(expected.values()))


def test_near_pairs_finds_every_distance(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in values[:30]:
        for n in (1, 2, 3, 4, 5):
            flipped = v
            for b in rng.sample(range(64), n):
                flipped ^= 1 << b
            values.append(flipped)
    signed = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    near = lambda d: {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= d}
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance, segments in ((3, 2), (3, 4), (4, 2)):
        assert {tuple(r) for r in near_pairs(df, distance, segments).collect()} == near(distance)


def test_near_duplicates_in_odd_and_no_rows(odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs)
    assert groups.count() == odd_docs.count()
    blank = {r.component_id for r in groups.filter("doc_id in (1, 2, 3)").collect()}
    assert blank == {1}
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.filter("doc_id = 4").count() == 2
    assert one_per_group(no_docs).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(70, 70), (80, 81), (81, 80)]
    df = spark.createDataFrame(links, "a long, b long")
    groups = defaultdict(set)
    for r in connected_components(df).collect():
        groups[r.root].add(r.node)
    assert sorted(map(len, groups.values())) == [2, 39, 61]
    assert connected_components(df.filter(F.lit(False))).count() == 0
