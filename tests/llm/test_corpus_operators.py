"""Operators that compare documents with each other, against brute force on small invented rows."""

import hashlib
import random
import re
import struct
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import fingerprints, jaccard, substrings, warc
from tidewater.llm.words import mix, shingle_counts
from tidewater.session import work_dir


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    passage = [word() for _ in range(30)]
    texts = [None, "", "  ", "one", "One", "two words", "a b c d e f g", "a b c d e f g h", "a b c d e f g h i"]
    for size in (9, 12, 40, 300):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, size // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
            texts.append(" ".join(base[: size // 2] + passage + base[size // 2 :]))
    texts.append(" ".join(word() for _ in range(30_000)))
    rows = [(3 * i + 1, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, hash string").repartition(5)


def test_groups_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = _words((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), find(k)) for k in ids}


def test_different_short_texts_share_no_key():
    ids, _, first = shingle_counts(pa.array([f"word{i}" for i in range(50)] + [f"a b c d e{i} f" for i in range(50)]))
    keys, _ = jaccard.index_keys(ids, first)
    assert len(np.unique(keys)) == len(keys) == 100


def test_passages_equal_brute_force(docs):
    seen, want = {}, {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        w = _words(r.text)
        keep = [True] * len(w)
        for i in range(len(w) - 12):
            if seen.setdefault(tuple(w[i : i + 13]), r.doc_id) < r.doc_id:
                keep[i : i + 13] = [False] * 13
        want[r.doc_id] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep, strict=True) if k))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 1000


def test_fingerprints_follow_similarity(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for key, after in zip(order, order[1:] + order[:1], strict=True):
        cut = len(texts[key]) // 3
        edited = texts[key][: len(texts[key]) - cut] + texts[after][:cut]
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(_words(texts[key])) > 200:
            assert 0.25 < rows[key].near_edited < 0.75
    by_text = {}
    for key, text in texts.items():
        assert by_text.setdefault(text, rows[key].fingerprint) == rows[key].fingerprint


def test_long_unrelated_texts_have_unlike_fingerprints():
    texts = [" ".join(f"{name}{i}" for i in range(400_000)) for name in "ab"]
    a, b = fingerprints.fingerprints(pa.array(texts))
    assert (a == b).sum() <= 1


def test_fingerprints_estimate_weighted_similarity():
    rng, found, wanted = random.Random(3), [], []
    for k in range(60):
        counts = [[rng.choice([1, 1, 2, 5, 9]) for _ in range(40)] for _ in range(2)]
        ids = np.arange(40, dtype=np.uint64) + np.uint64(1000 * k + 3)
        draws = mix(ids)[:, None] * fingerprints.FACTORS
        a, b = (fingerprints._weighted(draws, np.array(c)).min(axis=0) & fingerprints.NAME for c in counts)
        found.append((a == b).mean())
        wanted.append(sum(map(min, *counts)) / sum(map(max, *counts)))
    errors = np.array(found) - wanted
    assert abs(errors.mean()) < 0.03 and np.sqrt((errors**2).mean()) < 0.08


@pytest.mark.parametrize("operator", [jaccard.similar_documents, substrings.remove_repeated_passages, fingerprints.compare_with_edits])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_archives_round_trip(spark):
    copy = "<p>é</p>" * 400
    pages = [(1, "http://a", copy), (2, None, "small"), (3, "http://b\r\nX: y", copy), (4, "http://c", "small"), (5, "http://d", None), (9, "http://e", copy), (None, "http://f", copy)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "archives-test")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, folder), folder).collect()}
    assert len(got) == len(pages)
    for key, _, html in pages:
        body, r = (html or "").encode(), got[key]
        revisit = key in (1, 3)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None,
        )
        assert r.payload == (None if revisit else body)


def test_zip64_directory_is_read(tmp_path):
    import pyarrow as pa

    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a", b"first")
        z.writestr("b", b"second member")
    data = path.read_bytes()
    end = data.rfind(b"PK\x05\x06")
    size, start = struct.unpack_from("<LL", data, end + 12)
    wide = struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 2, 2, size, start) + struct.pack("<4sLQL", b"PK\x06\x07", 0, end, 1)
    path.write_bytes(data[:end] + wide + struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0))
    with pa.OSFile(str(path)) as f:
        found = warc.central_directory(f)
        assert {n: f.read_at(size, at) for n, (at, size) in found.items()} == {"a": b"first", "b": b"second member"}
    (tmp_path / "no.zip").write_bytes(b"no archive")
    with pa.OSFile(str(tmp_path / "no.zip")) as f, pytest.raises(ValueError, match="central directory"):
        warc.central_directory(f)
