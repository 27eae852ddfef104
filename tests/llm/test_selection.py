"""Phrase mining, resampling and web archives against plain versions of what they compute.
All texts are made up, with NULL, empty and repeated rows, ties and clashing columns."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import re
import struct
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlake.llm import phrases, resampling, web_archives

SCHEMA = "doc_id long, text string, lang string, n long, score double, rank int, start string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(n: int) -> list[str | None]:
    rng = random.Random(4)
    words = ["Ka", "lo", "MI", "re", "su,", "ta\n", "né", "véÉ", "7po", "中文", "New York", "a\tb", "so-called", "!", "end."]
    weights = [1 / (i + 1) for i in range(len(words))]
    made = [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(n)]
    return [*made, made[0], made[0], None, "", " \n\t", ".,;", "lo " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", "de", None, "x\ny z", ""]
    rows = [(i, t, langs[i % 7 % 5], 9, 0.5, 1, "s") for i, t in enumerate(texts(300))]
    return spark.createDataFrame([*rows, rows[1], (None, "lo ka lo ka", None, None, None, None, None)], SCHEMA).repartition(3).cache()


def plain_phrases(rows, width: int, least: int, covered: int, top: int) -> set[tuple]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {
        (p[0], *p[i : i + k])
        for p, a in found.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
        if 100 * a >= covered * counts[(p[0], *p[i : i + k])]
    }
    ranked = defaultdict(list)
    for p in found.keys() - inner:
        lang, a = p[0], counts[p]
        cuts = [(counts[p[: k + 1]], counts[(lang, *p[k + 1 :])], k) for k in range(1, len(p) - 1)]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for x, y, k in cuts)
        ranked[lang].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {
        (lang, i + 1, text.decode(), -a, left, right, total[lang], -score)
        for lang, own in ranked.items() for i, (score, a, text, left, right) in enumerate(sorted(own)[:top])
    }


@pytest.mark.parametrize(("width", "least", "covered"), [(3, 10, 50), (2, 3, 50), (4, 4, 80)])
def test_phrases_match_a_plain_count(spark, docs, width, least, covered, monkeypatch):
    monkeypatch.setattr(phrases, "COMMON", 5)
    found = phrases.mine_phrases(docs, width, least, covered, top=40).collect()
    assert {tuple(r) for r in found} == plain_phrases(((r.text, r.lang) for r in docs.collect()), width, least, covered, 40)
    assert len(found) > 50 and phrases.mine_phrases(docs.limit(0)).count() == 0


def test_phrase_scores_are_exact_for_large_counts(spark):
    a = 3_000_000_019  # a * a passes 64 bits
    words = [("en", [], 10 * a), ("en", ["x"], a + 2), ("en", ["y"], a + 1), ("en", ["x", "y"], a)]
    scores = phrases.score_phrases(spark.createDataFrame(words, "lang string, words array<string>, n long"))
    assert [r.score for r in scores.collect()] == [1_000_000 * a * a // ((a + 2) * (a + 1))]


@pytest.mark.parametrize("max_run", [1, 3])
def test_resampling_matches_a_plain_draw(spark, docs, max_run):
    target = spark.createDataFrame([("lo lo ka 7PO lo",), (None,), ("né lo",)], "text string")

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in range(1, max_run + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    corpus, wanted = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in features(r.text)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    expected = []
    for key, n_words, found in rows:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        expected.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for i, r in enumerate(able[: 10 * len(able) // 100]):
        r[4] = i + 1
    found = resampling.resample(docs, target, max_run=max_run).collect()
    assert Counter(map(tuple, found)) == Counter(tuple(r[:5]) for r in expected) and len(able) > 100
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == docs.count()


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(6)
    html = [None, "", "<p>é 中文</p>\r\n\r\n", "x" * 200_000, *(str(rng.random()) * 9 for _ in range(40))]
    rows = [(i, None if i == 7 else f"http://example.com/{i}\r\nX: é", rng.choice(html), "c", i) for i in range(300)]
    rows += [rows[5], (None, "http://example.com/none", "only here", "c", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string, offset long").repartition(3)
    last = {}
    for page, _, body, *_ in rows:
        last[body or ""] = max(page or 0, last.get(body or "", 0))
    for least in (0, 10):
        listed = web_archives.write_archives(pages, str(tmp_path / f"archives-{least}"), least)
        found = Counter(map(tuple, web_archives.read_archives(listed).collect()))
        expected = Counter()
        for page, _, body, *_ in rows:
            payload = (body or "").encode()
            again = page is not None and page < last[body or ""] and len(payload) >= least
            expected[page, len(payload), digest(payload), "revisit" if again else "response", last[body or ""] if again else None] += 1
        assert found == expected
    none = web_archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archives.read_archives(none).count() == 0


def test_stored_members_are_found_in_any_package(tmp_path):
    for name, force in (("plain", False), ("large", True)):
        path = tmp_path / f"{name}.zip"
        with zipfile.ZipFile(path, "w") as package:
            with package.open("archive/one", "w", force_zip64=force) as member:
                member.write(b"first")
            package.writestr("packed", b"z" * 100, zipfile.ZIP_DEFLATED)
            package.writestr("é/two", b"second")
            package.comment = b"a comment that ends the file"
        with path.open("rb") as file:
            members = web_archives.stored_members(file, path.stat().st_size)
            assert set(members) == {"archive/one", "é/two"}
            for member, content in (("archive/one", b"first"), ("é/two", b"second")):
                start, size = members[member]
                file.seek(start)
                assert file.read(size) == content
    # A made-up package whose directory lies beyond the reach of 32 bits by its own account.
    data = path.read_bytes()
    end = data.rindex(b"PK\x05\x06")
    count, size, start = struct.unpack("<HLL", data[end + 10 : end + 20])
    large = struct.pack("<4sQHHLLQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, count, count, size, start)
    locator = struct.pack("<4sLQL", b"PK\x06\x07", 0, end, 1)
    data = data[:end] + large + locator + data[end : end + 8] + b"\xff" * 12 + data[end + 20 :]
    assert web_archives.stored_members(io.BytesIO(data), len(data)) == members
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archives.stored_members(io.BytesIO(bytes(40)), 40)


def test_records_are_read_by_their_place_alone(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", f"page {i}") for i in range(9)], "page_id long, url string, html string")
    listed = web_archives.write_archives(pages.coalesce(1), str(tmp_path / "one"))
    archive = web_archives.Archive(listed.first().path)
    entry = next(e for e in archive.index() if e["url"] == "http://a.org/4")
    record = archive.record(entry["offset"], entry["length"])
    assert record.payload == b"page 4" and record.headers["WARC-Target-URI"] == "http://a.org/4"
    assert np.all([e["length"] < 600 for e in archive.index()])
