"""Text operators against plain versions of what they compute, with odd rows: NULL, empty
and very long texts, ties, repeated rows and empty tables. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from marketlake.llm import backoff, byte_bpe, near_texts, packing, repetition, sharding, token_files, toxicity, url_lists

SCHEMA = "doc_id long, text string, lang string, source string, score double"
SYLLABLES = "ka lo mi re su ta ne vi po du ära éto со 中文".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [" ".join(words(rng, rng.randint(1, 90))) + rng.choice(["", ".\n", "!"]) for _ in range(60)]
    near = []
    for _ in range(12):
        edited = plain[0].split() + plain[1].split() + plain[2].split()
        edited[rng.randrange(len(edited))] = "other"
        near.append(" ".join(edited))
    longest = " ".join(words(rng, 30_000))
    return [*plain, *near, *plain[:5], None, "", " \n\t", "a", "A b  c\tD", "x y z " * 40, "line one two\n" * 9, longest]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    links = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b), links[b].add(a)
    found = {r.doc_id: r for r in near_texts.near_duplicates(docs).collect()}
    assert {i: found[i].n_links for i in found} == {i: len(links[i]) for i in range(len(texts))}
    for i in found:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert found[i].component_id == min(reached) and found[i].kept == (i == min(reached))
    assert near_texts.near_duplicates(nothing).count() == 0


def test_repeated_rows_come_out_once_each(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (3, text + " more"), (4, None), (4, None)]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (3, 3, 1, False)] + [(4, 0, 4, True)] * 2
    assert sorted(map(tuple, found)) == expected


def test_large_groups_of_near_copies(spark):
    rng = random.Random(9)
    text, rows = words(rng, 300), []
    for i in range(3000):  # more than one block; each copy differs from all others in one word
        rows.append((i, " ".join([*text[: i % 300], f"n{i}", *text[i % 300 + 1 :]])))
    rows += [(i, " ".join(words(rng, 50))) for i in range(3000, 3300)]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert all((r.n_links, r.component_id) == ((2999, 0) if r.doc_id < 3000 else (0, r.doc_id)) for r in found) and len(found) == 3300


def test_repetition_measures(docs, texts, nothing):
    found = {r.doc_id: r for r in repetition.rate_repetition(docs).collect()}
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        places = defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(x.decode()) for x in w)
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert found[len(texts) - 1].kept and not found[len(texts) - 2].kept
    assert repetition.rate_repetition(nothing).count() == 0
    assert repetition.drop_repetitive(docs).schema == docs.schema


def test_toxicity_is_learned_from_document_labels(spark, nothing):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        sentences = [" ".join(words(rng, 8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[i % 6] += " grobble"  # stands for an insult
        rows.append((i, ". ".join(sentences) + ".", "en", "s", 0.5))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i].score >= 0.7) == (i % 4 == 0) for i in range(300))
    assert all("grobble" in s for i in range(0, 300, 4) for s in found[i].offending) and found[900].score == 0
    assert toxicity.drop_toxic(docs, model).count() == 226
    assert toxicity.score_toxicity(nothing, toxicity.train_toxicity(nothing, labels)).count() == 0


def test_backoff_scores_match_a_plain_model_and_add_up(spark, docs, texts, nothing):
    held = {i for i in range(len(texts)) if i % 4 == 1}
    found = {r.doc_id: r for r in backoff.score_texts(docs.withColumn("held_out", docs.doc_id % 4 == 1), order=2).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    single = Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    pairs = Counter(p for i, t in enumerate(tokens) if i not in held for p in zip([None, *t], t, strict=False))
    tally = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, backoff.DISCOUNTED + 2)]
    model = backoff.Words.learn(sum(single.values()), len(single), tally(single))
    kept = backoff.Discounts.good_turing(tally(pairs))
    alone = {w: float(model.probability(np.array([c]))[0]) for w, c in single.items()}
    after = {p: float(kept.apply(np.array([c]))[0]) / single[p[0]] for p, c in pairs.items()}
    seen, lower = defaultdict(float), defaultdict(float)
    for (h, w), p in after.items():
        seen[h] += p
        lower[h] += alone[w]

    def probability(h, w):
        weight = (1 - seen[h]) / (1 - lower[h]) if single[h] else 1.0
        return after.get((h, w)) or weight * alone.get(w, model.unseen)

    for h in [None, *list(single)[:20]]:
        assert math.isclose(sum(probability(h, w) for w in [*single, "never seen"]), 1, rel_tol=1e-9)
    for i, t in enumerate(tokens):
        assert math.isclose(found[i].score, sum(math.log10(probability(h, w)) for h, w in zip([None, *t], t, strict=False)), rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(w in single for w in t))
    assert backoff.score_texts(nothing.selectExpr("doc_id", "text", "true AS held_out")).count() == 0


def test_backoff_counts_longer_contexts(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 30))) for _ in range(80)] + ["a new b a", "a b c d e"]
    rows = [(i, t, i % 4 == 1 or i >= 80) for i, t in enumerate(texts)]
    found = {r.doc_id: r.score for r in backoff.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), order=4).collect()}
    tokens = [[None, *t.split(), None] for t in texts]
    counts = [Counter(tuple(t[i - n + 1 : i + 1]) for t, (_, _, held) in zip(tokens, rows, strict=True) if not held for i in range(max(1, n - 1), len(t))) for n in range(1, 5)]
    tallies = [[sum(c == r for c in level.values()) for r in range(1, backoff.DISCOUNTED + 2)] for level in counts]
    model = backoff.Words.learn(sum(counts[0].values()), len(counts[0]), tallies[0])
    kept = [backoff.Discounts.good_turing(t) for t in tallies]

    def probability(*gram):
        n, context = len(gram), gram[:-1]
        if n == 1:
            return float(model.probability(np.array([counts[0][gram]]))[0])
        if gram in counts[n - 1]:
            return float(kept[n - 1].apply(np.array([counts[n - 1][gram]]))[0]) / counts[n - 2][context]
        followers = [g for g in counts[n - 1] if g[:-1] == context]
        freed = 1 - sum(probability(*g) for g in followers)
        return probability(*gram[1:]) * freed / (1 - sum(probability(*g[1:]) for g in followers))

    for context in [(None,), ("a", "b"), (None, "a", "b"), ("a", "a", "b"), ("e", "e", "e")]:
        assert math.isclose(sum(probability(*context, w) for w in [*"abcde", None, "never seen"]), 1, rel_tol=1e-9)
    for i, t in enumerate(tokens):
        expected = sum(math.log10(probability(*t[max(0, j - 3) : j + 1])) for j in range(1, len(t)))
        assert math.isclose(found[i], expected, rel_tol=1e-7)


def test_byte_level_bpe_equals_the_library(docs, texts, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load(file).transducer.ranks, special_tokens={})
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, file), file, block=3).collect()
    assert sorted(found) == sorted(byte_bpe.recode_texts(docs, file).collect())
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").encode()
    assert len(found) == len(texts) and byte_bpe.encode_texts(nothing, file).count() == 0


def test_token_files_hold_the_stream(docs, texts, nothing, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = token_files.load_encoder(file).tokenizer
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), file, length=64)
    found, start = {r.doc_id: r for r in token_files.read_token_files(files).collect()}, 0
    stream = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        start, stream = start + len(ids), stream + ids
    first = files.orderBy("start").first()
    ids, mask = token_files.TokenFile(first.path).sequence(1)
    n = min(64, first.n_tokens - 64)
    assert ids[:n].tolist() == stream[64 : 64 + n] and np.unpackbits(mask, bitorder="little").sum() == n
    assert token_files.read_token_files(token_files.write_token_files(nothing, str(tmp_path / "none"), file)).count() == 0


def test_packing_respects_conflicts(docs, nothing):
    sized = packing.with_lengths(docs.union(docs)).cache()
    pieces = packing.pack_documents(sized, capacity=128, per_source=2).toPandas()
    expected = sized.groupBy("doc_id").sum("length").toPandas().set_index("doc_id")["sum(length)"]
    assert (pieces.groupby("doc_id").length.sum() == expected.sort_index()).all()
    info = sized.distinct().toPandas().set_index("doc_id")
    for _, own in pieces.groupby("sequence"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 128
        copies = info.loc[own.doc_id].copies.dropna()
        assert copies.is_unique and info.loc[own.doc_id].source.fillna("none").value_counts().max() <= 2
    assert packing.pack_documents(packing.with_lengths(nothing)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(7)
    text, rows = words(rng, 400), []
    for i in range(24):  # one word, letter case or space changed
        edited = list(text)
        edited[rng.randrange(400)] = ["other", "KA", "ka \n"][i % 3]
        rows.append((i, " ".join(edited), "en", f"s{i}", 0.5))
    rows += [(i, " ".join(words(rng, 300)), "en", f"s{i}", 0.5) for i in range(24, 60)]
    rows += [(60, None, "en", "s60", 0.5), (61, " \n", "en", "s61", 0.5), (62, " \n", "en", "s62", 0.5), (None, "a b", "en", "s63", 0.5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = packing.packing_report(spark, str(tmp_path)).toPandas()
    assert len(pieces) == len(rows) and pieces.sequence.nunique() == 24
    assert pieces[pieces.doc_id < 24].sequence.is_unique


def test_shards_are_even_and_gapless(spark, docs, nothing):
    rng = random.Random(2)
    rows = [(i, "same text" if i % 3 == 0 else "t" * rng.randint(0, 900) + str(i), "en", "s", 0.1) for i in range(3000)]
    placed = sharding.shard_by_size(spark.createDataFrame(rows, SCHEMA)).toPandas()
    by_shard = placed.groupby("shard")
    assert len(placed) == 3000 and placed.doc_id.is_unique and len(by_shard) == sharding.SHARDS
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() <= 2 * 920
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in by_shard)
    assert sharding.shard_by_size(docs).count() == docs.count() and sharding.shard_by_size(nothing).count() == 0


def test_only_small_groups_of_equal_texts_stay_whole(spark):
    # 4 shards of about 1,000 rows: a group of 40 rows at every tenth text, and one of 1,500.
    rows = [(i, f"text {i // 40:04d}" if i < 2500 else "one text!") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spread = lambda share: frame.join(sharding.shard_by_size(frame, 4, whole_group=share), "doc_id").groupBy("text").agg({"shard": "approx_count_distinct"}).toPandas().set_index("text").iloc[:, 0]
    usual = spread(0.05)
    assert usual.pop("one text!") >= 2 and usual.max() == 1
    assert spread(2.0).max() == 1


def test_every_telling_word_gets_a_weight():
    texts = [b" ".join(b"w%d" % (i * 10 + k) for k in range(10)) for i in range(1000)]  # 10,000 words
    model = toxicity.fit(texts * 3 + [b"calm"] * 60_000, np.array([1] * 3000 + [0] * 60_000), steps=1)
    assert len(model.features) >= 10_000


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    changes = spark.createDataFrame(
        [("example.com", "2025-01-05", "block"), ("example.com", "2025-02-01", "remove"), ("ok.example.com", "2025-01-10", "allow"), (None, "2025-01-01", "block"), ("b.org", None, "block")],
        "entry string, day string, verdict string",
    ).selectExpr("entry", "date(day) AS day", "verdict")
    captures = [
        ("http://www.Example.com/a", "2025-01-04", False), ("http://www.Example.com/a", "2025-01-05", True), ("https://u@ok.example.com:80/", "2025-01-09", True),
        ("https://ok.example.com", "2025-01-10", False), ("http://example.com?x", "2025-02-01", False), ("http://notexample.com/", "2025-01-06", False),
        (None, "2025-01-06", False), ("no url", "2025-01-06", False), ("http://example.com/", None, False),
    ]
    frame = spark.createDataFrame([(i, u, d) for i, (u, d, _) in enumerate(captures)], "page_id long, url string, day string").selectExpr("page_id", "url", "date(day) AS day")
    found = {r.page_id: r.blocked for r in url_lists.judge_captures(frame, changes).collect()}
    assert found == {i: b for i, (_, _, b) in enumerate(captures)}
