"""Spelling variants, shards and resampling against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from farebox.llm import resampling, sharding, spelling

DOCS = "doc_id bigint, text string, source string, shard string, word string, score string"


def docs_of(spark, texts, sources=None):
    """Documents with extra columns whose names clash with result columns."""
    return spark.createDataFrame([(i, t, (sources or ["a"] * len(texts))[i], "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(texts, length, count, ratio):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in n.items() if len(w) >= length and c >= count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("list_words", [20_000, 7])
def test_spelling_variants_equal_a_comparison_of_all_pairs(spark, list_words):
    pick = random.Random(3)
    words = ["".join(pick.choices("abÉé×", k=pick.randint(2, 6))) for _ in range(250)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(250)], k=60)) + "Ωab1ab" for _ in range(60)] + ["", None, "ab" * 20_000, "1 2"]
    found = spelling.spelling_variants(docs_of(spark, texts), least_length=2, least_count=2, ratio=2, list_words=list_words)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_variants(texts, 2, 2, 2) and len(rows) == len(set(rows))
    assert sum(r[1] is not None and r[2] != r[1] for r in rows) > 3  # chains of more than one step


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(docs_of(spark, []).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs_of(spark, ["a"]), ratio=1)


def test_every_shard_has_the_mixture_of_the_whole(spark):
    pick = random.Random(5)
    sources = pick.choices(["big", "small", None], [30, 9, 3], k=997) + [f"once {i}" for i in range(200)]
    docs = docs_of(spark, [str(i) for i in range(len(sources))], sources)
    docs = docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 5"))
    rows = sharding.assign_shards(docs, 16).collect()
    assert rows[0].asDict().keys() == set(docs.columns) | {"slot"} and len(rows) == len(sources) + 2
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots) and len({len(s) for s in slots.values()}) <= 2
    for source in ("big", "small", None):
        counts = Counter(r.shard for r in rows if r.source == source)
        assert max(counts.values()) - min(counts[s] for s in range(16)) <= 2
    alone = Counter(r.shard for r in rows if (r.source or "").startswith("once"))
    assert min(alone[s] for s in range(16)) > 0
    again = sharding.assign_shards(docs.repartition(7), 16).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in again) == sorted((r.doc_id, r.shard, r.slot) for r in rows)


def test_shards_are_written_in_order_and_may_be_empty(spark, tmp_path):
    sharding.write_shards(sharding.assign_shards(docs_of(spark, ["a", None, "c"]), 5), f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(r.doc_id for r in stored.collect()) == [0, 1, 2]
    assert stored.select("shard").distinct().count() == 3
    assert sharding.assign_shards(docs_of(spark, []).limit(0), 4).count() == 0


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_a_plain_version(spark):
    pick = random.Random(9)
    words = ["Alpha", "beta", "γάμμα", "x" * 300, "1", "delta9", "é" * 700, "Eps"]
    texts = [" , ".join(pick.choices(words, k=pick.choice([0, 3, 25, 40]))) for _ in range(300)] + [None, "", words[3]]
    target = ["alpha beta alpha beta", None, "delta9 delta9"]
    counted = [runs(t) for t in texts]
    ours, theirs = Counter(b for _, f in counted for b in f), Counter(b for t in target for b in runs(t)[1])
    total, wanted = sum(ours.values()), sum(theirs.values())
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (total + 10_000) / ((ours[b] + 1) * (wanted + 10_000))))
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    rows = [(i, len(f), w := sum(map(gain, f)), w + noise(i)) for i, (_, f) in enumerate(counted)]
    able = sorted((r for r, (n, _) in zip(rows, counted) if n >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:30 * len(able) // 100], 1)}
    found = resampling.resample(docs_of(spark, texts), docs_of(spark, target), share=30)
    assert sorted(tuple(r) for r in found.collect()) == [(*r, rank.get(r[0])) for r in rows] and len(rank) > 30


def test_ties_go_by_id_and_repeated_rows_are_drawn_each(spark, monkeypatch):
    monkeypatch.setattr(resampling, "gumbel_noise", lambda doc_id, seed: resampling.F.col(doc_id) * 0)
    docs = spark.createDataFrame([(i // 2, "same words " * 10) for i in range(-40, 60)], "doc_id bigint, text string")
    drawn = resampling.resample(docs, docs.limit(0), share=5).where("rank is not null").orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in drawn] == [(1, -20), (2, -20), (3, -19), (4, -19), (5, -18)]
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0


def test_kth_largest_by_counting(spark):
    values = [random.Random(1).choice([-2**63, 2**63 - 1, 0, 5, 5, 7, -3]) for _ in range(40)]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [resampling.kth_largest(rows, resampling.F.col("v"), k) for k in (1, 13, 40)] == [sorted(values, reverse=True)[k - 1] for k in (1, 13, 40)]
