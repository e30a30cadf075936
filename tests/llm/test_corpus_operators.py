"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import (
    bpe,
    decontaminate,
    near_dedup,
    pii,
    quality,
    repeated_text,
    token_store,
    toxicity,
    url_filter,
    vector_search,
)

DOCS = "doc_id bigint, text string, spans string, score string"


def docs_of(spark, texts, first=1):
    """Documents with extra columns whose names clash with result columns."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, first)], DOCS)


def words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


def test_url_rules_fit_hosts_subdomains_and_longest_paths(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "http://x.com/de/", "http://badexample.org/es/", "http://my.spam-farm.net/",
            "http://b.org", "no scheme", None, "http://x.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = url_filter.host_path_rules(spark).unionByName(url_filter.host_word_rules(spark))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == found[8] == ("x.com", "/de/", "com/de/", "block")
    assert found[3][2:] == ("org/", "allow")
    assert found[4][2:] == (None, "block")
    assert found[5][2:] == (None, "allow")
    assert found[6] == found[7] == ("", "", None, "allow")


def test_personal_data_positions_checks_and_context(spark):
    # All personal data here is made up for the test.
    texts = ["é mail a.b@c.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112", "ip 10.0.0.256 and 10.0.0.25", "call +1 (415) 555-0199 now",
             "DE89 3704 0044 0532 0130 00", 'token = "0123456789abcdef01"', "see 0123456789abcdef01", "", None]
    rows = pii.find_personal_data(docs_of(spark, texts)).collect()
    found = [[(s.kind, (t or "")[s.start:s.end]) for s in r.spans] for r, t in zip(sorted(rows, key=lambda r: r.doc_id), texts)]
    assert found == [[("email", "a.b@c.org"), ("card", "4111 1111 1111 1111")], [("ip", "10.0.0.25")],
                     [("phone", "+1 (415) 555-0199")], [("iban", "DE89 3704 0044 0532 0130 00")], [("secret", "0123456789abcdef01")], [], [], []]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs_of(spark, texts)).where("text like '%[phone]%' or text is null").collect()}
    assert masked == {3: "call [phone] now", 8: None}


def test_luhn_and_many_matches_in_one_text(spark):
    text = "4111111111111111 x " * 300 + "4111111111111112"
    row = pii.find_personal_data(docs_of(spark, [text])).first()
    assert [s.start for s in row.spans] == [19 * i for i in range(300)]


def test_benchmark_windows_short_items_and_passes(spark, monkeypatch):
    long_item, short_item = words(20, 1), "alpha beta"
    tests = spark.createDataFrame([(7, long_item), (8, short_item), (9, ""), (10, None), (7, long_item)], "item_id bigint, text string")
    texts = [words(30, 2) + " " + long_item.upper().replace(" ", ", ") + " " + words(30, 3), "x alpha-BETA y", " ".join(long_item.split()[:12]), "", None]
    expected = {1: (80, 20, ["7"], True), 2: (4, 2, ["8"], True), 3: (12, 0, [], False), 4: (0, 0, [], False), 5: (0, 0, [], False)}
    for block in (decontaminate.BLOCK_BYTES, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = decontaminate.find_test_text(docs_of(spark, texts), tests).select(
            "doc_id", "n_words", decontaminate.hit_words().alias("hit"), "item_ids", decontaminate.contaminated().alias("bad"))
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    cut = {r.doc_id: r.text for r in decontaminate.cut_test_text(docs_of(spark, texts), tests).collect()}
    assert cut[2] == "x  y" and cut[5] is None
    assert decontaminate.drop_contaminated(docs_of(spark, texts), tests).count() == 3


def linked_groups(texts):
    """Id, set size and smallest reachable id of each text, from all pairs."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i + 1: (len(s), g + 1, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_texts_are_shuffled_only_to_meet_very_many_candidates(spark, monkeypatch):
    docs, ids = docs_of(spark, ["one", "two", "three"]).withColumnRenamed("doc_id", "id"), spark.range(2)
    monkeypatch.setattr(near_dedup, "FEW_IDS", 2)
    # More ids than Spark would send by itself.
    many = spark.range(2_000_000)
    assert near_dedup.texts_of(docs, ids).count() == near_dedup.texts_of(docs, many).where("id < 2").count()
    monkeypatch.setattr(near_dedup, "FEW_IDS", 2_000_000)
    assert "SortMergeJoin" not in near_dedup.texts_of(docs, many)._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_equal_an_exact_join(spark):
    base = words(200, 4).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:150] + ["new"] + base[151:]), " ".join(base[:90]), "a b", "A  b", "c", "", None, "  "]
    texts += [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in range(0, 200, 9)]
    rows = near_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == linked_groups(texts)
    assert near_dedup.near_duplicates(docs_of(spark, [])).count() == 0


def test_all_texts_of_a_repeated_id_count(spark):
    a, b, c = words(60, 1), words(60, 2), words(60, 3)
    rows = [(5, a), (5, b), (2, a + " end"), (9, b + " end"), (7, c), (7, c), (8, ""), (8, c + " end"), (3, None)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found if r.n_shingles} == {(2, 2, True), (5, 2, False), (9, 2, False), (7, 7, True), (8, 7, False)}
    assert len(found) == len(rows)


def test_no_link_is_lost_among_barely_similar_variants(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SIDE", 5)
    base, pick, texts = words(200, 11).split(), random.Random(12), []
    for i in range(160):
        edits = set(pick.sample(range(200), 4))
        texts.append(" ".join(f"new{i}" if k in edits else w for k, w in enumerate(base)))
    expected = linked_groups(texts)
    assert 10 < sum(kept for _, _, kept in expected.values()) < 150
    rows = near_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected


def test_packed_ids_read_one_by_one():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 49_407, 2**24, 2**32 - 1], 3_000).astype(np.uint32)
    codes, more, ranks = token_store.pack(ids)
    assert (token_store.unpack(codes, more) == ids).all()
    assert [token_store.token_at(codes, more, ranks, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_store.unpack(*token_store.pack(ids[:0])[:2])) == 0


@pytest.fixture
def tokenizer_folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


ODD_TEXTS = ["Hello world's  test\n\n  next", "", None, "<|endoftext|>x<|endoftext|>", "a" * 3_000, "naïve Übung    é \x1c\x85 日本 12345", "The the\tthe \n 'll"]


def test_bpe_equals_the_tokenizers_library(spark, tokenizer_folder):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path(tokenizer_folder)
    library, encoded = Tokenizer.from_file(path), bpe.encode(docs_of(spark, ODD_TEXTS), path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD_TEXTS, 1)}
    assert [r.text for r in bpe.decode(encoded.drop("text"), path).orderBy("doc_id").collect()] == [t or "" for t in ODD_TEXTS]


def test_texts_are_encoded_in_small_pieces(spark, monkeypatch):
    """A worker needs many times the memory of the text that it encodes at once."""
    at_once = lambda texts: (np.full(len(texts), len(texts), np.uint32), np.arange(len(texts) + 1))
    monkeypatch.setattr(bpe, "_encoder", lambda _: at_once)
    docs = spark.createDataFrame([(i, "word " * 100_000) for i in range(6)], "doc_id long, text string").coalesce(1)
    assert {tuple(r.ids) for r in bpe.encode(docs, "any").collect()} == {(2,)}


def test_token_store_reads_back_every_document(spark, tmp_path, tokenizer_folder):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path(tokenizer_folder, "word_bpe_49k.json")
    library, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(ODD_TEXTS, 1):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    token_store.write_tokens(docs_of(spark, ODD_TEXTS), str(tmp_path / "store"), path, 2)
    assert [tuple(r) for r in token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()] == expected


def repeated_bytes(texts):
    """Length, bytes removed and ranges removed of each text, from all strings of 400 bytes."""
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i:i + 400]] = seen.get(d[i:i + 400], 0) + 1
    expected = {}
    for doc, d in enumerate(data, 1):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        expected[doc] = (len(d), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if d else 0)
    return expected


def test_repeated_passages_equal_a_plain_search(spark):
    shared, exact = words(90, 5), words(66, 6) + " xyz"
    texts = [words(40, 7) + shared + words(40, 8), "é" + shared + "é", exact, "q" + exact + "r", words(100, 9), words(100, 9), "ab" * 400, "short", "", None]
    rows = repeated_text.remove_repeated(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in rows} == repeated_bytes(texts)


@pytest.mark.parametrize("texts", [[words(12_000, 20) + words(90, 21) + words(40, 22), words(90, 21)], [words(50, 23) + "ab" * 35_000, "short"]],
                         ids=["late passage", "long period"])
def test_common_passages_are_found_far_into_long_texts(spark, monkeypatch, texts):
    monkeypatch.setattr(repeated_text, "GROUP", 1)
    rows = repeated_text.remove_repeated(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in rows} == repeated_bytes(texts)


@pytest.mark.parametrize("at_once", [1, 2_000, 10**9])
def test_a_common_passage_leaves_each_task_once(monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "SORTED", at_once)
    shared = words(90, 31)
    texts = [words(30, 40 + i) + shared + words(30, 80 + i) for i in range(30)] + [words(100, 32)]
    anchors = [np.unique(repeated_text.string_anchors(np.frombuffer(t.encode(), np.uint8), repeated_text.Powers())[1]).view(np.int64).tolist() for t in texts]
    docs = pa.RecordBatch.from_pydict({"id": list(range(1, 32)), "text": texts, "wanted": anchors, "parts": [[3] * len(a) for a in anchors]})
    sent = pa.Table.from_batches(repeated_text._strings(iter([docs]))).sort_by("key")
    if at_once == 10**9:
        hashes = np.frombuffer(b"".join(h for h in sent["hashes"].to_pylist() if h), np.uint64)
        assert len(np.unique(hashes)) == len(hashes)
    gone = {i: set() for i in range(1, 32)}
    for batch in repeated_text._repeated(iter(sent.combine_chunks().to_batches())):
        for doc, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            gone[doc].update(range(start, end))
    assert {i: len(g) for i, g in gone.items()} == {i: removed for i, (_, removed, _) in repeated_bytes(texts).items()}


def test_nearest_vectors_reach_most_true_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for q in range(0, 600, 100):
        away = np.sqrt(((x - x[q])**2).sum(axis=1))
        away[q] = np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(abs(s - away[v]) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 54 and {r.query_id for r in found} == set(range(0, 600, 100))
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_few_vectors_all_get_as_many_neighbours_as_there_are(spark):
    x = np.random.default_rng(4).normal(size=(12, 8)).tolist()
    queries = spark.createDataFrame(list(enumerate(x)), "vec_id bigint, embedding array<double>")
    for copies in (0, 4):
        vectors = spark.createDataFrame([*enumerate(x), *[(0, x[0])] * copies], queries.schema)
        found = vector_search.nearest(vectors, queries, 10).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(12), 10)


def test_quality_model_tells_junk_lines_from_prose(spark):
    good = [words(40, i).capitalize() + ".\n" + words(30, i + 500) + "." for i in range(60)]
    bad = ["Fine first line.\n" + " | ".join(words(40, i).split()) for i in range(100, 160)]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    rows = quality.score_quality(docs_of(spark, good[40:] + bad[40:] + ["", None]), model).orderBy("doc_id").collect()
    assert [r.score >= quality.GOOD_FROM for r in rows[:40]] == [True] * 20 + [False] * 20
    assert rows[40].score == rows[41].score and quality.keep_good(docs_of(spark, bad[40:]), model).count() == 0
    assert 0 <= quality.fit([], []).good_share(quality.read_lines(quality.pa.array(["x"])))[0] <= 1


def test_forward_backward_equals_all_labelings():
    scores, moves = np.random.default_rng(3).normal(size=(4, 2)), np.array([[0.5, -0.3], [0.1, 0.9]])
    total, good = 0.0, np.zeros(4)
    for labels in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    assert np.allclose(quality.marginals(scores, moves, np.array([0, 4]))[0][:, 1], good / total)


def test_disguised_words_are_restored_and_scored(spark):
    # The word stands for an insult; all texts are made up for the test.
    clean = [words(30, i) for i in range(80)]
    toxic = [words(30, i) + " you clown " + words(5, i) for i in range(200, 280)]
    letters = toxicity.letter_model(docs_of(spark, [*clean, *toxic, "the clown in town has a low crown"]))
    assert toxicity.restore(["cl0wn", "c-l-o-w-n", "clooown", "clown"], letters) == ["clown"] * 4
    model = toxicity.fit(clean + toxic, [0] * 80 + [1] * 80, letters)
    scored = toxicity.score_toxicity(docs_of(spark, ["a cl0wn here", "c l o w n", words(20, 999), "", None]), model).orderBy("doc_id")
    assert [r.score >= toxicity.TOXIC_FROM for r in scored.collect()] == [True, True, False, False, False]


def test_spaced_words_are_found_beside_other_single_signs(spark):
    # The word stands for an insult; all texts are made up for the test.
    clean = [words(30, i) + " you are a " + words(5, i) for i in range(80)]
    toxic = [words(30, i) + " you are a clown " + words(5, i) for i in range(200, 280)]
    letters = toxicity.letter_model(docs_of(spark, [*clean, *toxic]))
    assert toxicity.restore(["a c l o w n", "y o u c l 0 w n"], letters) == ["a clown", "you clown"]
    model = toxicity.fit(clean + toxic, [0] * 80 + [1] * 80, letters)
    texts = ["you are a c l o w n", "y o u c l o w n", "y o u a r e", "you are a b c d e"]
    scored = toxicity.score_toxicity(docs_of(spark, texts), model).orderBy("doc_id")
    assert [r.score >= toxicity.TOXIC_FROM for r in scored.collect()] == [True, True, False, False]


def test_a_sign_is_read_by_more_than_the_letters_beside_it(spark):
    letters = toxicity.letter_model(docs_of(spark, ["stone " * 20 + "atine " * 30 + "bread", "", None]))
    assert toxicity.restore(["st*ne", "at*ne", "br#ad"], letters) == ["stone", "atine", "bread"]


def test_test_text_is_sought_in_small_pieces(spark, monkeypatch):
    """A worker needs many times the memory of the text that it scans at once."""
    docs = spark.createDataFrame([(i, "word " * 100_000) for i in range(6)], "doc_id long, text string").coalesce(1)
    at_once = lambda *_: lambda: lambda batch: [[len(batch)] * len(batch), [[]] * len(batch), [[]] * len(batch)]
    monkeypatch.setattr(decontaminate, "_scanner", at_once)
    tests = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert {r.n_words for r in decontaminate.find_test_text(docs, tests).collect()} == {2}
