"""Operators on small rows against plain Python restatements.

All texts, credentials among them, are made up for these tests.
"""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from wordloom.llm import (decontamination, language_model, near_duplicates, queries, repeated_passages, secret_scan,
                          site_quality, source_mix, toxicity, url_filter)
from wordloom.llm.automaton import compile_patterns
from wordloom.llm.components import connected_components
from wordloom.llm.labelled import with_labels

WORD = re.compile("[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(3)
VOCABULARY = ["river", "stone", "élan", "Cloud", "amber", "night", "walk", "seven", "blue", "日本", "tree", "x", "of", "and"]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


BASE = prose(200, 1)
ODD = [
    (1, BASE), (2, BASE), (3, BASE.replace("river", "brook", 1)), (4, None), (5, ""), (6, " \t\n"), (7, "one"),
    (8, "lone words"), (9, prose(300, 2)), (10, prose(40, 3) + "\n" + BASE[300:900] + "\n" + prose(30, 4)),
    (11, "same line\nsame line\n\n\nsame line"), (12, "a " * 500), (13, prose(20000, 5)), (13, prose(20000, 5)), (None, prose(30, 6)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if n % 5 == 0 else "en", "s%d" % (n % 3) if n % 4 else None, "clash") for n, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_scores_follow_counts(spark, docs):
    held = {7, 9}
    rows = language_model.score_texts(docs.selectExpr("*", "doc_id in (7, 9) as held_out")).collect()
    tokens = [(i, WORD.findall(lowered(t)) + [None]) for i, t in ODD]
    seen = Counter(w for i, ws in tokens for w in ws if i not in held)
    n, v = sum(seen.values()), len(seen)
    want = sorted((str(i), len(ws), sum(w in seen for w in ws), n,
                   round(sum(math.log10((seen[w] + .5) / (n + .5 * (v + 1))) for w in ws), 6)) for i, ws in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_interpolated_probabilities_add_up():
    table = np.zeros((language_model.BUCKETS, language_model.LEVELS, language_model.LEVELS))
    table[3, 5, 7] = 10
    assert np.allclose(language_model.learn_mixture(table, 100, 20).sum(1), 1)


def test_automaton_agrees_with_re():
    patterns = [("ab*c|d{2,3}", False), ("(x|yz)?w", True), ("[0-3]{4,}", False)]
    matches = compile_patterns(patterns).tester()
    plain = [re.compile(p.encode(), re.I if fold else 0) for p, fold in patterns]
    for letters in itertools.product("abcdwXz03", repeat=4):
        text = "".join(letters).encode()
        assert matches(text) == any(p.search(text) for p in plain), text


def test_secrets_are_placed_and_redacted(spark):
    # credentials made up for this test
    key, token = "AKIA" + "Q7" * 8, "tok" + "en: 'abcd1234efgh'"
    text = f"é日 {token}, {key} and {'0f' * 20}; secret: token: short"
    frame = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, secrets string")
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(frame).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[1]] == [("assign", token[:-1]), ("access", key), ("hex", "0f" * 20)]
    assert rows[2] == rows[3] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(frame).collect()}
    assert clean == {1: "é日 [assign]', [access] and [hex]; secret: token: short", 2: None, 3: ""}


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\\n", " "])
@pytest.mark.parametrize("head", ["", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"])
@pytest.mark.parametrize("closed", [True, False])
def test_no_key_body_is_left(newline, head, closed):
    # the key is made up for this test
    lines = ["MIIEow+/" * 8, "q7Zk/a1B" * 8, "Xy9+" * 11 + "Zg=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----"
    key = (begin + head + "\n".join(lines) + end * closed).replace("\n", newline)
    data = f"Use this: {key}\nand keep it safe.".encode()
    scanner = secret_scan.Scanner()
    assert secret_scan._redacted(data, scanner.spans(data)) == "Use this: [private_key]\nand keep it safe."
    assert secret_scan._redacted(key.encode(), scanner.spans(key.encode())) == "[private_key]"


def test_benchmark_words_match_brute_force(spark, docs):
    items = [("a", " ".join(BASE.split()[20:45])), ("b", "ONE"), ("c", None), ("d", "nowhere to be found"), ("e", prose(12, 99)),
             ("a", " ".join(BASE.split()[20:45]))]
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = split.findall(lowered(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(item)
    want = []
    for i, text in ODD:
        words, hit, ids = split.findall(lowered(text)), set(), set()
        for n, k in itertools.product({len(w) for w in windows}, range(len(words))):
            if k + n <= len(words) and tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                ids |= windows[tuple(words[k:k + n])]
        want.append((str(i), len(words), len(hit), sorted(ids)))
    assert sorted((str(r.doc_id), r.n_words, sum(h.end - h.start for h in r.hit_words), r["items"]) for r in found) == sorted(want)


@pytest.mark.parametrize("text", ["alpha", "alpha gamma", "gamma alpha"])
def test_absent_benchmark_words_match_nothing(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
    found = decontamination.find_contamination(docs, spark.createDataFrame([("a", "alpha beta")], "item_id string, text string")).first()
    assert (found.n_words, found.hit_words, found["items"]) == (len(text.split()), [], [])


def test_near_duplicates_match_brute_force(docs):
    like = near_duplicates.Likeness(shingle=3, percent=85)
    rows = near_duplicates.near_duplicate_classes(docs, like).collect()
    sets = {}
    for i, text in ODD:
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if i and sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert len(rows) == len(ODD)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_among_many_just_unlike(spark):
    # all texts share most words, so that buckets are large, but only four have a partner
    texts = [[f"w{k}" if (k + n) % 15 else f"v{n}-{k}" for k in range(120)] for n in range(160)]
    texts += [[*texts[n][:-1], "other"] for n in range(0, 160, 40)]
    like = near_duplicates.Likeness(shingle=1, percent=95, bands=4, rows=1, together=25, compared=1, slack=1)
    frame = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    sets = [set(t) for t in texts]
    alike = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 95 * len(sets[a] | sets[b])]
    assert alike == [(0, 160), (40, 161), (80, 162), (120, 163)]
    found = near_duplicates.near_duplicate_classes(frame, like).filter("doc_id != component_id").collect()
    assert sorted((r.component_id, r.doc_id) for r in found) == alike


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    assert {(r.a, r.b) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_repeated_passages_match_brute_force(docs):
    texts = [(i, (t or "").encode()) for i, t in ODD]
    starts = Counter(t[k:k + 400] for _, t in texts for k in range(len(t) - 399))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if starts[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        want.append((str(i), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest(), int(gone.sum())))
    found = repeated_passages.find_repeats(docs).collect()
    assert sorted((str(r.doc_id), hashlib.sha256(r.kept).hexdigest(), sum(s.end - s.start for s in r.repeats)) for r in found) == sorted(want)


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.net/en/1", "https://example.net/de/1", "http://fr.org/fr/1", "http://notnet/x", None, "no host",
            "http://example.com/de/2?q", "http://x.net", "http://x.example.com/de/3#a"]
    bad = [f"http://mixed.test/spam/{n}" for n in range(40)]
    good = [f"http://mixed.test/news/{n}" for n in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls + bad + good)), "page_id long, url string")
    labels = spark.createDataFrame([(len(urls) + n, int(n < 40)) for n in range(0, 80, 2)], "page_id long, unwanted int")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, labels).collect()}
    assert [rows[n].rule for n in range(len(urls))] == [
        "example.net/en/", "net/", "org/fr/", None, None, None, "example.com/de/", None, "example.com/de/"]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[6].path) == ("a.example.net", "/en/1", "", "/de/2")
    assert {rows[len(urls) + n].verdict for n in range(40)} == {"block"}
    assert {rows[len(urls) + 40 + n].verdict for n in range(40)} == {"allow"}


def test_small_and_deep_sections_of_a_host_are_told_apart(spark):
    # of 1,000 pages, 40 in a section of their own and 40 five levels down are unwanted
    small, deep = [f"http://big.test/pit/{n}" for n in range(40)], [f"http://big.test/a/b/c{n % 9}/d/pit/{n}" for n in range(40)]
    good = [f"http://big.test/a/b/c{n % 9}/d/fine/{n}" for n in range(460)] + [f"http://big.test/s{n % 30}/{n}" for n in range(460)]
    pages = spark.createDataFrame(list(enumerate(small + deep + good)), "page_id long, url string")
    labels = spark.createDataFrame([(n, int(n < 80)) for n in range(0, 1000, 2)], "page_id long, unwanted int")
    blocked = {r.page_id for r in url_filter.judge_urls(pages, labels).collect() if r.verdict == "block"}
    assert blocked == set(range(80))


def test_urls_of_empty_tables(spark):
    pages, labels = spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "page_id long, unwanted int")
    assert url_filter.judge_urls(pages, labels).count() == 0
    assert [r.verdict for r in url_filter.judge_urls(spark.createDataFrame([(1, "http://a.test/x")], pages.schema), labels).collect()] == ["allow"]


def test_toxicity_on_held_out_documents(spark):
    # made-up insults stand in for toxic words
    rows = [(n, prose(60, n) + (" you snarf " if n % 4 == 0 else " ") + prose(60, n + 5000), int(n % 4 == 0)) for n in range(600)]
    frame = spark.createDataFrame(rows + [(9999, None, 0), (9998, "", 0)], "doc_id long, text string, label int")
    network = toxicity.train_network(frame.filter("doc_id % 3 != 1"))
    scored = toxicity.score_toxicity(frame, network).filter("doc_id % 3 = 1 or doc_id > 9000").collect()
    assert len(scored) >= 200 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.7) == r.label for r in scored) >= 0.97 * len(scored)


def test_toxicity_is_learned_from_the_whole_sample(spark, tmp_path, monkeypatch):
    frame = spark.createDataFrame([(n, prose(30, n), "en", int(n % 4 == 0)) for n in range(90)], "doc_id long, text string, lang string, toxic int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    frame.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    train, seen = toxicity.train_network, []
    monkeypatch.setattr(toxicity, "train_network", lambda labelled: seen.append(labelled.count()) or train(labelled))
    scored = queries.score_document_toxicity(spark, str(tmp_path))
    assert seen[-1] == scored.filter("not held_out").count()


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # made-up insults; the second stands in one document only, of one shard
    rows = [(n, prose(60, n) + (" you snarf " if n % 4 == 0 else " ") + prose(60, n + 5000), int(n % 4 == 0)) for n in range(600)]
    rows.append((601, "grumpkin " * 3 + prose(20, 7), 1))
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    settings = toxicity.Settings(shard_bytes=100_000)
    network = toxicity.train_network(frame, settings)
    began = toxicity.PhraseNetwork(settings)
    once = toxicity.word_buckets(toxicity.tb.texts_of(toxicity.pa.array(["grumpkin"])), settings.buckets)[0][0]
    assert (network.embeddings[once] != began.embeddings[once]).any()
    scored = toxicity.score_toxicity(frame, network).collect()
    assert sum((r.score >= 0.7) == r.label for r in scored) >= 0.97 * len(scored)


def test_site_classifier_reads_every_labelled_document(spark):
    frame = spark.createDataFrame([(n, "made up, 12!" if n % 3 else "made up") for n in range(12000)], "doc_id long, text string")
    found = with_labels(frame, frame.selectExpr("doc_id", "int(doc_id % 3 = 0) as label"))
    assert found.count() == 12000
    weights = site_quality.train_classifier(found)
    x = site_quality.text_makeup(site_quality.tb.texts_of(site_quality.pa.array(["made up", "made up, 12!"])))
    assert (x @ weights > 0).tolist() == [True, False]


def test_mix_comes_near_its_targets(spark, docs):
    rows = [(n, prose(int(RNG.integers(1, 80)), n), "abc"[min(n % 7, 2)]) for n in range(700)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.describe_mix(frame).collect()
    source = {i: s for i, _, s in rows}
    for name in "abc":
        mine = [r for r in mix if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 80
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in mine)
    taken = Counter(r.doc_id for r in source_mix.mix_sources(frame).collect())
    assert all(taken[r.doc_id] * r.size == r.taken for r in mix)
    assert source_mix.describe_mix(docs).count() == len(ODD)


def test_quotas_are_split_exactly():
    quotas = np.array([7, 0, 13, 100])
    parts = source_mix.split_quotas(quotas, 5, np.random.default_rng(0))
    assert parts.shape == (5, 4) and (parts.sum(0) == quotas).all() and parts.sum(1).max() - parts.sum(1).min() <= 2


def test_sparse_sites_lean_on_the_whole(spark, docs):
    good, junk = prose(80, 1), "### | $$$ " * 30
    rows = [(n, junk if n % 2 else good, "bad" if n % 2 else "good", "en") for n in range(200)] + [(500, good, "new", "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    weights = site_quality.train_classifier(frame.selectExpr("text", "int(doc_id % 2 = 0) as label"))
    places = spark.createDataFrame([], "doc_id long, host string, section string")
    found = {r.doc_id: r for r in site_quality.judge_by_site(frame, weights, places).collect()}
    assert found[0].kept and not found[1].kept and found[500].kept
    assert found[1].site_quality < found[500].site_quality <= found[0].site_quality
    assert site_quality.judge_by_site(docs, weights, places).count() == len(ODD)


@pytest.mark.parametrize("run", [
    language_model.score_texts, secret_scan.find_secrets, repeated_passages.find_repeats,
    near_duplicates.near_duplicate_classes, source_mix.describe_mix, source_mix.mix_sources])
def test_empty_tables(spark, run):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, held_out boolean")
    assert run(empty).count() == 0
