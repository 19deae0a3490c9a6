"""The ready-made jobs and the pipeline on small folders. All texts are made up."""

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wordloom.llm import queries, repeated_passages

WORDS = ["river", "stone", "cloud", "amber", "night", "walk", "seven", "blue", "tree", "of", "and", "lantern", "harbour", "quiet"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def rows_of(texts):
    return [(n, text, "en", "only", len(text or "")) for n, text in enumerate(texts)]


def test_repeated_passages_go_and_other_texts_stay(spark):
    passage = prose(80, 900)
    shared = [f"{prose(60, n)} {passage} {prose(60, n + 500)}" for n in range(40)]
    alone = [prose(200, n + 2000) for n in range(60)]
    found = repeated_passages.find_repeats(spark.createDataFrame(rows_of(shared + alone), SCHEMA)).collect()
    removed = {r.doc_id: sum(s.end - s.start for s in r.repeats) for r in found}
    assert all(removed[n] >= len(passage) for n in range(40)) and not any(removed[n] for n in range(40, 100))
    assert all(passage.encode() not in r.kept for r in found)


def test_pipeline_keeps_good_documents_once_and_clean(spark, tmp_path):
    good = [prose(120, n) for n in range(300)]
    question = prose(15, 7777)
    credential = "pass" + "word = hunter2hunter2"  # made up
    texts = [*good, good[5], good[6] + " blue", "### $$$ " * 60, f"{prose(80, 1)} {question} {prose(80, 2)}", f"{prose(100, 5003)} {credential}", None, ""]
    write(spark, tmp_path, "documents", [*rows_of(texts), (0, good[0], "en", "only", len(good[0]))], SCHEMA)
    write(spark, tmp_path, "benchmark", [("q", question), (None, None)], "item_id string, text string")
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.text for r in mix}
    assert len(kept) >= 290 and not set(kept) & {300, 301, 302, 303, 305, 306}
    assert credential not in kept[304] and kept[304].startswith(prose(100, 5003))
    assert all(kept[n] == good[n] for n in kept if n < 300)


def test_pipeline_of_no_documents(spark, tmp_path):
    write(spark, tmp_path, "documents", [], SCHEMA)
    write(spark, tmp_path, "benchmark", [], "item_id string, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.fixture(scope="module")
def stored():
    """The folder of given tables with ``documents`` and what they hold."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_jobs_match_plain_restatements(spark, stored):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{stored}/documents.parquet").select("doc_id", "text").collect()]
    word = re.compile("[^\x20\x09-\x0D]+")

    tokens = {i: [*word.findall(lowered(t)), None] for i, t in docs}
    held = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    seen = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    n, v = sum(seen.values()), len(seen)
    base = {i: sum(math.log10((seen[w] + .5) / (n + .5 * (v + 1))) for w in ws) for i, ws in tokens.items()}
    for r in queries.score_documents(spark, stored).collect():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(tokens[r.doc_id]), sum(w in seen for w in tokens[r.doc_id]), n)
        assert r.base_score == pytest.approx(base[r.doc_id])

    kinds = [("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    secrets = {i: sorted((m.start(), k, name, m.end()) for k, (name, rule, group, least) in enumerate(kinds)
                         for m in rule.finditer(t) if len(m[group]) >= least) for i, t in docs}
    for r in queries.scan_documents_for_secrets(spark, stored).collect():
        found = secrets[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[2] == name for s in found) for name, *_ in kinds]
        assert r.base_sha256 == sha(",".join(f"{name}:{start}:{end}" for start, _, name, end in found))

    sets = {}
    for i, ws in tokens.items():
        ws = ws[:-1]
        sets[i] = {tuple(ws[k:k + 3]) for k in range(max(1, len(ws) - 2))} if ws else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(i for i in sets if sets[i]), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.group_near_duplicates(spark, stored).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}

    bodies = {i: t.encode() for i, t in docs}
    starts = Counter(hash(t[k:k + 400]) for t in bodies.values() for k in range(len(t) - 399))
    for r in queries.remove_repeated_passages(spark, stored).collect():
        text = bodies[r.doc_id]
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 399):
            if starts[hash(text[k:k + 400])] > 1:
                gone[k + 1:k + 401] = True
        rest = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), np.count_nonzero(np.diff(gone.astype(int)) == 1))
        assert r.kept_sha256 == hashlib.sha256(rest).hexdigest()

    sizes = {i: len(ws) - 1 for i, ws in tokens.items()}
    for r in queries.mix_document_sources(spark, stored).collect():
        assert r.size == sizes[r.doc_id] and r.taken <= 3 * r.size and r.target <= 3 * r.source_size
