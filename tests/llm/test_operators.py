"""Operators on small rows made for the tests, against brute force, exact round trips and held-out texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from newsframe.llm import licenses, mixing, near_duplicates, neighbours, packing, quality, secrets, warc, wrappers
from newsframe.llm.components import connected_components

DOC = "doc_id bigint, text string, lang string, source string, size string, spans string, label int"
PAGE = "page_id bigint, url string, html string, label int"
#: NULLs in every column, empty and blank texts, repeated rows, and names that operators add themselves.
ODD = [(1, None, None, None, "x", "y", 1), (2, "", "en", "a", None, None, None), (3, " \n\t", "en", "a", "x", "y", 2), (4, "one", "en", None, "x", "y", 2),
       (5, "same text here", "en", "a", "x", "y", 3), (5, "same text here", "en", "a", "x", "y", 3), (6, "same text here", "en", "a", "x", "y", 3),
       (7, "word " * 30_000, "en", "a", "x", "y", 3)]


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def words(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_statistics_equal_a_direct_count(spark):
    texts = ["a b c a b c\nx\nx\n\nx | y", "a a a a a", "α β γ # α β γ #", "one two", "\r\x0b q"]
    for row in quality.text_statistics(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id])
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.n_dup_lines == (1 if row.id == 0 else 0)


def test_outliers_go_and_clean_texts_stay(spark):
    rows = [(i, " ".join(words(i, 120)), "en", "a") for i in range(120)] + [(500 + i, " | ".join(words(i, 120)), "en", "a") for i in range(6)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == set(range(120))


def test_near_copies_meet_and_others_stay_apart(spark):
    rows, group = [], {}
    for g in range(25):
        base = words(g, 150)
        for copy in range(4):
            text = list(base)
            for at in random.Random(copy).sample(range(150), copy):
                text[at] = f"new{g}-{copy}"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(text)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 4 * g for i, g in group.items()}


def test_near_copies_meet_in_a_bucket_of_many_other_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 30)
    passage = words(1, 140)
    texts = [" ".join(passage + words(100 + g, 40)) for g in range(40)]
    rows = [(2 * g + copy, text + " end" * copy) for g, text in enumerate(texts) for copy in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(docs, tables=1, picked=1).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {found.get(i, i) for i in range(21)} == {0} and {found[i] for i in range(101, 130)} == {100} and found[201] == 200


def test_secrets_behind_names_and_by_format(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    lone = key()  # invented keys
    rows = [(i, f'text api_key = "{key()}" internationalization-committee more') for i in range(200)] + [(900, f"é see {lone} there"), (901, "a counterrevolutionaries word")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan_secrets(docs).collect()}
    assert all([s[0] for s in found[i]] == ["assign"] for i in range(200))
    assert found[900] == [("format", 6, 46)] and found[901] == []
    clean = {r.doc_id: r.text for r in secrets.scan_secrets(docs, redact=True).collect()}
    assert clean[900] == "é see <format> there"


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 37), "en" if i % 3 else "de", "ab"[i % 2] if i % 10 else None) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).toPandas()
    mixed["taken"] = mixed["size"] * mixed.copies
    totals = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert totals.target.sum() == pytest.approx(mixed["size"].sum())
    assert (abs(totals.taken - totals.target) <= 37).all() and mixed.copies.max() <= 3
    assert totals.target[totals.index.isna()].item() == 3 * totals["size"][totals.index.isna()].item()


def test_plans_use_every_piece_once():
    rng = random.Random(8)
    for _ in range(50):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(30)}
        used = Counter()
        for lengths, times in packing.plan_sequences(counts, 64):
            assert sum(lengths) <= 64
            for length in lengths:
                used[length] += times
        assert used == counts


def test_training_sequences_hold_the_tokens_of_all_texts(spark, ranks):
    from newsframe.llm.tokens import TokenIds

    texts = {1: "a few words", 2: None, 3: " ".join(words(1, 3000))}
    packed = corpus_pipeline.packing(spark, spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), "").collect()
    tokens = TokenIds(ranks)
    for i, text in texts.items():
        ids = [x for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece) for x in r.ids]
        assert ids == [*np.frombuffer(tokens.encode(text or ""), np.int32).tolist(), packing.END_ID]


def test_cached_tokens_equal_whole_text_tokens(ranks):
    import pyarrow as pa

    from newsframe.llm.tokens import TokenIds

    texts = ["", " ", "a  b", " a\n b ", "it's  1234 \n\n x", "é  ü  z", "<|endoftext|> ok", "tab\t \tend ", None, "x" * 5000]
    tokens = TokenIds(ranks)
    assert tokens.encode_all(pa.array(texts)) == [tokens.encode(t or "") for t in texts]


def test_nearest_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    v[50:90] = v[50]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    recall = []
    for q, own in found.groupby("query_id"):
        scores = (v * v[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        own = own.sort_values("rank")
        assert np.allclose(own.score, scores[own.vec_id], atol=1e-12, rtol=0)
        recall.append(len({*best} & {*own.vec_id}) / 10)
    assert len(recall) == 30 and np.mean(recall) >= 0.9
    few = neighbours.nearest(table.where("vec_id < 4"), table.where("vec_id = 0"), k=10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert neighbours.nearest(table.where("vec_id > 1000"), table).where("vec_id < 1004").count() == 0


@pytest.mark.parametrize("spread", [0.0, 1.0], ids=["one long", "log-normal"])
def test_nearest_are_found_among_vectors_of_uneven_length(spark, spread):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(4000, 64))
    v *= np.exp(spread * rng.normal(size=(4000, 1))) / np.linalg.norm(v, axis=1, keepdims=True)
    v[7] *= 10
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    scores = v @ v.T
    np.fill_diagonal(scores, -np.inf)
    recall = [len(own & {*np.argsort(-scores[q])[:20]}) / 20 for q, own in found.items()]
    assert len(recall) == 80 and np.mean(recall) >= 0.95


def test_archives_return_what_was_written(spark, tmp_path):
    big = "<p>ü" * 500
    rows = [(1, "http://a/ b", big, 0), (2, None, big, 0), (3, "u", None, 0), (4, "u", "small", 0), (5, "u", "small", 0), (9, "u", big, 0)]
    written = warc.write_archives(spark.createDataFrame(rows, PAGE), str(tmp_path / "arc"))
    found = {int(r.record_id): r for r in warc.read_archives(spark, written).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", "9"), 2: ("revisit", "9"), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)}
    assert all(found[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() and found[i].payload_bytes == len((h or "").encode()) for i, _, h, _ in rows)
    assert found[9].html == big and found[4].html == "small"


def test_damaged_archives_are_refused(tmp_path):
    import io

    member = warc._member({"id": "1", "url": "u", "html": "x" * 50, "digest": "00" * 20, "bytes": 50, "original": None}, warc.DATE)
    assert len(list(warc.records(io.BytesIO(member * 3)))) == 3
    with pytest.raises(warc.DamagedArchive):
        list(warc.records(io.BytesIO(member[:-20])))


def test_articles_without_what_surrounds_them(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><div id="content"><h1>Head {0}</h1>'
            '<p>First &amp; <b>bold</b>\n text {0}<br>more {0}</p><p>Follow us</p>{1}<div class="comments"><p>Nice {0}</p></div></div><aside>Ads {0}</aside><footer>f</footer></body></html>')
    rows = [(i, f"http://h.example/{i}", page.format(i, "<form><p>mail</p></form>" * (i % 2)), 0) for i in range(12)] + [(50, None, None, 0), (51, "x", "<div>" * 3000 + "deep", 0)]
    found = {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, PAGE)).collect()}
    assert all(found[i].startswith(f"Head {i}\nFirst & bold text {i}\nmore {i}") and "Nice" not in found[i] and "mail" not in found[i] for i in range(12))
    assert found[50] == "" and found[51] == "deep"


def test_names_that_only_mention_other_parts_keep_the_article(spark):
    body = '<html class="no-menu"><head><title>t</title></head><body class="{2}"><nav>Home</nav><{0} class="{1}"><p>Text {3}</p><div class="site-comments">Nice</div></{0}></body></html>'
    kinds = [("div", "text", "has-sidebar"), ("article", "post comments-open", ""), ("main", "search", "modal"), ("div", "with-sidebar", ""), ("div", "noAds", "comments")]
    rows = [(10 * k + i, f"http://h{k}.example/{i}", body.format(*kind, i), 0) for k, kind in enumerate(kinds) for i in range(6)]
    found = {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {i: f"Text {i % 10}" for i, *_ in rows}


def test_licences_are_found_and_inherited(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.py", "code"), ("p/a/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("p/y.py", "some code\n# Licensed under CC BY-NC 4.0.\nmore"), ("q/z.py", "of the and is"), ("p/w.py", None)]
    found = {r.path: (r.license, r.found_in, r.inherited) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"p/LICENSE": ("MIT", "p/LICENSE", False), "p/a/b/x.py": ("Apache-2.0", "p/a/LICENSE", True), "p/a/LICENSE": ("Apache-2.0", "p/a/LICENSE", False),
                     "p/y.py": ("CC-BY-NC-4.0", "p/y.py", False), "q/z.py": (None, None, False), "p/w.py": ("MIT", "p/LICENSE", True)}
