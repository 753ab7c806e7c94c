"""Corpus operators against plain counterparts, on small rows made up for the test, odd ones among them."""

import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (bpe, decontamination, extraction, fingerprints, language, language_model, near_duplicates,
                          passages, tokens, toxicity, warc)

ODD = [None, "", " \n", "a", "!?", "é" * 300, "don't <|endoftext|> stop", "日本語 テキスト", "x " * 5000, "x " * 5000]


def _words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, Score string, _id int")


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, _words(400, 1), "It's 12,5 ½  \t\n end "]
    rows = bpe.decode(bpe.encode(_docs(spark, texts), path), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(rows, texts):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")


def test_ids_of_a_batch_are_decoded_list_by_list(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([(0, [40, 41]), (1, None), (2, [])], "doc_id long, token_ids array<int>")
    own = bpe.codec(path)
    found = {r.doc_id: r.decoded for r in bpe.decode(rows.coalesce(1), path).collect()}
    assert found == {0: own.decode(np.array([40, 41], "<u4").tobytes()), 1: "", 2: ""}


def test_fingerprints_share_hashes_of_shared_passages(spark):
    shared = _words(12, 2)
    texts = [*ODD, f"{_words(60, 3)} {shared} {_words(9, 4)}", f"{shared} {_words(70, 5)}"]
    rows = _docs(spark, texts).select("doc_id", fingerprints.winnow(F.col("text")).alias("f")).orderBy("doc_id").collect()
    prints = [{x["hash"] for x in r.f} for r in rows]
    assert prints[-1] & prints[-2] and prints[8] == prints[9] and not prints[0] and not prints[1]


def test_windows_equal_those_found_one_by_one():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n, least = int(rng.integers(1, 40)), int(rng.integers(2, 6))
        h, t = rng.permutation(1000)[:n].astype(np.uint64), np.sort(rng.integers(0, 3, n))
        expected = []
        for c in range(n):
            a, b = c, c + 1
            while a and t[a - 1] == t[c] and h[a - 1] > h[c]:
                a -= 1
            while b < n and t[b] == t[c] and h[b] > h[c]:
                b += 1
            if b - a >= least:
                expected.append((c, a, b))
        assert [tuple(map(int, x)) for x in zip(*passages._windows(h, t, least))] == expected


def test_repeated_passage_is_found_and_cut(spark):
    shared = _words(80, 6)
    docs = _docs(spark, [f"{_words(90, 7)} {shared}", f"{_words(50, 8)} {shared} {_words(50, 9)}", _words(200, 10), None, ""])
    found = passages.find(docs)
    assert [(r.doc_id, r.first_doc_id) for r in found.collect()] == [(1, 0)]
    left = {r.doc_id: r.text for r in passages.remove(docs, found).collect()}
    assert len(left) == 5 and shared not in left[1] and left[1].startswith(_words(50, 8)) and shared in left[0]


def test_passage_around_a_frequent_line_is_found(spark):
    line = _words(38, 11)
    texts = [f"{_words(60, 3000 + i)} {line} {_words(60, 4000 + i)}" for i in range(100)]
    for i in range(40):
        passage = f"{_words(6, 5000 + i)} {line} {_words(6, 6000 + i)}"
        texts += [f"{_words(60, 7000 + 2 * i + j)} {passage} {_words(60, 8000 + 2 * i + j)}" for j in (0, 1)]
    found = {(r.doc_id, r.first_doc_id) for r in passages.find(_docs(spark, texts)).collect()}
    assert found == {(101 + 2 * i, 100 + 2 * i) for i in range(40)}


def test_many_near_copies_are_linked_a_few_times_each(spark):
    base, texts = _words(150, 21).split(), []
    for i in range(120):
        words, rng = list(base), random.Random(i)
        for at in rng.sample(range(150), 4):
            words[at] = _words(1, rng.random())
        texts.append(" ".join(words))
    found = passages.find(_docs(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(range(1, 120)) and len(found) < 120 * 8


def test_pairs_get_the_text_of_a_frequent_first_document_once(spark):
    docs = _docs(spark, [f"text {i}" for i in range(40)]).select("doc_id", "text")
    ids = [r.doc_id for r in docs.orderBy("doc_id").collect()]
    pairs = spark.createDataFrame([(i, ids[0]) for i in ids[1:]] + [(ids[5], ids[4])], docs.select("doc_id", F.col("doc_id").alias("first_doc_id")).schema)
    found = passages._with_first(pairs, docs, most=4)
    text = {r.doc_id: r.text for r in docs.collect()}
    assert sorted((r.doc_id, r.first_doc_id, r.first_text) for r in found.collect()) == sorted(
        (r.doc_id, r.first_doc_id, text[r.first_doc_id]) for r in pairs.collect())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [_words(150, s) for s in range(8)]
    texts = [*base, None, "", base[0]]
    for text in base[:5] * 3:
        words = text.split()
        for _ in range(rng.choice([1, 2, 12])):
            words[rng.randrange(len(words))] = _words(1, rng.random())
        texts.append(" ".join(words))
    found = {r.doc_id: r.group_id for r in near_duplicates.find(_docs(spark, texts)).collect()}
    sets = [set(tokens.shingles(tokens.words(pa.array([t], pa.string())))[0].tolist()) for t in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            alike = len(a & b) / max(len(a | b), 1)
            if alike >= 0.85:
                assert found[i] == found[j]
            if alike < 0.3 and a and b:
                assert found[i] != found[j]
    assert near_duplicates.find(_docs(spark, [None]).limit(0)).count() == 0


def test_near_duplicates_among_texts_with_much_in_common(spark):
    common, texts = _words(250, 1), []
    for i in range(150):
        shared = _words(32, 100 + i)
        texts += [f"{common} {shared} {_words(15, 1000 + 2 * i + j)}" for j in (0, 1)]
    found = {r.doc_id: r.group_id for r in near_duplicates.find(_docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(300)}


def test_benchmark_items_are_found(spark):
    items = [(i, _words(30, 100 + i)) for i in range(5)]
    bench = spark.createDataFrame([*items, (9, None)], "item_id long, text string")
    texts = [f"{_words(100, 1)} {items[2][1]} {_words(40, 2)}", _words(300, 3), None, "", items[4][1]]
    found = decontamination.leaks(_docs(spark, texts), bench).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r.leaked] for r in found] == [[2], [], [], [], [4]]


def test_benchmark_item_in_a_third_of_the_documents_is_found(spark):
    bench = spark.createDataFrame([(i, _words(30, 100 + i)) for i in range(5)], "item_id long, text string")
    texts = [f"{_words(60, 2000 + i)} {_words(30, 102) if i % 3 == 0 else ''} {_words(60, 1000 + i)}" for i in range(450)]
    found = decontamination.leaks(_docs(spark, texts), bench).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r.leaked] for r in found] == [[] if i % 3 else [2] for i in range(450)]


def test_short_benchmark_items_beside_long_ones_are_found(spark):
    items = [(i, _words(300 if i < 10 else 15, 100 + i)) for i in range(60)]
    # Other texts use the long items' words in another order, so that passages hold many words of the benchmark.
    pool = " ".join(text for i, text in items if i < 10).split()
    rng = random.Random(1)
    texts = [" ".join([*rng.choices(pool, k=300), items[i][1], *rng.choices(pool, k=300)]) for i in range(10, 60)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(_docs(spark, texts), bench).orderBy("doc_id").collect()
    assert [[x["item_id"] for x in r.leaked] for r in found] == [[i] for i in range(10, 60)]


def test_short_runs_are_summed_like_one_by_one():
    rng = np.random.default_rng(3)
    rows, run = rng.normal(size=(50, 4)), np.sort(rng.integers(0, 40, 200))
    place, firsts = rng.integers(0, 50, 200), np.flatnonzero(np.diff(run, prepend=-1))
    expected = [rows[place[run == r]].sum(0) for r in np.unique(run)]
    assert np.allclose(decontamination._sums(rows, place, firsts), expected)


def test_centroids_of_many_texts_are_fitted_in_little_memory():
    texts = pd.DataFrame({"text": [_words(60, i) for i in range(1500)], "lang": "x"})
    fit = language._cluster(4, np.ones(language.DIMENSIONS, np.float32))
    tracemalloc.start()
    found = fit(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # All vectors side by side would take 49 MB, and as much again while they are put together.
    assert len(found) == 4 and most < 30e6


def test_languages_and_rejection(spark):
    english = ["the cat sat on the mat with the other cat", "this is the house that they built there"] * 5
    german = ["der hund und die katze sind nicht im haus", "das ist ein schönes haus und ich mag es nicht"] * 5
    rows = [(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "de"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    found = language.identify(_docs(spark, ["the cat is in that house", "die katze ist nicht da", "12 !", None, "Привет как дела"]), model)
    rows = found.orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["en", "de", "und", "und"]
    assert [r.rejected for r in rows] == [False, False, True, True, True]


def test_language_of_repeated_texts_is_learned(spark):
    english = "the cat sat on the mat with the other cat"
    for rows in ([(english, "en")] * 5000, [(english, "en")] * 5000 + [("der hund und die katze sind nicht im haus", "de")]):
        model = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_per_language=2)
        assert model.languages[-1] == "en" and len(set(model.languages)) == len({lang for _, lang in rows})


def test_misspelt_lexicon_words(spark):
    automaton = toxicity.Automaton(["idiot", "scum", "trash*"])
    found = automaton.match(tokens.words(pa.array(["Idiot idot idiiot ideot ideat scum scam trashy"])))
    assert found.tolist() == [2, 1, 1, 1, 0, 2, 0, 2]


def test_misspelt_words_of_a_learned_lexicon(spark):
    # Insults and their misspellings are made up for the test.
    insults = ["idiot", "idiot", "idiot", "idiiot", "idoit idiot", "idiat"]
    texts = [f"{_words(20, i)} {insults[i // 2 % 6] if i % 2 else ''} {_words(20, 500 + i)}" for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.train(_docs(spark, texts), labels)
    clean, misspelt = toxicity.score(_docs(spark, [_words(40, 900), f"{_words(40, 900)} idot"]), model).orderBy("doc_id").collect()
    assert clean.score < 0.5 < misspelt.score


def test_model_counts_and_scores(spark, scratch_dir):
    texts = ["A b a B c", "a b", None, "", "zz\x0bb"]
    model = language_model.train(_docs(spark, texts[:4]), f"{scratch_dir}/model")
    assert (model.tokens, model.words) == (11, 4)
    rows = language_model.score(_docs(spark, texts), model).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known) for r in rows] == [(6, 6), (3, 3), (1, 1), (1, 1), (3, 2)]
    assert rows[1].score > rows[1].base_score == pytest.approx(np.log10([3.1 / 11.5, 3.1 / 11.5, 4.1 / 11.5]).sum())


def test_model_learns_pairs_seen_once(spark, scratch_dir):
    model = language_model.train(_docs(spark, ["u v w x"]), f"{scratch_dir}/once")
    seen, turned = language_model.score(_docs(spark, ["u v w x", "x w v u"]), model).orderBy("doc_id").collect()
    assert seen.base_score == pytest.approx(turned.base_score) and seen.score > turned.score + 0.5


def test_article_text_without_the_rest(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use it</div>"
            "<article><h1>A &amp; B {0}</h1><p>First  <b>part</b>\n{0}<p>Second {0}</article>"
            "<div id=comments><p>Nice</div><footer>Bye</footer></body></html>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(4)] + [(8, None, None), (9, "http://o.example", "")]
    found = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"A & B {i}\nFirst part {i}\nSecond {i}" for i in range(4)] + ["", ""]


def test_article_text_in_mixed_layouts(spark):
    plain = "<body class='has-sidebar'><div class=top>Our city</div><main class='content with-ads'><h1>Title {0}</h1><p>{1}</main>"
    nested = plain.replace("<p>{1}", "<p>Intro {0}<div class=story><p>{1}</div>")
    pages = [(nested if i % 3 else plain).format(i, _words(60, i)) for i in range(9)]
    rows = [(i, "http://h.example/x", page) for i, page in enumerate(pages)]
    found = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [
        f"Title {i}\n" + (f"Intro {i}\n" if i % 3 else "") + _words(60, i) for i in range(9)]


def test_archives_read_back(spark, scratch_dir):
    rows = [(1, "u", "same"), (2, "u\nv", "same"), (3, None, "é\r\n\r\n"), (4, "w", None), (5, "w", ""), (None, "n", "same")]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, payload string"), f"{scratch_dir}/warc", roll_bytes=300)
    found = {r.record_id: r for r in warc.read(spark, f"{scratch_dir}/warc").collect()}
    assert {k: (r.payload, r.record_type, r.refers_to) for k, r in found.items()} == {
        1: (None, "revisit", 2), 2: ("same", "response", None), 3: ("é\r\n\r\n", "response", None),
        4: (None, "revisit", 5), 5: ("", "response", None), None: ("same", "response", None)}
    assert re.fullmatch("[A-Z2-7]{32}", found[1].payload_digest) and found[1].payload_bytes == 4


def test_equal_records_give_equal_archives(spark, scratch_dir):
    rows = spark.range(20000).selectExpr("if(id % 3 = 0, null, id * id) as page_id", "'u' as url", "cast(id % 7000 as string) as payload")
    manifests = []
    for i, parts in enumerate((3, 8)):
        warc.write(rows.repartition(parts), f"{scratch_dir}/equal{i}", roll_bytes=50_000, shards=5)
        manifests.append(sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/equal{i}/manifest").collect())))
    assert manifests[0] == manifests[1] and sum(x[1] for x in manifests[0]) == 20000
    sizes = [sum(x[1] for x in manifests[0] if x[0].startswith(f"shard-00000{i}")) for i in range(5)]
    assert max(sizes) < 1.5 * min(sizes)
