"""Each stage of the corpus pipeline on small rows made up for the test, with columns of awkward names."""

import random

import corpus_pipeline as pipeline
import pytest

WORDS = ("the of and to in is that for it was on are as with his they at be this from have or by one had not but what "
         "all were when we there can an your which their said if do will each about how up out them then she many some").split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, score string, leaked int"


def _text(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), i, f"s{i}", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _text(99, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _kept(spark, folder, stage, docs):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    for i, row in rows.items():
        assert (row["a.b"], row.score, row.leaked) == (i, f"s{i}", -i)
    return rows


def test_language_stage_drops_texts_without_letters(spark, folder):
    docs = _docs(spark, [_text(1), None, "", "12 !", _text(2), _text(2)])
    assert set(_kept(spark, folder, pipeline.known_language, docs)) == {0, 4, 5}


def test_near_duplicate_stage_keeps_one_of_each(spark, folder):
    docs = _docs(spark, [_text(1), _text(2), _text(1), _text(1) + " end"])
    assert set(_kept(spark, folder, pipeline.one_of_each, docs)) == {0, 1}


def test_passage_stage_cuts_later_copies(spark, folder):
    shared = _text(5, 80)
    docs = _docs(spark, [f"{_text(1)} {shared}", f"{_text(2)} {shared} {_text(3)}", None, ""])
    rows = _kept(spark, folder, pipeline.without_repeats, docs)
    assert len(rows) == 4 and shared in rows[0].text and shared not in rows[1].text and rows[1].n_chars == len(rows[1].text)


def test_passage_stage_cuts_every_near_copy_of_a_large_group(spark, folder):
    texts = [_text(7, 150).split() for _ in range(80)]
    for i, words in enumerate(texts):
        words[20 + i] = f"copy{i}"
    rows = _kept(spark, folder, pipeline.without_repeats, _docs(spark, [" ".join(words) for words in texts]))
    assert len(rows) == 80 and all(len(rows[i].text.split()) < 30 for i in range(1, 80))


def test_benchmark_stage_drops_leaks(spark, folder):
    docs = _docs(spark, [_text(1), f"{_text(2)} {_text(99, 40)} {_text(3)}", None, ""])
    assert set(_kept(spark, folder, pipeline.without_benchmark, docs)) == {0, 2, 3}


def test_token_stage_and_empty_tables(spark, folder):
    docs = _docs(spark, [_text(1), None, "", "\u00e9 \u65e5"])
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in pipeline.encoded(spark, docs, folder).collect())
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_token_stage_takes_one_python_worker_a_task(spark, folder):
    found = pipeline.encoded(spark, _docs(spark, [_text(1)]), folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
