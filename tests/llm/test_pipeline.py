"""Each stage of the corpus pipeline on a small table.  All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target string"
COMMON = "the of and to in a is that it was for on with as be at by this".split()


def _prose(rng, n=120):
    words = [rng.choice(COMMON) if rng.random() < 0.45 else "".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 9))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = [_prose(rng) for _ in range(40)]
    texts[30:40] = [f"{t}\nRead more on our site" for t in texts[30:40]]
    texts[1] = texts[0]
    texts += ["too short", "| # | " * 80, None, ""]
    rows = [(i, t, "en", ["web", "books"][i % 4 == 0], len(t or ""), "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_quality_keeps_prose_only(spark, docs):
    kept = {r.doc_id for r in pipeline.keep_good_documents(spark, docs, "").collect()}
    assert kept == set(range(40))


def test_lines_of_many_documents_go(spark, docs):
    found = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert len(found) == docs.count() and all("Read more" not in r.text for r in found.values())
    assert all(r.n_chars == len(r.text) and r.size == "mine" for r in found.values())


def test_one_of_each_copy_stays(spark, docs):
    kept = {r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert 0 in kept and 1 not in kept and set(range(2, 40)) <= kept


def test_mixing_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("size = 'mine' AND target = 'mine'").count() == mixed.count()
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3


def test_packing_holds_every_document(spark, docs):
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}


def test_every_stage_takes_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
