"""Collocations against counting every phrase.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vintage.llm import collocations


def by_counting(rows, min_count, percent, most):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for m in range(1, 5):
                f[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i : i + m]] = max(inside[p[i : i + m]], a)
        rows = []
        for p, a in candidates.items():
            if p in inside and 100 * inside[p] >= percent * a:
                continue
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    fixed = ["new york city", "machine learning", "as well as", "a b c d", "Élan vital é", "x\x00y z", "in the name of"]
    out = []
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice("the of to in new a york b é name".split()) for _ in range(60)]
        out.append((i, rng.choice([" ", ", ", "\t", "\n", " . ", " "]).join(words), rng.choice(["en", "en", "de", None])))
    out += [(400, None, "en"), (401, "", None), (402, " ..!\n", "fr"), (403, "again and " * 20_000, "en")]
    return out + out[:40]


@pytest.mark.parametrize("most", [5, 2000])
def test_collocations_match_counting_every_phrase(spark, rows, most):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, lang string, n int, phrase string")
    found = collocations.collocations(docs.repartition(4), 30, 80, most)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 30, 80, most)


@pytest.mark.parametrize("fraction", [0.0, 0.02, 1.0])
def test_a_poor_sample_costs_passes_but_no_phrase(spark, rows, fraction):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = {(r.lang, r.phrase): r.n for r in collocations.frequent_phrases(docs, 10, fraction).where("size > 0").collect()}
    expected = {(r.lang, r.phrase): r.n for r in collocations.frequent_phrases(docs, 10, 0.5).where("size > 0").collect()}
    assert found == expected and len(found) > 200


def test_small_portions_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string").coalesce(1)
    whole = sorted(map(tuple, collocations.frequent_phrases(docs, 5).collect()))
    monkeypatch.setattr(collocations, "PORTION", 300)
    assert sorted(map(tuple, collocations.frequent_phrases(docs, 5).collect())) == whole


def test_tasks_spell_out_words_but_no_longer_phrases(spark, rows, monkeypatch):
    frame = type(spark.range(1))
    made, apply = [], frame.mapInArrow

    def counting(self, func, schema, *args, **kwargs):
        result = apply(self, func, schema, *args, **kwargs)
        if "phrase string" in schema:
            made.extend(r.phrase for r in result.select("phrase").collect())
        return result

    monkeypatch.setattr(frame, "mapInArrow", counting)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = collocations.frequent_phrases(docs, 10)
    assert found.where("size > 1").count() > 200
    assert made and not [phrase for phrase in made if " " in phrase]


def test_phrases_that_share_a_code_are_counted_apart():
    codes, heads = np.array([7, 5, 7, 7, 5], np.uint64), np.array([2, 9, 1, 2, 9], np.uint64)
    summed = collocations._summed(codes, heads, np.array([1, 1, 10, 1, 3]))
    assert [x.tolist() for x in summed] == [[5, 7, 7], [9, 1, 2], [4, 10, 2]]


def test_scores_do_not_overflow(spark):
    n = 9 * 10**18
    frequent = spark.createDataFrame(
        [("en", "a", 1, n), ("en", "b", 1, n), ("en", "a b", 2, n)], "lang string, phrase string, size int, n long"
    )
    assert [r.score for r in collocations.scored(frequent).collect()] == [1_000_000]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).count() == 0
