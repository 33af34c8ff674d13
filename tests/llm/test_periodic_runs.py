"""Periodic runs against a check of every period.  All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage.llm import jobs, periodic_runs


def runs_by_trying(words):
    """Every run, found by comparing the words at every distance."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            if j > i and length >= max(6, 4 * q) and not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    lost = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in lost)


def made_up(rng):
    """Words from a small alphabet, with loops of all periods, also nested ones."""
    out = []
    for _ in range(rng.randrange(1, 6)):
        block = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 9, 17, 30]))]
        if rng.random() < 0.4:
            block = block * rng.randrange(1, 7) + [rng.choice("abcd")]
        out += (block * rng.randrange(1, 9))[: rng.randrange(1, 260)]
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [" ".join(made_up(rng)) for _ in range(250)]
    out += [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a\ta\n\na  a a a ", "a b " * 3, "a b " * 4]
    out += ["x y " * 9, "é è " * 7 + "ende", "same words " * 40_000, " ".join(map(str, range(3000))) + " end end"]
    return out + out[:5]


def test_runs_match_trying_every_period(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    found = periodic_runs.with_runs(docs).collect()
    assert len(found) == len(texts)
    n = 0
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = [(0, 80_000, 2)] if len(words) == 80_000 else runs_by_trying(words) if len(words) < 3000 else []
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == collapsed(words, expected)
        n += len(expected)
    assert n > 100


def test_small_portions_change_nothing(texts):
    import pyarrow as pa

    whole = periodic_runs._search(pa.array(texts, pa.string()))
    parts = [periodic_runs._search(p) for p in periodic_runs.portions(pa.array(texts, pa.string()), 500)]
    assert [pa.concat_arrays(column) for column in zip(*parts)] == list(whole)


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(9, np.int64), 9, min_periods=2)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "z " + "a b " * 5 + "c " * 10), (2, None)], "doc_id long, text string")
    one, two = jobs.run_digests(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 1, 10, 2, 5000)
    assert one.runs_sha256 == hashlib.sha256(b"1,10,2\n11,10,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"z a b c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(two) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    assert jobs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_may_be_computed_by_any_expression(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    looped = F.when(F.col("doc_id") > 0, F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.split("text", " "))), " "))
    assert jobs.run_digests(docs.withColumn("text", looped)).first()[1:5] == (1, 0, 15, 3)
