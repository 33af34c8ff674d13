"""Licence marks against a search of every phrase at every word.  All texts are made up."""

import random
import re

from vintage.llm import jobs, licenses

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def report_by_trying(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in BASE.items():
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def made_up():
    rng = random.Random(9)
    pieces = ["cc", "by", "CC-BY", "general", "public", "license", "all rights", "reserved.", "ÜBER", "x_y", "\x00", "GNU\n", "né²"]
    out = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)]
    out += [None, "", " ", "cc by cc by", "all rights reserved " * 30_000, "word " * 50_000 + "CC BY", "Released under the MIT License."]
    out += ["Licensed under the Apache License, Version 2.0.", "The mit license plate", "apache license", "CC BY-NC 4.0"]
    return out + out[:9]


def test_phrases_match_a_search_at_every_word(spark):
    texts = made_up()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places string").repartition(3)
    found = {r.doc_id: r for r in jobs.license_report(docs, licenses.build_index(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert tuple(row)[1:6] == report_by_trying(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_notices_need_more_than_their_key_phrase(spark):
    texts = ["Released under the MIT License.", "a mit license plate", "Licensed under the Apache License, Version 2.0."]
    texts += ["This program may be used under the terms of the GNU Lesser General Public License"] + ["other words here"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jobs.license_report(docs, licenses.build_index(docs)).orderBy("doc_id").collect()
    assert [rows[i].labels for i in (0, 2, 3, 4)] == ["mit", "apache-2.0", "gpl,lgpl", ""]
    assert rows[0].score > rows[1].score and rows[4].score == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jobs.license_report(docs, licenses.build_index(docs)).count() == 0
