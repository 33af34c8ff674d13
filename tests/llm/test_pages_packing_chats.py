"""Pages, packing, toxicity and tool calls on small rows.  All texts, pages and calls are made up."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage.llm import packing, tool_calls, toxicity, url_rules
from vintage.llm.jobs import tokenizer_description

PAGE = (
    "<html><head><title>t</title></head><body><nav><a>Home</a></nav><article class='post'><h1>Big &amp; small</h1>"
    "<p>One<br>two <i>three</i>\n four<p>Five<div class='comments'><p>I disagree</p></div><aside>More</aside>"
    "</article><div class='cookie-notice'>We use cookies</div><footer>&copy; us</footer></body></html>"
)


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/sale/", "block"), ("www.shop.com", "/sale/", "allow"), ("org", "/x", "block")]
    hosts = ["com", "shop.com", "www.shop.com", "a.www.shop.com", "xshop.com", "shop.org", "org", "net", "a-b.com", "z.shop.com"]
    urls = [f"http://{h.upper()}{p}" for h in hosts for p in ("", "/", "/sale/1?q#f", "/x/y")] + [None, "", "no address", "://", "http://?x"]
    table = spark.createDataFrame([(i, u, "c") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    found = url_rules.judge(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        fit = [(len(h + p), h + p, v) for h, p, v in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow"))


def test_packing_loses_no_token(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["Word", "it's", "naïve,", "12", "##", "x."]) for _ in range(rng.randrange(900)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "long " * 3000), (62, "long " * 3000), (None, "a b")]
    description = tokenizer_description()
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), description, length=512).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(description)
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected += [(i, a, len(ids[a : a + 512]), zlib.crc32(ids[a : a + 512].tobytes()), len(ids)) for a in range(0, len(ids), 512)]
    order = lambda r: (r[0] is None, *((x or 0) for x in r))
    assert sorted(((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found), key=order) == sorted(expected, key=order)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert sum(r.length for r in found) > 0.93 * 512 * len(sequences)


def test_patterns_hold_exactly_the_demand():
    rng = random.Random(6)
    # Small pieces fill a sequence almost wholly, so the total length bounds the optimum.
    demand = {size: rng.randrange(1, 200) for size in range(3, 22)}
    patterns = packing.cut_patterns(demand, 64)
    packed = {}
    for pattern, times in patterns:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            packed[s] = packed.get(s, 0) + n * times
    assert packed == demand
    assert sum(t for _, t in patterns) <= 1.03 * sum(s * n for s, n in demand.items()) / 64 + 1


def test_toxicity_is_learned_and_held_out(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        text = [f"word{rng.randrange(300)}" for _ in range(60)]
        if bad:
            for _ in range(4):
                text[rng.randrange(60)] = "you " + rng.choice(["blockhead", "blockheads", "nitwit"])
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"))
    scores = toxicity.score(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in scores]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    constant = toxicity.fit(table.where("toxic = 0"))
    assert {r.score for r in toxicity.score(odd, constant).collect()} == {0.0}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "b", "a", 0, "add", '{"y": 2, "x": 1}'), (1, "a", None, 5, "add", '{"x":"one"}'), (1, "c", "b", 7, "add", '{"x":1} junk'),
        (1, "d", "e", 8, "gone", "{}"), (1, "e", "d", 9, "add", '{"x":1,"z":null}'), (1, "b", "a", 0, "add", '{"y": 2, "x": 1}'),
        (2, "b", "nobody", 1, "add", None), (None, "q", None, 1, "add", "{}"), (2, None, None, 2, "add", "{}"),
    ]
    results = [(1, "b", 3, "three"), (1, "b", 4, "late"), (1, "zz", 4, "lost"), (2, "b", 2, None)]
    schemas = [("add", "x", "number", True), ("add", "y", "number", None)]
    found = tool_calls.link(
        spark.createDataFrame(calls, "conv_id int, call_id string, parent_id string, position int, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id int, call_id string, position int, content string"),
        spark.createDataFrame(schemas, "tool string, name string, type string, required boolean"),
    ).collect()
    rows = {(r.conv_id, r.call_id): r for r in found}
    assert len(rows) == len(found) == 6
    order = sorted((r for r in found if r.conv_id == 1 and r.depth is not None), key=lambda r: (r.after, r.depth, r.position))
    assert [r.call_id for r in order] == ["a", "b", "c"]
    assert rows[1, "d"].depth is None and rows[1, "e"].depth is None and rows[2, "b"].depth == 0
    assert rows[1, "b"].message == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"three"}'
    assert rows[1, "b"].n_results == 2 and rows[1, "b"].problems == []
    assert rows[1, "a"].problems == ["missing x"] or rows[1, "a"].problems == ["not a number: x"]
    assert rows[1, "c"].problems == ["not an object"] and rows[1, "d"].problems == ["unknown tool"]
    assert rows[1, "e"].problems == ["unknown z"]
    assert all(json.loads(r.message)["id"] == r.call_id for r in found)


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


@pytest.mark.parametrize("text,expected", [('{"b":1,"a":[1, 2]}', '{"a":[1,2],"b":1}'), ("{'a':1}", None), ("1 2", None), (None, None)])
def test_canonical_json(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(tool_calls.canonical_json(F.col("t")).alias("j")).first()
    assert row.j == expected
