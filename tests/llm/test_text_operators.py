"""Operators on documents against brute-force versions, with odd rows.  All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintage.llm import line_dedup, mixing, multiset_hash, quality, simhash, url_rules
from vintage.llm.text import word_count, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, key string"
COMMON = "the of and to in a is that for it".split()


def prose(rng, n):
    return " ".join(rng.choice(COMMON) if rng.random() < 0.3 else f"word{rng.randrange(4000)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([60, 90, 300])) for _ in range(24)]
    texts[3] = texts[2]
    texts[5] = texts[4] + " again"
    texts[6] = "same line\n  SAME line \t\nother\n\nsame line"
    texts[7] = "a b c d a b c x a b c"
    texts[8] = "|".join(["cell"] * 300)
    texts[9] = "very long " * 30_000
    texts[10:13] = [None, "", " \n\t "]
    for i in range(13, 24):
        texts[i] += "\nShared Footer line  \nown " + str(i)
    out = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], 0, "x", "y") for i, t in enumerate(texts)]
    return out + [out[4], (None, texts[0], "en", "a", None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_words_are_counted_alike(docs):
    for row in docs.select("text", words(F.col("text")).alias("w"), word_count(F.col("text")).alias("n")).collect():
        expected = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert row.w == expected and row.n == len(expected)


def test_quality_counts_match_brute_force(docs, rows):
    found = quality.judge(docs).select("text", "quality.*").collect()
    assert len(found) == len(rows)
    for row in found:
        text = row.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (row.n_words, row.word_chars) == (len(w), sum(map(len, w)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_quality_rejects_tables_and_shouting_and_keeps_prose(spark):
    rng = random.Random(1)
    text = prose(rng, 400).translate(str.maketrans("0123456789", "aeioulmnrt"))
    made = [(1, text), (2, " | ".join(text.split())), (3, text.upper()), (4, " ".join(w + "%%%" for w in text.split()))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in made], "doc_id int, text string, lang string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]


def test_quality_rejects_short_documents_that_are_partly_a_table(spark):
    text = prose(random.Random(4), 145).translate(str.maketrans("0123456789", "aeioulmnrt")).split()
    mixed = " ".join(text[:92]) + "\n" + " | ".join(text[92:])
    docs = spark.createDataFrame([(1, " ".join(text), "en"), (2, mixed, "en")], "doc_id int, text string, lang string")
    found = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    # Too short to be judged by its words.
    assert found[2].word_distance is None
    assert not found[2].base_failed
    assert found[1].kept and not found[2].kept


def test_quality_is_decided_by_the_distances(spark):
    rng = random.Random(5)
    text = prose(rng, 300).translate(str.maketrans("0123456789", "aeioulmnrt"))
    docs = spark.createDataFrame([(text, "en"), (" | ".join(text.split()), None)], "text string, lang string")
    lenient = quality.Rules(max_mark_distance=1.0, max_word_distance=1.0)
    assert [r.quality.kept for r in quality.judge(docs, lenient).collect()] == [True, True]
    assert sorted(r.quality.kept for r in quality.judge(docs).collect()) == [False, True]


def test_repeated_lines_go_everywhere(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    for bits in (1 << 18, 1 << 8):  # the smaller filter is full: every line is then counted exactly
        found = line_dedup.drop_repeated_lines(docs, min_docs=10, bits=bits)
        assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
        expected = Counter()
        for r in rows:
            lines = (r[1] or "").split("\n")
            kept = [x for x in lines if counts.get(key(x), 0) < 10]
            expected[(r[0], "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected


def test_near_duplicates_match_brute_force(docs, rows):
    prints = {r[1]: simhash.fingerprint(r[1], 3) for r in rows}
    parent = {p: p for p in prints.values()}

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 2:
                parent[top(a)] = top(b)
    least = {}
    for r in rows:
        if r[0] is not None:
            least[top(prints[r[1]])] = min(r[0], least.get(top(prints[r[1]]), r[0]))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((r[0], least.get(top(prints[r[1]]))) for r in rows)
    kept = simhash.keep_one_of_each(docs).collect()
    assert len(kept) == len({top(p) for p in prints.values()})


def test_tree_finds_all_neighbours():
    rng = random.Random(3)
    values = list({rng.getrandbits(64) for _ in range(50)})
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(4)]
    tree = simhash.BKTree()
    for v in set(values):
        tree.add(v)
    for v in values:
        assert sorted(tree.near(v, 3)) == sorted(x for x in set(values) if (x ^ v).bit_count() <= 3)


def test_mix_meets_capped_targets(docs):
    sized = docs.withColumn("size", word_count(F.col("text")))
    key = F.struct("doc_id", F.xxhash64("text"))
    found = mixing.mix(sized, key, [1.0, 2.0, 3.0], 3).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [1, 2, 3][i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = [s for s in order if s not in full]
        level = (sum(sizes.values()) - 3 * sum(sizes[s] for s in full)) / sum(weight[s] for s in rest)
        over = {s for s in rest if weight[s] * level > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in order:
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else weight[s] * level)
    again = mixing.mix(sized.repartition(5), key, [1.0, 2.0, 3.0], 3).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in found)


def test_multiset_hash_ignores_order_and_adds_up(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 80) for _ in range(3))
    texts = {"abc": f"{a}\n{b}\n{c}", "cab": f"{c}\n{a}\n{b}", "ab": f"{a}\n{b}", "c": c, "none": None, "empty": ""}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = multiset_hash.fingerprints(rows)
    one = found.groupBy().pivot("name", list(texts)).agg(F.first("fingerprint"))
    got = one.select(
        (F.col("abc") == F.col("cab")).alias("order"),
        (multiset_hash.combine(F.col("ab"), F.col("c")) == F.col("abc")).alias("insert"),
        (multiset_hash.remove(F.col("abc"), F.col("c")) == F.col("ab")).alias("delete"),
        (F.col("none") == F.col("empty")).alias("empty"),
        multiset_hash.likeness(F.col("abc"), F.col("ab")).alias("near"),
        multiset_hash.likeness(F.col("ab"), F.col("c")).alias("far"),
    ).first()
    assert got.order and got.insert and got.delete and got.empty
    assert got.near > 0.55 and got.far < 0.35


def test_likeness_holds_for_very_repetitive_texts(spark):
    rows = [("whole", "again\n" * 40_000), ("part", "again\n" * 27_000)]
    found = multiset_hash.fingerprints(spark.createDataFrame(rows, "name string, text string"))
    one = found.groupBy().pivot("name", ["whole", "part"]).agg(F.first("fingerprint"))
    got = one.select(
        multiset_hash.likeness(F.col("whole"), F.col("part")).alias("near"),
        (multiset_hash.remove(multiset_hash.combine(F.col("whole"), F.col("part")), F.col("part")) == F.col("whole")).alias("same"),
        F.length(multiset_hash.digits(F.col("whole"))).alias("digits"),
    ).first()
    assert got.near > 0.85 and got.same and got.digits == 128 * 8


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.judge(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, bits=1 << 10).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_of_each(none).count() == 0
    assert mixing.mix(none.withColumn("size", F.lit(1).cast("long")), F.col("doc_id"), [1.0]).count() == 0
    assert multiset_hash.fingerprints(none.select("doc_id", "text")).count() == 0


def test_digest_of_kept_text_is_stable(docs):
    kept = line_dedup.drop_repeated_lines(docs.where("doc_id = 6"), min_docs=10).first()
    assert hashlib.sha256(kept.text.encode()).hexdigest() == hashlib.sha256(b"same line\n  SAME line \t\nother\n\nsame line").hexdigest()


def test_no_column_name_clashes(spark, docs):
    clashing = docs.withColumns({c: F.lit("mine") for c in ("_row", "_text_id", "_given", "root", "best", "fingerprint")})
    kept = simhash.keep_one_of_each(clashing)
    assert kept.columns == clashing.columns and kept.where("_row = 'mine' AND root = 'mine'").count() == kept.count() > 0
    urls = spark.createDataFrame([("http://a.com/x", "mine", "mine")], "url string, stack string, given string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert tuple(url_rules.judge(urls, rules).first()) == ("http://a.com/x", "mine", "mine", "a.com", "/x", "com/", "block")
