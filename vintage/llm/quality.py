"""Quality rules: how far a document's make-up diverges from its language.

Two histograms describe a document: its marks (capitals, digits, symbols, punctuation
and signs of code) by kind, and how often it uses the commonest words of its language.
Each is compared with the reference histogram of that language by the Jensen-Shannon
distance (0 equal, 1 disjoint).  Tables, shouting and symbol soup lie far from the
reference; ordinary prose of any topic lies close to it.  Small letters and blanks are
left out of the first histogram: they are most of any text and would hide the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.text import let, windows, words

#: Share of all words that each of the ten commonest words of a language has in prose.
COMMON_WORDS = {
    "en": {
        "the": 0.055, "of": 0.03, "and": 0.025, "to": 0.02, "in": 0.015,
        "a": 0.015, "is": 0.01, "that": 0.01, "for": 0.008, "it": 0.008,
    },
    "de": {
        "der": 0.045, "die": 0.035, "und": 0.025, "in": 0.015, "den": 0.01,
        "von": 0.01, "zu": 0.01, "das": 0.01, "mit": 0.008, "sich": 0.007,
    },
    "fr": {
        "de": 0.05, "la": 0.03, "le": 0.025, "et": 0.02, "les": 0.018,
        "des": 0.015, "en": 0.012, "un": 0.01, "du": 0.01, "une": 0.008,
    },
    "es": {
        "de": 0.055, "la": 0.035, "que": 0.025, "el": 0.025, "en": 0.02,
        "y": 0.02, "a": 0.012, "los": 0.012, "del": 0.01, "se": 0.01,
    },
}
#: Kinds of marks, the characters that are neither small letters nor blanks.
MARKS = {
    "capitals": r"\p{Lu}",
    "digits": "0-9",
    "symbols": "#*$%&|<>",
    "punctuation": r"!\"'(),\-./:;?",
    "code": r"@\[\]_{}~+=\^`\\",
}
#: Share of each kind among the marks of prose.  German writes nouns with capitals; French
#: and Spanish have fewer capitals, French more apostrophes.
MARK_SHARES = {
    "en": [0.43, 0.10, 0.01, 0.45, 0.01],
    "de": [0.50, 0.08, 0.01, 0.40, 0.01],
    "fr": [0.36, 0.10, 0.01, 0.52, 0.01],
    "es": [0.39, 0.10, 0.01, 0.49, 0.01],
}
#: For texts in any other language.
ANY_LANGUAGE = [0.42, 0.10, 0.01, 0.46, 0.01]


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict.

    min_words: documents with fewer words fail outright.
    max_repeated: percent of words that may lie in repeated three-word windows.
    max_mark_distance, max_word_distance: largest accepted distances.
    min_marks_compared, min_words_compared: a histogram over fewer items is too
    noisy to judge by and is ignored.
    """

    min_words: int = 50
    max_repeated: int = 50
    max_mark_distance: float = 0.55
    max_word_distance: float = 0.29
    min_marks_compared: int = 20
    min_words_compared: int = 200


def _covered(ordered: Column, hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs at least twice.
    ``ordered`` and ``hashes`` are stored columns: the sorted and the plain hashes."""
    repeats = F.filter(ordered, lambda h, j: h == F.get(ordered, j + 1))

    def few(repeated: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i)), F.isnotnull)

    def many() -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = F.lit(False)
        repeated = let(
            ranked,
            lambda s: F.filter(
                s,
                lambda x, j: F.coalesce(F.get(s, j + 1)["h"] == x["h"], same)
                | F.coalesce(F.get(s, j - 1)["h"] == x["h"], same),
            ),
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    # Looking each window up among a handful of repeats is cheaper than a second
    # sort; beyond that the sort keeps the work in proportion to the text.
    starts = let(F.array_distinct(repeats), lambda r: F.when(F.size(r) <= 16, few(r)).otherwise(many()))
    widths = let(
        starts,
        lambda p: F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
    )
    return F.aggregate(widths, F.lit(0), lambda total, width: total + width)


def distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of an array of counts to reference shares."""

    def term(share: Column, mean: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / mean)).otherwise(F.lit(0.0))

    def halves(c: Column) -> Column:
        total = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x)
        shares = let(total, lambda n: F.transform(c, lambda x: x / n))
        expected = F.array(*map(F.lit, reference))
        return F.zip_with(shares, expected, lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))

    return F.sqrt(F.greatest(F.aggregate(let(counts, halves), F.lit(0.0), lambda acc, x: acc + x) / 2, F.lit(0.0)))


def judge(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, both distances,
    ``base_failed`` and ``kept``.

    Every row comes back once, untouched, and no row is moved.  Empty and NULL
    texts have too few words and fail.  A language without a reference, or NULL,
    is judged by its marks alone.  Columns of ``docs`` whose names start with
    ``_q_`` or equal ``quality`` are replaced.
    """
    rules = rules or Rules()
    text = F.coalesce(F.col("text"), F.lit(""))
    w, h, s = F.col("_q_words"), F.col("_q_hashes"), F.col("_q_sorted")
    rare, marks = F.col("_q_rare"), F.col("_q_marks")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    every = sorted({word for common in COMMON_WORDS.values() for word in common})
    found, common = F.col("_q_found"), F.col("_q_common")

    known = [
        F.when(
            F.col("lang") == lang,
            F.transform(F.array(*map(F.lit, shares)), lambda c: F.size(F.filter(found, lambda x: x == c))),
        )
        for lang, shares in COMMON_WORDS.items()
    ]
    measured = (
        docs.withColumn("_q_words", words(F.col("text")))
        # Lower-case ASCII letters and blanks are most of a text; marks are told apart
        # among the few characters that remain.
        .withColumn("_q_rare", F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""))
        .withColumn("_q_hashes", windows(w, 3, F.xxhash64))
        .withColumn("_q_sorted", F.sort_array(h))
        .withColumn("_q_found", F.filter(w, lambda x: x.isin(*every)))
        .withColumn("_q_n_words", F.size(w).cast("long"))
        .withColumn("_q_word_chars", F.length(F.array_join(w, "")).cast("long"))
        .withColumn("_q_marks", F.array(*(F.length(F.regexp_replace(rare, f"[^{kind}]+", "")) for kind in MARKS.values())))
        .withColumn("_q_repeated", F.when(F.size(F.array_distinct(s)) == F.size(s), 0).otherwise(_covered(s, h)).cast("long"))
        .withColumn("_q_common", F.coalesce(*known))
    )
    n_words = F.col("_q_n_words")
    shared = F.aggregate(common, F.lit(0), lambda total, x: total + x)
    measured = measured.withColumn("_q_common", F.concat(common, F.array((n_words - shared).cast("int"))))
    word_distance = F.coalesce(
        *(
            F.when(F.col("lang") == lang, distance(common, [*shares.values(), 1 - sum(shares.values())]))
            for lang, shares in COMMON_WORDS.items()
        )
    )
    mark_distance = F.coalesce(
        *(F.when(F.col("lang") == lang, distance(marks, shares)) for lang, shares in MARK_SHARES.items()),
        distance(marks, ANY_LANGUAGE),
    )
    n_marks = F.aggregate(marks, F.lit(0), lambda total, x: total + x)
    scored = measured.withColumn(
        "_q_far_marks", F.when(n_marks >= rules.min_marks_compared, mark_distance)
    ).withColumn("_q_far_words", F.when(n_words >= rules.min_words_compared, word_distance))
    repeated = F.col("_q_repeated")
    failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeated * n_words)
    close = (F.coalesce("_q_far_marks", F.lit(0.0)) <= rules.max_mark_distance) & (
        F.coalesce("_q_far_words", F.lit(0.0)) <= rules.max_word_distance
    )
    quality = F.struct(
        n_words.alias("n_words"),
        F.col("_q_word_chars").alias("word_chars"),
        marks[list(MARKS).index("symbols")].cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & close).alias("kept"),
        F.col("_q_far_marks").alias("mark_distance"),
        F.col("_q_far_words").alias("word_distance"),
    )
    given = [F.col(f"`{c}`") for c in docs.columns if c != "quality" and not c.startswith("_q_")]
    return scored.select(*given, quality.alias("quality"))


def keep_good(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    judged = judge(docs, rules)
    # A filter moves below plain projections and would then work out every measure
    # again for each use; a row number holds it above them.
    numbered = judged.select(*docs.columns, F.col("quality.kept").alias("_q_kept"), F.monotonically_increasing_id().alias("_q_row"))
    return numbered.where(F.col("_q_kept") & (F.col("_q_row") >= 0)).select(*docs.columns)
