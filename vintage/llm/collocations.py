"""Phrases whose words occur together far more often than apart.

Frequent phrases are mined with a sample.  The sample proposes phrases, and one pass
over all documents counts, exactly, every proposed phrase and the border just outside
them: each phrase whose two longest parts were both proposed.  Where a phrase of the
border proves frequent, longer phrases that contain it may have been missed, so a
further pass counts these, until no border phrase is frequent any more.  A poor sample
costs passes, never results.

These passes know phrases by codes of 62 bits, which keeps their shuffles small, and count
phrases that share a code apart if their heads, all words but the last, have different codes.
A last pass counts the frequent words by their text.  Each frequent phrase is then spelled out
once, by joining its head and its last word.  The tasks look phrases up in a table of bits sized
by their number, up to ``MOST_BITS``.  Phrases that share a bit only make a pass count more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir

#: Words of the longest phrase.
MAX_WORDS = 4
#: Bits of the largest table of proposed phrases, a power of two: 128 MB.
MOST_BITS = 1 << 30
#: Bytes of text that one task counts at a time.
PORTION = 12 << 20

#: Lower case for A-Z; every character that ends a piece becomes a full stop.
_PLAIN = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in bytes(range(256)).lower())
#: Codes that agree in all but this many bits travel together: 16,384 blocks.
_BLOCK_SHIFT = np.uint64(64 - 14)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODE_BITS = np.uint64((1 << 62) - 1)


class _Words:
    """The words of many texts of one language, with a code for each run of words."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        line = b".".join(texts).translate(_PLAIN).replace(b".", b" . ")
        line = pc.ascii_trim_whitespace(pa.array([b". " + line], pa.large_binary()).view(pa.large_string()))
        known = pc.ascii_split_whitespace(line).flatten().dictionary_encode()
        self.ids = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.words = known.dictionary.cast(pa.string())
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        codes = (xxhash.xxh3_64_intdigest(w, seed) for w in self.words.cast(pa.binary()).to_pylist())
        self.word_codes = np.fromiter(codes, np.uint64, len(self.words))
        single = self.word_codes[self.ids]
        within = self.ids != 0  # the first word is the stop put before the texts
        #: By length: codes of the runs that start at each word, and whether they lie within a piece.
        self.codes, self.within = {1: single}, {1: within}
        for m in range(2, MAX_WORDS + 1):
            self.codes[m] = self.codes[m - 1][:-1] * _FACTOR + single[m - 1 :]
            self.within[m] = self.within[m - 1][:-1] & within[m - 1 :]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size >= PORTION:
                yield from ((key, _Words(key, texts)) for key, texts in waiting.items())
                waiting, size = {}, 0
    yield from ((key, _Words(key, texts)) for key, texts in waiting.items())


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    places = codes & np.uint64(8 * len(bits) - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _to_bits(codes: DataFrame, n_bits: int) -> np.ndarray:
    """A table with the bit of every ``code`` set, put together by Spark in blocks of 4 KB."""
    place = F.col("code").bitwiseAND(F.lit(n_bits - 1)) + 1
    blocks = codes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bits[(row.block - 1) * 4096 : row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _summed(codes: np.ndarray, heads: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a code and a head in order, with the sums of their counts."""
    if not len(codes):
        return codes, heads, counts
    order = np.argsort(codes, kind="stable")
    new, other = np.diff(codes[order]) != 0, np.diff(heads[order]) != 0
    if (other & ~new).any():  # different phrases share a code
        order = np.lexsort((heads, codes))
        new, other = np.diff(codes[order]) != 0, np.diff(heads[order]) != 0
    opens = np.flatnonzero(np.concatenate([[True], new | other]))
    first = order[opens]
    return codes[first], heads[first], np.add.reduceat(counts[order], opens)


def _code_counts(
    docs: DataFrame, longest: int, least: float, proposed: np.ndarray | None = None, before: np.ndarray | None = None
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times: ``code``,
    the codes of their ``head`` (all words but the last) and ``last`` word, ``size`` in
    words and count ``n``, and whether they were ``proposed``.

    With a table of ``proposed`` phrases, only these and their border count: a phrase
    belongs to one or the other if its two longest parts are proposed.  Phrases that
    were counted with the table ``before`` are left out.

    Tasks exchange sorted codes in blocks of neighbouring ones, which are far smaller
    and faster to add up than a row per phrase.
    """
    tables = docs.sparkSession.sparkContext.broadcast((proposed, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = tables.value
        for _, words in _by_language(batches):
            for m in range(1 if old is None else 2, longest + 1):
                chosen = words.within[m]
                if new is not None and m > 1:
                    parts = _has(new, words.codes[m - 1])
                    chosen = chosen & parts[:-1] & parts[1:]
                if old is not None:
                    parts = _has(old, words.codes[m - 1])
                    chosen = chosen & ~(parts[:-1] & parts[1:])
                # The lowest two bits tell the number of words.
                codes = words.codes[m][chosen] << np.uint64(2) | np.uint64(m - 1)
                heads = words.codes[m - 1][:-1][chosen] if m > 1 else np.zeros_like(codes)
                codes, heads, counts = _summed(codes, heads, np.ones(len(codes), np.int64))
                block = (codes >> _BLOCK_SHIFT).astype(np.int32)
                cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
                if not len(codes):
                    continue
                columns = [
                    pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(x)])
                    for x in (codes, heads, counts)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(block[cuts[:-1]]), *columns], names=["block", "codes", "heads", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive in order; the last one of a batch may go on in the next."""
        new, _ = tables.value
        kinds = (np.uint64, np.uint64, np.int64)
        rest = [np.zeros(0, kind) for kind in kinds]

        def ended(codes: np.ndarray, heads: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            often = counts >= least
            codes, heads, counts = codes[often], heads[often], counts[often]
            plain = codes >> np.uint64(2)
            known = np.zeros(len(codes), bool) if new is None else _has(new, plain)
            size = (codes & np.uint64(3)).astype(np.int32) + 1
            parts = [(x & _CODE_BITS).view(np.int64) for x in (plain, heads, plain - heads * _FACTOR)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (*parts, size, counts, known)], names=["code", "head", "last", "size", "n", "proposed"])

        for batch in batches:
            more = [np.frombuffer(b"".join(batch.column(i).to_pylist()), kind) for i, kind in enumerate(kinds)]
            codes, heads, counts = _summed(*(np.concatenate(pair) for pair in zip(rest, more)))
            if len(codes):
                last = np.searchsorted(codes, codes[-1] >> _BLOCK_SHIFT << _BLOCK_SHIFT)
                yield ended(codes[:last], heads[:last], counts[:last])
                rest = [codes[last:], heads[last:], counts[last:]]
        yield ended(*rest)

    blocks = docs.mapInArrow(count, "block int, codes binary, heads binary, counts binary")
    blocks = blocks.repartition("block").sortWithinPartitions("block").select("codes", "heads", "counts")
    return blocks.mapInArrow(add_up, "code long, head long, last long, size int, n long, proposed boolean")


def _word_counts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts of the words in a table of ``frequent`` ones, by their text: ``lang``,
    ``phrase``, ``code``, ``size`` and ``n``.

    A row of size 0 has the number of all words of a language.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            counts = np.bincount(words.ids[words.within[1]], minlength=len(words.words))
            known = np.flatnonzero(_has(table.value, words.word_codes) & (counts > 0))
            codes = (words.word_codes[known] & _CODE_BITS).view(np.int64)
            phrases = pa.concat_arrays([pa.array([""]), words.words.take(pa.array(known))])
            size = np.append(0, np.ones_like(known)).astype(np.int32)
            columns = [np.append(0, codes), size, np.append(counts.sum(), counts[known])]
            columns = [pa.array([lang] * len(size), pa.string()), phrases, *map(pa.array, columns)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "code", "size", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, code long, size int, n long")
    return counted.groupBy("lang", "phrase", "code", "size").agg(F.sum("n").alias("n"))


def _bits_for(n_phrases: int, each: int) -> int:
    return min(1 << max(16, math.ceil(math.log2(each * n_phrases + 1))), MOST_BITS)


def frequent_phrases(docs: DataFrame, min_count: int, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Every phrase of up to ``MAX_WORDS`` words that occurs ``min_count`` times in its
    language: ``lang``, ``phrase``, ``size`` in words and exact count ``n``.

    A row of size 0 per language has the number of all its words.  ``fraction`` of the
    documents propose phrases; any value gives the same result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "phrases")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text)
    # Only phrases that can be part of a longer one need a proposal.
    often = _code_counts(docs.sample(fraction, seed), MAX_WORDS - 1, min_count * fraction / 2)
    often = materialize(often.select("code"), f"{folder}/proposed", spark)
    proposed, before = _to_bits(often, _bits_for(often.count(), 8)), None
    passes = []
    while True:
        counted = _code_counts(docs, MAX_WORDS, min_count, proposed, before)
        passes.append(f"{folder}/pass-{len(passes)}")
        counted = materialize(counted, passes[-1], spark)
        missed = _to_bits(counted.where(~F.col("proposed") & (F.col("size") < MAX_WORDS)), 8 * len(proposed))
        if not missed.any():
            break
        proposed, before = proposed | missed, proposed
    counted = spark.read.parquet(*passes)
    words = counted.where("size = 1")
    words = _word_counts(docs, _to_bits(words, _bits_for(words.count(), 32)))
    spelled = [f"{folder}/spelled-{m}" for m in range(1, MAX_WORDS + 1)]
    words = materialize(words.where((F.col("n") >= min_count) | (F.col("size") == 0)), spelled[0], spark).where("size = 1")
    last, shorter = words.select("lang", F.col("code").alias("last"), F.col("phrase").alias("word")), words
    for m in range(2, MAX_WORDS + 1):
        heads = shorter.select("lang", F.col("code").alias("head"), F.col("phrase").alias("words"))
        longer = counted.where(F.col("size") == m).join(heads, "head").join(last, ["lang", "last"])
        longer = longer.select("lang", F.concat_ws(" ", "words", "word").alias("phrase"), "code", "size", "n")
        shorter = materialize(longer, spelled[m - 1], spark)
    return spark.read.parquet(*spelled).drop("code")


def _wide(column: str | Column) -> Column:
    """Counts as decimals, so that products cannot overflow."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")



def scored(frequent: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its count ``a``, the counts ``l`` and ``r``
    of its two parts at the weakest cut, and ``score``: two million times a / (l + r)."""
    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    parts = frequent.where(f"size between 1 and {MAX_WORDS - 1}")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumn("whole", _wide("a") * 2_000_000).withColumn("apart", _wide("l") + _wide("r"))
    weakest = F.min(F.struct(F.expr("whole div apart").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, frequent: DataFrame, percent: int) -> DataFrame:
    """``phrases`` but those that stand inside one longer phrase ``percent`` % of the time or more."""
    words = F.split("phrase", " ")
    inner = [(n, i, m) for n in range(3, MAX_WORDS + 1) for m in range(2, n) for i in range(1, n - m + 2)]
    parts = F.array(*(F.when(F.col("size") == n, F.array_join(F.slice("words", i, m), " ")) for n, i, m in inner))
    longer = frequent.where("size > 2").withColumn("words", words)
    longer = longer.select("lang", "n", F.explode(F.array_compact(parts)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    joined = phrases.join(longer, ["lang", "phrase"], "left")
    fragment = _wide("longer") * 100 >= _wide("a") * percent
    return joined.where(~F.coalesce(fragment, F.lit(False))).drop("longer")


def best_per_language(phrases: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores, and their ``rank``.

    Each language is ranked in parts first, so that no task sorts all of its phrases.
    """
    parts = math.isqrt(phrases.count() // most) + 1
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    ahead = phrases.withColumn("part", part)
    ahead = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ahead = ahead.where(F.col("rank") <= most).drop("part")
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most)


def collocations(docs: DataFrame, min_count: int = 30, percent: int = 80, most: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and phrases stay within a
    piece.  A NULL language counts as ``und``; NULL and empty texts have no words.
    """
    spark = docs.sparkSession
    frequent = frequent_phrases(docs, min_count)
    whole = materialize(without_fragments(scored(frequent), frequent, percent), f"{new_work_dir(spark, 'scored')}/phrases", spark)
    totals = frequent.where("size = 0").select("lang", "n")
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return best_per_language(whole, most).join(totals, "lang").select(*columns)
