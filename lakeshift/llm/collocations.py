"""Phrases whose words stand together more often than chance has it.

Every run of words is hashed as a range of a polynomial over the text, so the hashes of all runs of any
length come from the same prefix sums. The shuffle adds up bare fingerprints. Only runs whose fingerprint
is frequent are then read back from the texts as phrases; these are counted by their words, which parts
fingerprints that collide, and each keeps the smallest id of a document where it occurs.

A run can only be frequent if the runs one word shorter inside it are, so runs of three and more words
are hashed only where those are frequent. Tasks test this against a bit map of fixed size, which may let
too many runs through but never stops a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.arrays import RangeHashes, Texts, find_words, text_slices
from lakeshift.llm.tables import written
from lakeshift.session import load_table

MOST_WORDS = 3
LEAST_COUNT = 10
# A phrase is dropped if a longer one that holds it has at least this share of its occurrences.
LONGER_SHARE = 50
PHRASES_PER_LANG = 2000
UNKNOWN_LANG = "und"
# Size of the bit map of frequent fingerprints, as a power of two: 16 MB in each worker. A corpus with
# more than some 50 million frequent phrases wants more.
FILTER_BITS = 27

_PARTING = np.zeros(256, dtype=bool)
_PARTING[[0x20, 0x09]] = True
_BREAKING = np.zeros(256, dtype=bool)
_BREAKING[list(b".,;:!?\n\x0b\x0c\r")] = True


class _Runs:
    """The words of a slice of texts, lower-case and joined by single spaces, and all runs of them."""

    def __init__(self, texts: Texts, lang_codes: np.ndarray):
        words = find_words(texts, _PARTING | _BREAKING)
        sizes = words.ends - words.starts
        self.text = words.text
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        self.data = np.full(int(self.ends[-1]) if len(sizes) else 0, 0x20, dtype=np.uint8)
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters = texts.data[within + np.repeat(words.starts, sizes)]
        self.data[within + np.repeat(self.starts, sizes)] = letters + 32 * ((letters >= ord("A")) & (letters <= ord("Z"))).astype(np.uint8)
        # Words of one piece have the same number of breaks before them and the same text.
        breaks = np.cumsum(_BREAKING[texts.data])[words.starts] if len(sizes) else words.starts
        self._joined = (breaks[1:] == breaks[:-1]) & (words.text[1:] == words.text[:-1])
        self._hashes = RangeHashes(Texts(0, self.data, np.array([0, len(self.data)])))
        self._lang_codes = lang_codes

    def of(self, width: int) -> np.ndarray:
        """First words of all runs of `width` words within a piece."""
        count = max(0, len(self.starts) - width + 1)
        whole = np.ones(count, dtype=bool)
        for step in range(width - 1):
            whole &= self._joined[step: step + count]
        return np.flatnonzero(whole)

    def fingerprints(self, first: np.ndarray, width: int) -> np.ndarray:
        """64-bit values that tell language and words of the runs."""
        return self._hashes.of(self.starts[first], self.ends[first + width - 1]) ^ self._lang_codes[self.text[first]]

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        """The runs as text."""
        starts = self.starts[first]
        sizes = self.ends[first + width - 1] - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
    """Slices of batches (lang, text, ...), each with its runs."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        codes = np.array(
            [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()],
            dtype=np.uint64,
        )[langs.indices.to_numpy()] if len(batch) else np.zeros(0, dtype=np.uint64)
        for texts in text_slices(batch.column(1)):
            yield batch.slice(texts.first_row, len(texts)), _Runs(texts, codes[texts.first_row: texts.first_row + len(texts)])


def _is_set(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _promising(runs: _Runs, width: int, bits: np.ndarray | None) -> np.ndarray:
    """Runs whose two runs of one word less are frequent, as far as `bits` tells."""
    first = runs.of(width)
    for step in (0, 1) if bits is not None and width > 1 else ():
        first = first[_is_set(bits, runs.fingerprints(first + step, width - 1))]
    return first


def _count_fingerprints(widths: list[int], bits) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in _slices(batches):
            for width in widths:
                first = _promising(runs, width, bits.value if bits else None)
                found, counts = np.unique(runs.fingerprints(first, width), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])

    return count


def _read_phrases(most_words: int, bits) -> Callable:
    """Counts (lang, words, phrase, n, doc_id) of the frequent runs of each slice; words = 0 counts all words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, runs in _slices(batches):
            for width in range(most_words + 1):
                first = runs.of(max(width, 1))
                if width:
                    first = first[_is_set(bits.value, runs.fingerprints(first, width))]
                row = pa.array(runs.text[first])
                phrases = runs.phrases(first, width) if width else pa.array([""] * len(first), pa.large_string())
                found = pa.table({"lang": rows.column(0).take(row), "phrase": phrases, "doc_id": rows.column(2).take(row)})
                found = found.group_by(["lang", "phrase"]).aggregate([([], "count_all"), ("doc_id", "min")])
                for part in found.to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["lang"], pa.array(np.full(len(part), width, np.int32)), part["phrase"].cast(pa.string()),
                            part["count_all"], part["doc_id_min"],
                        ],
                        ["lang", "words", "phrase", "n", "doc_id"],
                    )

    return read


def _frequent_bits(texts: DataFrame, most_words: int, least_count: int, filter_bits: int):
    """Bit map, shared with all workers, of the fingerprints of runs that occur often enough."""
    context = texts.sparkSession.sparkContext
    bits = np.zeros(1 << (filter_bits - 3), dtype=np.uint8)
    shared = None
    for widths in [[1, 2], *([w] for w in range(3, most_words + 1))]:
        prints = texts.mapInArrow(_count_fingerprints(widths, shared), "fingerprint bigint, n bigint")
        frequent = prints.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        place = F.col("fingerprint").bitwiseAND(F.lit((1 << filter_bits) - 1))
        # One row for each 64 bits of the map at most, whatever the number of fingerprints.
        parts = frequent.groupBy(F.shiftright(place, 6).alias("part")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(fingerprint & 63 AS INT))")).alias("bits")
        )
        parts = written(parts, "frequent-bits").toArrow()
        bits.view(np.int64)[parts["part"].to_numpy()] |= parts["bits"].to_numpy()
        shared = context.broadcast(bits)
    return shared


def _scored(phrases: DataFrame, most_words: int) -> DataFrame:
    """Phrases of two and more words with the score of their weakest cut: a, l, r, n, score."""
    part = lambda begin, size: F.array_join(F.slice("parts", begin, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.where("words > 1").withColumn("parts", F.split("phrase", " ")).select("lang", "phrase", "words", "a", "doc_id", "parts", cut)
    cuts = cuts.select("lang", "phrase", "words", "a", "doc_id", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    counts = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    cuts = cuts.join(counts("head", "l"), ["lang", "head"]).join(counts("tail", "r"), ["lang", "tail"])
    exact = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "words", "a", "doc_id").agg(weakest).select(
        "lang", "phrase", "words", "a", "doc_id", "weakest.l", "weakest.r", "weakest.score"
    )


def _within_longer(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the most occurrences of one of these: (lang, phrase, longer)."""
    begin = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("begin")
    longer = phrases.where("words > 2").withColumn("parts", F.split("phrase", " ")).select("lang", "a", "words", "parts", begin)
    size = F.explode(F.sequence(F.lit(2), F.least(F.col("words") - 1, F.col("words") - F.col("begin") + 1))).alias("size")
    inner = longer.select("lang", "a", "parts", "begin", size)
    return inner.groupBy("lang", F.array_join(F.slice("parts", F.col("begin"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))


def collocations(
    docs: DataFrame,
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    per_lang: int = PHRASES_PER_LANG,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The best-bound phrases of two to `most_words` words of each language.

    `docs` has doc_id, text and lang; other columns are ignored. Texts are cut into pieces at full stops,
    commas, semicolons, colons, exclamation and question marks and line ends, and pieces into words at
    spaces and tabs, with A-Z taken as a-z. A phrase with at least `least_count` occurrences scores
    1,000,000 * a * a / (l * r), rounded down: a, l and r count the phrase and the two parts of the cut
    that gives the lowest score, on a tie the first. A phrase is left out if a longer one that holds it
    has at least half its occurrences.

    Returns lang, rank (from 1, by score, then a, then phrase), phrase, a, l, r, n (all words of the
    language), score and doc_id (the smallest id of a document that holds the phrase). Repeated rows count
    each time. A missing language is `und`; null and empty texts hold no phrases; an id may be missing. An
    empty table, or one without frequent phrases, gives an empty result.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit(UNKNOWN_LANG)).alias("lang"), docs["text"].alias("text"))
    bits = _frequent_bits(texts, most_words, least_count, filter_bits)
    texts = docs.select(F.coalesce(docs["lang"], F.lit(UNKNOWN_LANG)).alias("lang"), docs["text"].alias("text"), docs["doc_id"].alias("doc_id"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_read_phrases(most_words, bits), f"lang string, words int, phrase string, n bigint, doc_id {id_type}")
    phrases = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a"), F.min("doc_id").alias("doc_id"))
    phrases = written(phrases.where((F.col("a") >= least_count) | (F.col("words") == 0)), "phrases")
    words = phrases.where("words = 0").select("lang", F.col("a").alias("n"))
    phrases = phrases.where("words > 0")

    held = F.coalesce(100 * F.col("longer") >= LONGER_SHARE * F.col("a"), F.lit(False))
    kept = _scored(phrases, most_words).join(_within_longer(phrases), ["lang", "phrase"], "left").where(~held)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each share of a language first, so that no task ranks all phrases of a large one.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= per_lang)
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= per_lang)
    return best.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "doc_id"
    )


def collocations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Collocations of the `documents` table."""
    return collocations(load_table(spark, tables, "documents"))
