"""Language identification that weighs the text together with what surrounds it.

Four kinds of evidence add up as log-odds for each language:

* the text: likelihood of its byte sequences under a model of every language
* the declared language: how often texts that read like each language carry that declaration
* the address suffix: likewise for the end of the host name
* the host: which languages its other texts are in, smoothed towards its domain and that towards
  all texts, so that a small host leans on its surroundings

Everything but the text models is counted over all rows by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.arrays import mix, text_slices
from lakeshift.llm.tables import written
from lakeshift.session import load_table

# The text models are fitted on at most so many rows of each language, none longer than this.
TRAINING_ROWS = 400
TRAINING_BYTES = 20_000
# A language needs so many different training texts, however large the table is. Of more languages than
# can be told apart at once, the most frequent are known; texts in others count as unknown.
LEAST_TEXTS = 5
MOST_LANGUAGES = 200
LEAST_CONFIDENCE = 0.5

SEQUENCE_BYTES = 4
TABLE_SIZE = 1 << 16
# Overlapping sequences repeat each other's evidence; it counts for so much less.
OVERLAP = 4.0
# How many texts of the wider group a host's or declaration's own counts are mixed with.
SMOOTHING = 10.0

_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)


def _sequences(data: np.ndarray) -> np.ndarray:
    """Table places of the byte sequences that begin at each byte; those without any letter share one."""
    code = np.zeros(len(data) + SEQUENCE_BYTES, dtype=np.uint64)
    code[: len(data)] = np.where(_LETTER[data], _LOWER[data], 32)
    joined = code[: len(data)].copy()
    for k in range(1, SEQUENCE_BYTES):
        joined = joined * np.uint64(256) + code[k: len(data) + k]
    return (mix(joined) % np.uint64(TABLE_SIZE)).astype(np.int64)


def _training_texts(rows: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages with enough texts to learn from, and a bounded choice of these: (declared, text).

    Texts are chosen by the smallest hashes of each language, all languages in the same passes.
    """
    texts = rows.where(F.col("declared").isNotNull() & F.octet_length("text").between(200, TRAINING_BYTES))
    hashes = texts.select("declared", F.xxhash64("text").alias("hash")).distinct()
    common = hashes.groupBy("declared").count().where(F.col("count") >= LEAST_TEXTS)
    languages = sorted(r["declared"] for r in common.orderBy(F.desc("count"), "declared").limit(MOST_LANGUAGES).collect())
    rank = F.row_number().over(Window.partitionBy("declared").orderBy("hash"))
    first = hashes.where(F.col("declared").isin(languages)).withColumn("rank", rank).where(F.col("rank") <= TRAINING_ROWS)
    last = first.groupBy("declared").agg(F.max("hash").alias("last"))  # one row a language
    chosen = texts.join(F.broadcast(last), "declared").where(F.xxhash64("text") <= F.col("last"))
    return languages, chosen.select("declared", "text").distinct()


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch.column(0).unique():
            own = batch.filter(pc.equal(batch.column(0), language))
            for part in text_slices(own.column(1)):
                places, counts = np.unique(_sequences(part.data), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(places)), pa.array(places), pa.array(counts)], ["declared", "place", "n"]
                )


def train_text_models(languages: list[str], texts: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of byte sequences: one row a language, against the mean over languages.

    A last row stands for unknown languages, in which all sequences are equally likely: it wins where a
    text is full of sequences that no language knows.
    """
    counts = np.zeros((len(languages), TABLE_SIZE))
    found = texts.mapInArrow(_count_sequences, "declared string, place bigint, n bigint").groupBy("declared", "place").agg(F.sum("n").alias("n")).toArrow()
    row = pc.index_in(found["declared"], pa.array(languages, pa.string()))
    counts[row.to_numpy(), found["place"].to_numpy()] = found["n"].to_numpy()
    shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * TABLE_SIZE)
    mean = shares.mean(0)
    return np.log(np.vstack([shares, np.full(TABLE_SIZE, 1 / TABLE_SIZE)]) / mean)


def _host(address: Column) -> Column:
    """The lower-case host name of an address; an address without a scheme is a host itself."""
    return F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]+)", 1))


def identify_languages(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    declared: str | Column = "lang", address: str | Column = "source",
) -> DataFrame:
    """Per input row: the id, language, confidence (its posterior probability), declared and accepted.

    `declared` is the language a page or record claims, `address` its address or the name of its
    source. Either may be null or wrong and then counts for little. Languages are those that at
    least five different texts of some length declare, whatever their share. A text that fits none of
    them has a null language. A row is accepted if its text has a letter, its language is known and the
    confidence is 0.5 or more. Null and empty texts get the language their surroundings suggest and are not
    accepted; without any declared language in the table, all languages are null and nothing is.
    """
    as_column = lambda x: F.col(x) if isinstance(x, str) else x
    known = F.nullif(F.lower(F.trim(as_column(declared))), F.lit(""))
    rows = rows.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), known.alias("declared"), F.nullif(_host(as_column(address)), F.lit("")).alias("host"))
    id_type = rows.schema["id"].dataType.simpleString()
    languages, texts = _training_texts(rows)
    if not languages:
        nothing = F.lit(None).cast("string")
        return rows.select(F.col("id").alias(id_column), nothing.alias("language"), F.lit(0.0).alias("confidence"), "declared", F.lit(False).alias("accepted"))

    models = rows.sparkSession.sparkContext.broadcast(train_text_models(languages, texts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                places, starts = _sequences(part.data), part.bounds
                sums = [np.diff(np.r_[0.0, np.cumsum(model[places])][starts]) / OVERLAP for model in models.value]
                letters = np.diff(np.r_[0, np.cumsum(_LETTER[part.data])][starts]) > 0
                sums = np.stack(sums, 1) * letters[:, None]
                cut = slice(part.first_row, part.first_row + len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[cut] for i in (0, 2, 3)), pa.array(letters), pa.array(list(sums), pa.list_(pa.float64()))],
                    ["id", "declared", "host", "has_letters", "text_odds"],
                )

    read_rows = written(rows.mapInArrow(read, f"id {id_type}, declared string, host string, has_letters boolean, text_odds array<double>"), "text-odds")

    each = range(len(languages) + 1)  # the last one is unknown

    def shares(odds: Column) -> Column:
        """Probabilities from log-odds."""
        return F.transform(odds, lambda x: F.exp(x - F.array_max(odds)))

    def normal(weights: Column) -> Column:
        return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))

    suffix, domain = F.substring_index("host", ".", -1), F.substring_index("host", ".", -2)
    scored = read_rows.withColumn("likely", shares(F.col("text_odds"))).withColumn("likely", normal(F.col("likely")))
    scored = scored.withColumns({"suffix": suffix, "domain": domain})
    sums = [F.sum(F.when(F.col("has_letters"), F.col("likely")[i]).otherwise(0.0)).alias(f"n{i}") for i in each]
    # Hosts are grouped once; domains, suffixes and the whole are sums over hosts.
    hosts = written(scored.groupBy("host", "domain", "suffix").agg(*sums), "host-languages")
    again = [F.sum(f"n{i}").alias(f"n{i}") for i in each]
    overall = hosts.agg(*again).first()
    overall = np.array([overall[i] or 0.0 for i in each]) + 1.0
    overall = (overall / overall.sum()).tolist()
    vector = lambda name: F.array(*(F.col(f"n{i}") for i in each)).alias(name)

    def mixed(own: str, wider: Column) -> Column:
        """Language shares of a group, mixed with those of the wider group it belongs to."""
        own_counts = F.coalesce(F.col(own), F.array(*(F.lit(0.0) for _ in each)))
        return normal(F.zip_with(own_counts, wider, lambda n, w: n + SMOOTHING * w))

    everywhere = F.array(*map(F.lit, overall))
    domains = hosts.where("host IS NOT NULL").groupBy("domain").agg(*again).select("domain", vector("domain_counts"))
    priors = (
        hosts.where("host IS NOT NULL").select("host", "domain", vector("host_counts")).join(domains, "domain")
        .select("host", mixed("host_counts", mixed("domain_counts", everywhere)).alias("prior"))
    )

    def evidence(counts: DataFrame, key: str) -> DataFrame:
        """How much likelier each language makes a value of `key` than it is overall, as log-odds."""
        odds = F.zip_with(mixed("counts", everywhere), everywhere, lambda p, w: F.log(p / w))
        return counts.select(key, vector("counts")).select(key, odds.alias(f"{key}_odds"))

    declarations = evidence(scored.where("declared IS NOT NULL").groupBy("declared").agg(*sums), "declared")
    # The end of a name says something only if it is one of several parts.
    suffixes = evidence(hosts.where("host IS NOT NULL AND suffix <> host").groupBy("suffix").agg(*again), "suffix")

    none = F.array(*(F.lit(0.0) for _ in each))
    joined = scored.join(priors, "host", "left").join(declarations, "declared", "left").join(suffixes, "suffix", "left")
    prior = F.transform(F.coalesce("prior", everywhere), lambda p: F.log(p))
    total_odds = prior
    for part in ("text_odds", "declared_odds", "suffix_odds"):
        total_odds = F.zip_with(total_odds, F.coalesce(part, none), lambda a, b: a + b)
    joined = joined.select("id", "declared", "has_letters", total_odds.alias("odds")).select("id", "declared", "has_letters", normal(shares(F.col("odds"))).alias("posterior"))
    confidence = F.array_max("posterior")
    best = F.array_position("posterior", confidence).cast("int")
    is_known = best <= len(languages)
    return joined.select(
        F.col("id").alias(id_column), F.get(F.array(*map(F.lit, languages)), best - 1).alias("language"),
        confidence.alias("confidence"), "declared",
        (F.col("has_letters") & is_known & (confidence >= LEAST_CONFIDENCE)).alias("accepted"),
    )


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the `documents` table; the source stands for the host."""
    return identify_languages(load_table(spark, tables, "documents"))


def page_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the `pages` table, with the language its markup declares and its address."""
    pages = load_table(spark, tables, "pages")
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    pages = pages.select("page_id", "url", plain.alias("text"), declared.alias("lang"))
    return identify_languages(pages, "page_id", "text", "lang", "url")
