"""How far the sources of a corpus differ in their words.

Identical texts of a language are collapsed first, with the number of copies each source has; each text
is then cut into terms once, and its counts enter every source times its copies. Sources are compared
sparsely: only terms that two sources share are paired one by one. For terms that one of them lacks,
the value depends on the other's count alone, so these are added up by count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.tables import written
from lakeshift.session import load_table

LEAST_DOCUMENTS = 3
TERMS_PER_SOURCE = 200
# Counts that a worker adds up before it hands them on; they take some 100 MB.
_MOST_COUNTS = 400_000

# Terms are runs of letters: A-Z, taken as a-z, and everything outside ASCII. All else parts them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, term, n, docs) from distinct texts (lang, text, copies: source and number)."""

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = list(n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                    pa.array([docs[term] for term in terms], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    counts, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, text, copies in zip(*batch.columns):
            text = text.as_buffer().to_pybytes()
            terms = Counter(text.translate(_TERM_BYTES).split())
            for copy in copies.as_py():
                n, docs = counts[lang.as_py(), copy["source"]]
                times, before = copy["n"], len(n)
                n.update(terms if times == 1 else {term: times * count for term, count in terms.items()})
                docs.update(terms.keys() if times == 1 else dict.fromkeys(terms, times))
                held += len(n) - before
            if held >= _MOST_COUNTS:
                yield from rows(counts)
                counts.clear()
                held = 0
    yield from rows(counts)


def _share(count: str, total: str, kept: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for counts of up to 18 digits."""
    return F.expr(f"1 + ((CAST({count} AS DECIMAL(18, 0)) + 1) * 1000000000) div CAST(greatest({total} + {kept}, 1) AS DECIMAL(19, 0))")


def _gap(p: str, q: str) -> str:
    return f"((({p}) - ({q})) * (({p}) - ({q})) div ({q}))"


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed gaps between every two sources of a language.

    A source's share of a term that it lacks is its `absent` share. Every pair starts with all terms
    counted as absent from both; terms of either source, then terms of both, correct that.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"), F.col("terms").alias("other_terms"))
    pairs = groups.join(other, "lang").where("source <> other")
    none = pairs.select(
        "lang", "source", F.col("other").alias("item"),
        F.expr(f"(kept - terms - other_terms) * {_gap('absent', 'other_absent')}").alias("value"),
    )
    by_share = terms.groupBy("lang", "source", "share", "absent").agg(F.count(F.lit(1)).alias("n"))
    one = by_share.join(other, "lang").where("source <> other").groupBy("lang", "source", "other").agg(
        F.sum(F.expr(f"n * {_gap('share', 'other_absent')}")).alias("forth"),
        F.sum(F.expr(f"n * {_gap('other_absent', 'share')}")).alias("back"),
    )
    forth = one.select("lang", "source", F.col("other").alias("item"), F.col("forth").alias("value"))
    back = one.select("lang", F.col("other").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    # One row for each term, holding one entry for each source that uses it.
    users = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("users")).where(F.size("users") > 1)
    met = users.select("lang", "users", F.explode("users").alias("a")).select("lang", "a", F.explode("users").alias("b")).where("a.source <> b.source")
    both = met.groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(
        F.sum(F.expr(
            f"{_gap('a.share', 'b.share')} - {_gap('a.share', 'b.absent')} - {_gap('a.absent', 'b.share')} + {_gap('a.absent', 'b.absent')}"
        )).alias("value")
    )
    parts = none.unionByName(forth).unionByName(back).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, terms_per_source: int = TERMS_PER_SOURCE) -> DataFrame:
    """How much each source of a language differs from every other, and its most typical terms.

    `docs` has text, lang and source; other columns are ignored, and null counts as ''. Each language
    keeps the terms of at least `least_documents` of its documents, copies included. The share of a term
    in a source or language is p = 1 + floor(10^9 * (count + 1) / (all counts + kept terms)), and the gap
    between shares p and q is floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (from 1 within source and part, by value descending,
    then item). Part 'pair' has one row for every other source, with the gaps summed over all kept terms;
    part 'term' has the source's terms with the widest gaps above their language's share, up to
    `terms_per_source`. Sources without terms take part in pairs; with a single source there are none. An
    empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Copies are counted within each source before a text's sources meet, so a much repeated text is one row for each source.
    copies = texts.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    collapsed = texts.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
    counts = collapsed.select("lang", "text", "copies").mapInArrow(_term_counts, "lang string, source string, term string, n bigint, docs bigint")
    # Partitioned by term, the counts are added up and gathered without another shuffle.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    users = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("users")
    )
    users = written(users.where(F.col("docs") >= least_documents), "kept-terms")

    langs = users.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = users.select("lang", F.explode("users").alias("user")).groupBy("lang", "user.source").agg(
        F.sum("user.n").alias("total"), F.count(F.lit(1)).alias("terms")
    )
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "kept", "lang_total"]).withColumn("absent", _share("0", "total", "kept"))
    groups = written(groups, "sources")
    terms = users.select("lang", "term", "lang_n", F.explode("users").alias("user")).select("lang", "term", "lang_n", "user.*")
    terms = terms.join(groups.drop("terms"), ["lang", "source"]).withColumn("share", _share("n", "total", "kept"))

    typical = terms.withColumn("lang_share", _share("lang_n", "lang_total", "kept")).where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_gap("share", "lang_share")).alias("value")
    )
    pairs = _pair_values(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    ranks = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    typical = typical.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= terms_per_source)
    return typical.unionByName(pairs.withColumn("rank", F.row_number().over(ranks)))


def source_divergence_job(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence of the sources of the `documents` table."""
    return source_divergence(load_table(spark, tables, "documents"))
