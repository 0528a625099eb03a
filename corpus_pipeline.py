"""Prepares a document corpus for training: five stages, each over all documents the one before kept.

The result of every stage is written as Parquet and read again, so a lost executor or a failed stage
costs no earlier work. `run` applies the stages to the `documents` table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshift.llm.decontamination import contained_items
from lakeshift.llm.languages import identify_languages
from lakeshift.llm.subwords import encode_subwords
from lakeshift.llm.tables import written
from lakeshift.llm.text_dedup import near_duplicates
from lakeshift.llm.toxicity import fit_on, held_out, score_toxicity
from lakeshift.session import load_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text or whose language stays uncertain."""
    return _without(docs, identify_languages(docs).where("NOT accepted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    tagger = fit_on(docs, load_table(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, score_toxicity(docs, tagger).where("predicted = 1"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the `benchmark` table."""
    return _without(docs, contained_items(docs, load_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of the remaining documents, by the merge model in the folder TOKENIZER_DIR names."""
    return encode_subwords(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("subwords", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table under `sf_dir`; returns the encoded documents."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
