"""From raw documents to packed training sequences, in five stages.

Rejects poor documents, keeps one of each group of near-duplicates, replaces
secrets, mixes the sources to their weights and packs what is left.  Each stage
is written as Parquet and read again by the next, so a lost executor never sets
a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay_spark.llm import line_quality, mixing, packing, secret_tagger, simhash
from assay_spark.llm.queries import tokenizer_json
from assay_spark.llm.row_keys import file_position
from assay_spark.plans.output import write_table
from assay_spark.session import work_path
from assay_spark.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_quality.keep_documents(docs, row=file_position())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_tagger.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, row=file_position())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", replace_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name.replace(" ", "_"))
    return docs
