"""From raw documents to a training mix: one stage after another, each written and read again.

Documents in no known language go, one document of each group of near-duplicates stays,
documents that contain benchmark text go, secrets are masked, and what remains is mixed
to target weights.  Each stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.common import read_corpus
from recordflow.llm.decontamination import drop_contaminated
from recordflow.llm.language_id import fit_language_models, keep_known_languages
from recordflow.llm.near_duplicates import drop_near_duplicates
from recordflow.llm.secret_scan import redact_secrets
from recordflow.llm.source_mixing import mixed_documents
from recordflow.session import new_work_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_known_languages(docs, fit_language_models(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret masking", mask_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; the result has a ``repeats`` column.

    The stages' tables stay in a new folder under the session's shared work folder.
    """
    folder = new_work_folder(spark, "corpus")
    docs = read_corpus(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
