"""From raw documents to a training mix, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, data_dir)
and returns the documents that go on to the next stage.  ``run`` writes every
stage to the cluster's shared folder, so a lost executor or a failed stage never
costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm.decontamination import drop_contaminated
from storelens.llm.mixing import repeat_documents
from storelens.llm.pii import redact
from storelens.llm.quality_rules import keep_good_documents
from storelens.llm.simhash import drop_near_duplicates
from storelens.llm.texts import read, staged


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return repeat_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
