"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.llm import stages
from barlane.llm.frames import materialize
from barlane.llm.plans import read_corpus_table

PIPELINE_STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
