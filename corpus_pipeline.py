"""Turn raw documents into clean training tokens.

Quality rules, near-duplicate removal, benchmark decontamination and masking of
personal data each pass on documents with their columns; the last stage encodes
them. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm.decontamination import drop_leaking_documents
from larkspur.llm.near_dedup import keep_one_of_each_group
from larkspur.llm.personal_data import mask_personal_data
from larkspur.llm.quality_rules import keep_good_documents
from larkspur.llm.sentencepiece_codec import encode_stage
from larkspur.llm.storage import stored

STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_leaking_documents),
    ("personal_data", mask_personal_data),
    ("token_encoding", encode_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
