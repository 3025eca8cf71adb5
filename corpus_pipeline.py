"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents its predecessor kept and its decisions take effect: toxic documents go, one document of
each near-duplicate group stays, documents with benchmark passages go, secrets are masked, and what is left is encoded.
Stages are kept as tables, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.llm.common import keep_table, read_table
from docshift.llm.decontamination import drop_contaminated
from docshift.llm.secrets import mask_secrets
from docshift.llm.simhash import keep_one_of_each_group
from docshift.llm.toxicity import drop_toxic
from docshift.llm.unigram import encode_kept_documents

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_kept_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
