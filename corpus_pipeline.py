"""The corpus pipeline: from raw documents to token ids, one stored table per stage.

Every stage takes the documents that the stage before kept. Its result is
written as Parquet and read again, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm.decontaminate import drop_contaminated
from bidlens.llm.near_duplicates import drop_near_duplicates
from bidlens.llm.personal_data import redact
from bidlens.llm.toxicity import drop_toxic
from bidlens.llm.word_table import encode_corpus
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("encoding", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for position, (name, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{position}_{name}")
    return docs
