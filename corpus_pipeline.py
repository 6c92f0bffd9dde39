"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession

from placesieve.llm import queries
from placesieve.llm.exact_dedup import HashIndex
from placesieve.llm.mixing import apply_mix
from placesieve.llm.tables import store
from placesieve.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the toxicity model flags."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, docs, sf_dir), queries.SCORE_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace differences."""
    return HashIndex.build(docs).kept_documents()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per SimHash cluster."""
    return queries.NEAR_DEDUP_SIMHASH.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    return apply_mix(docs, queries.production_mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each stage's output to Parquet and reading it back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
