"""Production configurations of the operators, applied to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from placesieve.llm.exact_dedup import HashIndex
from placesieve.llm.mixing import weight_round_robin, plan_mix
from placesieve.llm.neighbours import NeighbourIndex
from placesieve.llm.packing import tokenize_and_chunk, pack_chunks, get_tokenizer_path
from placesieve.llm.pii import detect_pii
from placesieve.llm.pii_kinds import PII_KINDS
from placesieve.llm.quality import train_quality_model
from placesieve.llm.repeats import RepeatedSpanFinder, remove_repeated_spans
from placesieve.llm.simhash import SimHash
from placesieve.llm.toxicity import ToxicityModel
from placesieve.llm.toxicity_lexicon import train_toxicity_model
from placesieve.llm.url_filter import UrlRule, classify_pages, create_rules_df

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, max_distance=3, seed=42)

SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Label column -> (number of folds, fold held out from training).
_HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label_col]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out(label_col))
    return labels_df.select("doc_id", col(label_col).alias("label"))


def _build_predictions(
    scored_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    df = scored_df.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        col(score_col).alias("score"),
    )
    return df.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> ToxicityModel:
    """Build the grammar-based toxicity model, learning its lexicon from the training labels in ``data_dir``."""
    return train_toxicity_model(
        docs_df, _load_training_labels(spark, data_dir, "toxic")
    )


def production_mix(docs_df: DataFrame) -> DataFrame:
    """Plan the data mix: round-robin source weights 5, 2 and 1, a budget of 150% of all words, and at most 2 epochs."""
    return plan_mix(
        docs_df, weight_round_robin([5, 2, 1]), total_share=1.5, max_repeats=2
    )


def sequence_layout(docs_df: DataFrame) -> DataFrame:
    """Return the position of each document chunk in packed sequences of ``SEQUENCE_TOKENS`` byte-level tokens."""
    chunks_df = tokenize_and_chunk(
        docs_df, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pack_chunks(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a hash of the remainder."""
    deduped_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        RepeatedSpanFinder(400),
    )
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document email, IP address, card and phone counts, a hash of their spans, and all PII spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.base),
        sha2(
            format_spans(F.filter("pii_spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs_df, _load_training_labels(spark, data_dir, "quality")
    )
    return _build_predictions(model.score(docs_df), "quality_score", "quality")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 20 == 0), count=20
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical up to whitespace, and identify the one to keep in each group."""
    return HashIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).groups()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rules matching the page or its aliases."""
    classified_df = classify_pages(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to reach its source's target size."""
    plan_df = production_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("repeats")).alias("taken"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    return _build_predictions(
        toxicity_model(spark, docs_df, data_dir).score(docs_df),
        "toxicity.score",
        "toxic",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    groups_df = NEAR_DEDUP_SIMHASH.groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))
