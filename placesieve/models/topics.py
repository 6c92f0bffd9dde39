"""Topic modelling with latent Dirichlet allocation (LDA), and topic shares over time."""

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.dates import batch_date, week_start
from placesieve.models.vocabulary import count_document_frequencies, with_content_terms
from placesieve.workspace import cached, materialize

_NUM_FEATURES = 1 << 17


def _hash_term(term: Column) -> Column:
    return pmod(F.hash(term), lit(_NUM_FEATURES)).cast("string")


def _get_feature_names(texts: DataFrame) -> dict[str, str]:
    """Map each non-empty hash bucket to its most frequent term, in descending order of document frequency."""
    terms_by_feature = count_document_frequencies(texts).groupBy(
        _hash_term(col("term"))
    )
    top_terms = terms_by_feature.agg(
        F.min(struct(-col("texts"), "term")).alias("commonest")
    ).collect()
    return {
        feature: most_frequent.term
        for feature, most_frequent in sorted(top_terms, key=lambda row: row.commonest)
    }


def _describe_topics(
    model: LDAModel, vocabulary: list[str], length: int = 10
) -> list[str]:
    """Describe each topic by its ``length`` most distinctive terms relative to the whole corpus."""
    weights = model.topicsMatrix().toArray()
    topic_probs = weights / weights.sum(axis=0)
    corpus_probs = weights.sum(axis=1, keepdims=True) / weights.sum()
    top_indices = np.argsort(-topic_probs * np.log(topic_probs / corpus_probs), axis=0)[
        :length
    ]
    return [
        " ".join(vocabulary[index] for index in term_indices)
        for term_indices in top_indices.T
    ]


def _with_topic_distributions(
    texts: DataFrame, topics: int, iterations: int
) -> tuple[DataFrame, list[str]]:
    """Fit LDA and return the texts with a topic ``mixture`` (``[null]`` if no terms), and the topic descriptions."""
    feature_names = _get_feature_names(texts)
    null_mixture = array(lit(None).cast("double"))
    if not feature_names:
        return texts.withColumn("mixture", null_mixture), [""]
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(feature_names), inputCol="terms", outputCol="features", binary=True
    )
    vectors = vectorizer.transform(
        texts.withColumn("terms", transform("terms", _hash_term))
    )
    model = LDA(
        k=topics, maxIter=iterations, subsamplingRate=0.25, learningOffset=1.0, seed=1
    ).fit(vectors)
    mixture = when(
        size("terms") > 0, vector_to_array(col("topicDistribution"))
    ).otherwise(null_mixture)
    return model.transform(vectors).withColumn("mixture", mixture), _describe_topics(
        model, list(feature_names.values())
    )


def compute_weekly_topics(
    corpus: DataFrame, country: Country = INDIA, topics: int = 15, iterations: int = 20
) -> DataFrame:
    """Return each topic's ``top_terms`` and mean ``share`` per week and author origin.

    All terms are used, hashed to a fixed number of features. For each week and origin, shares are averaged over
    ``text_rows`` and sum to 1. Rows with only numbers and stop words get a null topic, and undated batches get a null
    week. The model is trained on deduplicated texts so that a heavily reposted text doesn't become its own topic.
    Set ``topics`` higher than the number you expect: extra topics absorb noise, while too few merge distinct ones.
    """
    group_cols = ["week_start", country.author_flag]
    # The `uses` array has at most two entries per week, regardless of how often the text was posted.
    distinct_texts = (
        corpus.withColumn("week_start", week_start(batch_date(col("file_name"))))
        .groupBy("full_text", *group_cols)
        .agg(count("*").alias("rows"))
        .groupBy("full_text")
        .agg(collect_list(struct(*group_cols, "rows")).alias("uses"))
    )
    with cached(with_content_terms(distinct_texts)) as texts:
        mixtures, descriptions = _with_topic_distributions(texts, topics, iterations)
        share = F.sum(col("weight") * col("rows")) / F.sum("rows")
        # Mixtures are never empty, but a non-outer explode adds a check that would run LDA inference twice more.
        return materialize(
            mixtures.select(
                posexplode_outer("mixture").alias("position", "weight"), "uses"
            )
            .withColumn("topic_id", when(col("weight").isNotNull(), col("position")))
            .select(inline("uses"), "topic_id", "weight")
            .groupBy(*group_cols, "topic_id")
            .agg(F.sum("rows").alias("text_rows"), share.alias("share"))
            .withColumn("top_terms", get(lit(descriptions), "topic_id"))
        )
