"""Logistic regression classifiers that predict unknown author origins and which posts will have no retrievable text.

Both use a temporal split, training on earlier batches and holding out later ones for testing, to mirror production.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    concat_ws,
    count_if,
    lit,
    log2,
    when,
)

from placesieve.country import INDIA, Country
from placesieve.functions.locations import mentions_country
from placesieve.functions.text import terms
from placesieve.operators.corpus import build_release_corpus
from placesieve.operators.dedup import distinct_posts
from placesieve.operators.payloads import rename_payload_key
from placesieve.workspace import materialize_with_metrics, new_temp_path

FIRST_TEST_BATCH = "en_geo_2020-04-01"

_NUM_FEATURES = 1 << 17


def _assign_train_test_split(first_test_batch: str) -> Column:
    return when(col("file_name") < first_test_batch, "train").otherwise("test")


def with_predicted_probability(
    df: DataFrame, label_col: str, output_col: str, l2_penalty: float = 10.0
) -> DataFrame:
    """Replace ``tokens`` with the probability that ``label_col`` is 1, training on rows whose ``role`` is ``train``.

    Feature hashing bounds the model size regardless of vocabulary size. ``l2_penalty`` is the precision of a Gaussian
    prior on the weights, so its effect decreases as the training set grows. If the training set lacks either class,
    the probability is 0.5.
    """
    is_train = col("role") == "train"
    df, metrics = materialize_with_metrics(
        df, examples=count_if(is_train), ones=count_if(is_train & (col(label_col) == 1))
    )
    passthrough_cols = df.drop("tokens").columns
    if metrics.ones in (0, metrics.examples):
        return df.select(*passthrough_cols, lit(0.5).alias(output_col))
    features_df = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
    estimator = LogisticRegression(
        labelCol=label_col,
        regParam=l2_penalty / metrics.examples,
        standardization=False,
        tol=1e-4,
    )
    # Save and reload the model to drop its training summary, which holds the session and can't be serialized to tasks.
    model_path = new_temp_path(df.sparkSession, f"{output_col}-model")
    estimator.fit(features_df.filter(is_train)).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored_df.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias(output_col)
    )


def predict_author_origin(
    posts: DataFrame,
    payloads: DataFrame,
    country: Country = INDIA,
    first_test_batch: str = FIRST_TEST_BATCH,
) -> DataFrame:
    """Predict the probability that each released post's author is local, using only its cleaned text."""
    is_origin_unknown = col("user_location.country_code").isNull().alias("unknown")
    examples_df = build_release_corpus(
        posts, payloads, is_origin_unknown, country=country
    ).select(
        "tweet_id",
        when(col("unknown"), "unknown")
        .otherwise(_assign_train_test_split(first_test_batch))
        .alias("role"),
        country.author_flag,
        terms(col("full_text")).alias("tokens"),
    )
    return with_predicted_probability(examples_df, country.author_flag, "p_local")


def _metadata_tokens() -> Column:
    features = {
        "source": col("geo_source"),
        "author_country": col("user_location.country_code"),
        "author_city_known": col("user_location.city").isNotNull(),
        "place_tagged": col("place.country_code").isNotNull(),
        "mentions": ceil(log2(array_size("tweet_locations.country_code"))),
    }
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def predict_text_loss(
    posts: DataFrame,
    payloads: DataFrame,
    country: Country = INDIA,
    first_test_batch: str = FIRST_TEST_BATCH,
) -> DataFrame:
    """Predict the probability that no fetch returns text for each matching post, using only its dump metadata."""
    extra_cols = (
        "file_name",
        mentions_country(country).alias("matches"),
        _metadata_tokens().alias("tokens"),
    )
    ids_with_text_df = (
        rename_payload_key(payloads)
        .filter(col("full_text").isNotNull())
        .select("tweet_id")
        .distinct()
    )
    examples_df = (
        distinct_posts(posts, *extra_cols)
        .filter(col("matches") == 1)
        .join(ids_with_text_df.withColumn("text_missing", lit(0)), "tweet_id", "left")
        .select(
            "tweet_id",
            _assign_train_test_split(first_test_batch).alias("role"),
            "text_missing",
            "tokens",
        )
        .fillna(1, subset="text_missing")
    )
    return with_predicted_probability(examples_df, "text_missing", "p_missing")
