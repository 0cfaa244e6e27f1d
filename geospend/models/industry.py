"""Predict an award's industry sector from its description text."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    concat_ws,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    upper,
)

from geospend.frames import get_pivot_values
from geospend.operators.cleaning import with_calendar
from geospend.schemas import AWARD_KEY
from geospend.workspace import materialize

# Number of feature hashing buckets, which also caps the distinct terms collected per award.
_NUM_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.1


def predict_sectors(transactions: DataFrame, trained_before: date) -> DataFrame:
    """Return ``sector`` and ``predicted_sector`` for every award outside the training set.

    A naive Bayes model is trained on the awards that have a sector and an action before
    ``trained_before``. Its features come from the two transaction descriptions, the product code
    and the product description.
    """
    awards = materialize(_award_terms(transactions, trained_before))
    training = awards.filter("is_training")
    holdout = awards.filter("NOT is_training")
    sectors = get_pivot_values(training, "sector")
    if len(sectors) < 2:
        constant_prediction = lit(sectors[0] if sectors else None).cast("string")
        return holdout.select(
            AWARD_KEY, "sector", constant_prediction.alias("predicted_sector")
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_BUCKETS
    )
    sector_array = lit(sectors)
    labelled = training.withColumn(
        "label", array_position(sector_array, col("sector")) - 1
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(hashing_tf.transform(labelled))
    predicted = get(sector_array, col("prediction").cast("int")).alias(
        "predicted_sector"
    )
    return model.transform(hashing_tf.transform(holdout)).select(
        AWARD_KEY, "sector", predicted
    )


def _award_terms(transactions: DataFrame, trained_before: date) -> DataFrame:
    """Return each award's ``sector``, distinct hashed ``terms`` and ``is_training`` flag."""
    description_terms = _hash_terms(
        "transaction_description", "prime_award_base_transaction_description"
    )
    product_terms = _hash_terms(
        "product_or_service_code", "product_or_service_code_description"
    )
    before_cutoff_sql = f"min(action_day) < DATE '{trained_before}'"
    return (
        with_calendar(transactions.dropna(subset=AWARD_KEY))
        .withColumn(
            "code", regexp_extract("naics_code", r"\A[0-9]{6}\z", 0).try_cast("int")
        )
        .withColumn(
            "term", explode_outer(array_union(description_terms, product_terms))
        )
        .groupBy(AWARD_KEY)
        .agg(
            expr("lpad(min(code) DIV 10000, 2, '0') AS sector"),
            expr(f"(count(code) > 0 AND {before_cutoff_sql}) IS TRUE AS is_training"),
            expr("collect_set(term) AS terms"),
        )
    )


def _hash_terms(*columns: str) -> Column:
    """Hash the words in ``columns`` into buckets, namespaced by the first column's name."""
    words = regexp_extract_all(
        upper(concat_ws(" ", *columns)), lit(r"[\p{L}\p{N}]+"), 0
    )
    return transform(
        words, lambda word: pmod(F.hash(lit(columns[0]), word), _NUM_HASH_BUCKETS)
    )
