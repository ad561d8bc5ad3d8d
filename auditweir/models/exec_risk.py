"""Predict the probability that an exec is harmful, using logistic regression trained on analyst verdicts."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)

from auditweir.functions.addresses import is_internal
from auditweir.functions.ecs import command_line, is_exec
from auditweir.functions.times import timestamp_literal
from auditweir.plans.ordered import get_latest_per_key
from auditweir.plans.scratch import materialize

NUM_HASHED_FEATURES = 2**16


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed request's latest harmful or benign verdict as `label`, with its review time."""
    conclusive = reviews.filter(col("verdict").isin("harmful", "benign"))
    latest = get_latest_per_key(conclusive, ["event_id"], ["reviewed_at", "review_id"])
    return latest.select("event_id", col("verdict").alias("label"), "reviewed_at")


def labels(reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Return each reviewed request's `label` and `split`: train if labelled before `test_from`, otherwise test."""
    split = when(col("reviewed_at") < timestamp_literal(test_from), "train").otherwise(
        "test"
    )
    return verdicts(reviews).select("event_id", "label", split.alias("split"))


def extract_exec_features(events: DataFrame) -> DataFrame:
    """Return one row per exec request, with its command tokens and categorical features in `traits`.

    Numbers in the command are masked, so that a different host number or port does not hide a known attack pattern.
    """
    input_cols = [
        "exec_command",
        "user_name",
        "source_ip",
        "user_agent",
        "event_time",
        "approved_exec",
        "outcome",
    ]
    execs = events.filter(is_exec() & col("event_id").isNotNull())
    # These values are the same across a request's audit stages, but may be null in some stages.
    requests = execs.groupBy("event_id").agg(
        *[F.min(name).alias(name) for name in input_cols]
    )
    command = regexp_replace(lower(command_line()), r"\d+", "0")
    features = {
        "command": xxhash64(command),
        "user": col("user_name"),
        "service_account": col("user_name").startswith("system:serviceaccount:"),
        "internal": is_internal(col("source_ip")),
        "client": substring_index("user_agent", "/", 1),
        "quarter_of_day": floor(pmod(unix_seconds("event_time"), lit(86_400)) / 21_600),
        "approved": col("approved_exec"),
        "outcome": col("outcome"),
    }
    feature_tokens = array(
        *[
            concat_ws("=", lit(f"#{name}"), value.cast("string"))
            for name, value in features.items()
        ]
    )
    command_tokens = regexp_extract_all(
        coalesce(command, lit("")), lit(r"[\p{L}\d_]+|[^\p{L}\d_\s]+"), 0
    )
    return requests.select(
        "event_id", array_union(feature_tokens, command_tokens).alias("traits")
    )


def train(execs: DataFrame, labelled: DataFrame, model_path: str) -> None:
    """Fit the model on the train split only and save it to `model_path`, which must not already exist."""
    examples = execs.join(labelled.filter("split = 'train'"), "event_id").selectExpr(
        "event_id", "traits", "double(label = 'harmful') AS harmful"
    )
    # Add one featureless example per class as a uniform prior, so the fit is defined even if a class is missing.
    prior = execs.sparkSession.range(2, numPartitions=1).selectExpr(
        "string(id)", "array()", "double(id)"
    )
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            labelCol="harmful",
            regParam=0.003,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    # Repartition and sort so that floating-point sums, and hence the model, do not depend on the join strategy.
    examples = materialize(
        examples.union(prior).repartition("event_id").sortWithinPartitions("event_id")
    )
    Pipeline(stages=stages).fit(examples).save(model_path)


def score(execs: DataFrame, model_path: str) -> DataFrame:
    """Score execs with a saved model, returning each `event_id` and its `risk` from 0 to 1."""
    predictions = PipelineModel.load(model_path).transform(execs)
    return predictions.select(
        "event_id", F.round(vector_to_array(col("probability"))[1], 6).alias("risk")
    )
