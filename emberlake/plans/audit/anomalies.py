"""Anomaly detection that scores each caller's daily activity against its baseline.

Both models are frequency tables. Each caller's frequencies are smoothed with pseudocounts from the
global distribution, so new callers are scored against the global baseline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.times import HOUR, period_number, utc_date
from emberlake.operators.fitting import standard_scores
from emberlake.operators.joins import lookup
from emberlake.operators.ranking import with_rank
from emberlake.plans.audit.records import filter_timestamped_records, with_caller
from emberlake.sources.landed import read_landed
from emberlake.storage.scratch import materialize

SCORE_FROM = date(2025, 2, 22)


def action_surprise(
    records: DataFrame, score_from: date, prior_calls: float = 10.0
) -> DataFrame:
    """Score each caller's daily actions from ``score_from`` onward against its history before that date.

    A call's surprisal is the negative log probability of its action for that caller.
    """
    calls = filter_timestamped_records(with_caller(records)).filter(
        F.col("event_name").isNotNull()
    )
    event_date = utc_date("event_ts")
    scoring_date = F.when(
        event_date >= F.lit(score_from.isoformat()).cast("date"), event_date
    ).alias("event_date")
    counts = materialize(
        calls.groupBy("principal_id", "event_name", scoring_date).agg(
            F.count("*").alias("calls")
        )
    )

    training = counts.filter(F.col("event_date").isNull()).drop("event_date")
    actions = training.groupBy("event_name").agg(F.sum("calls").alias("action_calls"))
    callers = training.groupBy("principal_id").agg(F.sum("calls").alias("caller_calls"))
    scoring = counts.filter(F.col("event_date").isNotNull())
    scoring = lookup(
        scoring,
        training.withColumnRenamed("calls", "own_calls"),
        ["principal_id", "event_name"],
        "left",
    )
    scoring = lookup(
        lookup(scoring, actions, "event_name", "left"), callers, "principal_id", "left"
    ).fillna(0)

    # Laplace smoothing: add one pseudocount per known action, plus one for unseen actions.
    smoothed_total = actions.agg(
        F.zeroifnull(F.sum("action_calls")) + F.count("*") + 1
    ).scalar()
    global_prob = (F.col("action_calls") + 1) / smoothed_total
    surprisal = _surprise(
        F.col("own_calls"), F.col("caller_calls"), global_prob, prior_calls
    )
    return (
        scoring.withColumn("surprise", surprisal)
        .groupBy("principal_id", "event_date")
        .agg(
            F.sum("calls").alias("call_count"),
            F.sum(F.when(F.col("own_calls") == 0, F.col("calls")).otherwise(0)).alias(
                "unseen_calls"
            ),
            (F.sum(F.col("surprise") * F.col("calls")) / F.sum("calls")).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
        )
    )


def behaviour_features() -> dict[str, Column]:
    """Return the categorical features used to model caller behaviour."""
    return {
        "hour": F.pmod(period_number("event_ts", HOUR), F.lit(24)).cast("string"),
        "region": F.col("aws_region"),
        "address": F.col("source_ip_address"),
        "agent": F.col("user_agent"),
        "outcome": F.col("error_code"),
    }


def compute_daily_divergence(
    records: DataFrame, prior_days: float = 1.0, prior_calls: float = 5.0
) -> DataFrame:
    """Compute ``<feature>_surprise`` per caller and day, relative to that caller's other days.

    The metric is the Kullback-Leibler divergence of the day's distribution from the baseline.
    Days are weighted equally and the scored day is left out, so a burst of calls can neither mask
    itself nor dominate the global baseline. Small samples are noisy, so the divergence is shrunk
    toward zero: it is halved for a day with ``prior_calls`` calls.
    """
    features = behaviour_features()
    day_key = ["principal_id", "event_date"]
    feature_structs = (
        F.struct(
            F.lit(name).alias("trait"), F.coalesce(value, F.lit("")).alias("value")
        )
        for name, value in features.items()
    )
    counts = (
        filter_timestamped_records(with_caller(records))
        .select(
            "principal_id",
            utc_date("event_ts").alias("event_date"),
            F.inline(F.array(*feature_structs)),
        )
        .groupBy(*day_key, "trait", "value")
        .agg(F.count("*").alias("calls"))
    )
    totals = counts.groupBy(day_key).agg(
        (F.sum("calls") / len(features)).cast("long").alias("call_count")
    )
    share = F.col("share")
    frequencies = materialize(
        lookup(counts, totals, day_key).withColumn(
            "share", F.col("calls") / F.col("call_count")
        )
    )

    day_count = F.round(F.sum(share) / len(features)).cast("long")
    enriched = frequencies
    for keys, agg_expr in (
        (["principal_id", "trait", "value"], F.sum(share).alias("own_weight")),
        (["trait", "value"], F.sum(share).alias("overall_weight")),
        (["principal_id"], (day_count - 1).alias("other_days")),
    ):
        enriched = lookup(enriched, frequencies.groupBy(keys).agg(agg_expr), keys)

    global_prob = (F.col("overall_weight") - share + 1) / frequencies.agg(
        day_count + 1
    ).scalar()
    surprisal = _surprise(
        F.col("own_weight") - share, F.col("other_days"), global_prob, prior_days
    )
    shrinkage_factor = F.col("call_count") / (F.col("call_count") + prior_calls)
    return (
        enriched.withColumn(
            "divergence", shrinkage_factor * share * (F.log(share) + surprisal)
        )
        .groupBy(*day_key, "call_count", "other_days")
        .agg(
            *(
                F.sum(F.when(F.col("trait") == name, F.col("divergence"))).alias(
                    f"{name}_surprise"
                )
                for name in features
            )
        )
    )


def rank_behaviour_outliers(records: DataFrame) -> DataFrame:
    """Rank all caller-days by ``score`` and report the top contributing feature.

    The score is the sum of the positive z-scores of each feature's divergence. Standardizing keeps
    high-variance features from dominating more stable ones.
    """
    divergences = materialize(compute_daily_divergence(records))
    features = list(behaviour_features())
    z_scores = standard_scores(
        divergences, [f"{feature}_surprise" for feature in features]
    )
    clipped_scores = [F.greatest(z_score, F.lit(0.0)) for z_score in z_scores]
    top_feature = F.array_max(
        F.arrays_zip(
            F.array(*clipped_scores).alias("excess"), F.lit(features).alias("trait")
        )
    )
    scored = divergences.withColumns(
        {
            "score": F.round(sum(clipped_scores), 6),
            "main_reason": F.when(top_feature["excess"] > 0, top_feature["trait"]),
        }
    )
    return with_rank(
        scored, [F.desc("score"), "principal_id", "event_date"], "outlier_rank"
    )


def _surprise(
    observed_count: Column,
    observed_total: Column,
    prior_prob: Column,
    prior_weight: float,
) -> Column:
    return -F.log(
        (observed_count + prior_weight * prior_prob) / (observed_total + prior_weight)
    )


def audit_action_surprise(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Score each caller's daily actions by surprisal, starting from the cutoff date."""
    return action_surprise(read_landed(spark, data_dir, "audit_records"), score_from)


def audit_behaviour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank caller-days by anomalous hours, regions, addresses, user agents and errors."""
    return rank_behaviour_outliers(read_landed(spark, data_dir, "audit_records"))
