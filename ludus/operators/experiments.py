"""Experiment registry, user routing, metric recording, summaries and rotation.

The experiment log is an append-only table of full documents; the current
state of an experiment is its latest write (an upsert by name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.functions.hashing import sha256_mod
from ludus.functions.text import utc_timestamp
from ludus.operators.ranking import exact_percentiles

REGISTRY_COLUMNS = ["name", "control_model", "treatment_model", "traffic_fraction", "status", "created_at", "winner"]
LOG_COLUMNS = REGISTRY_COLUMNS + ["written_at"]
GROUPS = ["control", "treatment"]


def registry(log: DataFrame) -> DataFrame:
    """Latest written document per experiment name."""
    doc = F.struct(*[F.col(c) for c in REGISTRY_COLUMNS[1:]], F.col("written_at"))
    return (log.groupBy("name").agg(F.max_by(doc, F.col("written_at")).alias("d"))
            .select("name", *[F.col(f"d.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]]))


def bucket(user_id, name) -> Column:
    """Stable bucket in [0, 1): SHA-256 of 'user:experiment' as an integer, mod 1000, / 1000."""
    digest = F.sha2(F.concat(user_id, F.lit(":"), name), 256)
    return sha256_mod(digest, 1000).cast("double") / F.lit(1000.0)


def group_of(bucket_value, status, traffic_fraction) -> Column:
    """Treatment for the buckets below the traffic fraction of a running experiment, else control."""
    treated = (status == "running") & (bucket_value < traffic_fraction)
    return F.when(treated, F.lit("treatment")).otherwise(F.lit("control"))


def route(users: DataFrame, reg: DataFrame) -> DataFrame:
    """Group of every user in every experiment.

    The experiment list is small and fixed in size; it is attached to each
    user as one array (a scalar subquery) and exploded, so no join is needed.
    """
    exps = reg.agg(F.collect_list(F.struct("name", "status", "traffic_fraction")).alias("e")).scalar()
    rows = users.select("user_id", F.explode(exps).alias("x"))
    b = bucket(F.col("user_id"), F.col("x.name"))
    group = group_of(F.col("bucket"), F.col("x.status"), F.col("x.traffic_fraction"))
    return (rows.withColumn("bucket", b)
            .select("user_id", F.col("x.name").alias("experiment"), "bucket", group.alias("group_name")))


def event_metrics(events: DataFrame, reg: DataFrame) -> DataFrame:
    """Users, events by type and click rate of both groups of every running experiment.

    An event counts from the creation of the experiment on.  Events are summed per user and
    experiment before the user is routed, so a busy user is one row there.
    """
    running = reg.filter(F.col("status") == "running")
    exps = running.agg(F.collect_list(F.struct("name", "status", "traffic_fraction", "created_at"))).scalar()
    counts = {"impressions": "impression", "clicks": "click", "carts": "add_to_cart", "purchases": "purchase"}
    per_user = (events.select("user_id", "event_type", "received_at", F.explode(exps).alias("x"))
                .filter(F.col("received_at") >= F.col("x.created_at"))
                .groupBy("user_id", F.col("x.name").alias("experiment"), F.col("x.status").alias("status"),
                         F.col("x.traffic_fraction").alias("traffic_fraction"))
                .agg(*[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counts.items()]))
    group = group_of(bucket(F.col("user_id"), F.col("experiment")), F.col("status"), F.col("traffic_fraction"))
    summed = (per_user.groupBy("experiment", group.alias("group_name"))
              .agg(F.count(F.lit(1)).alias("n_users"), *[F.sum(name).alias(name) for name in counts]))
    grid = running.select(F.col("name").alias("experiment"), F.explode(F.array(*map(F.lit, GROUPS))).alias("group_name"))
    filled = grid.join(summed, ["experiment", "group_name"], "left").na.fill(0, ["n_users", *counts])
    return filled.withColumn("ctr", F.try_divide("clicks", "impressions"))


def accepted_metrics(metrics: DataFrame, log: DataFrame) -> DataFrame:
    """Metric values kept by the experiment documents.

    A value counts when its experiment is a logged name, its group is
    control or treatment, it is not null, and it was recorded at or after the
    latest creation of that experiment (a re-creation discards older values).
    """
    created = (log.filter((F.col("status") == "running") & (F.col("created_at") == F.col("written_at")))
               .groupBy("name").agg(F.max("written_at").alias("_created")))
    kept = (metrics.filter(F.col("group_name").isin(GROUPS) & F.col("value").isNotNull())
            .join(created.withColumnRenamed("name", "experiment"), "experiment")
            .filter(F.col("recorded_at") >= F.col("_created")))
    return kept.select("experiment", "group_name", "metric", "value", "user_id", "recorded_at")


def summarize(values: DataFrame) -> DataFrame:
    """Mean, population std, count, median and 95th percentile per (experiment, group, metric).

    Moments are partial aggregates; the percentiles are exact and computed by
    ``exact_percentiles``, which never holds a whole group in one task.
    """
    keys = ["experiment", "group_name", "metric"]
    moments = values.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                                        F.count(F.lit(1)).alias("n"))
    pct = exact_percentiles(values, keys, "value", [0.5, 0.95]).drop("n")
    return moments.join(pct, keys).select(*keys, "mean", "std", "n", "p50", "p95")


def lift(summary: DataFrame) -> DataFrame:
    """Treatment minus control mean per (experiment, metric) that has both groups."""
    c = summary.filter(F.col("group_name") == "control").select(
        "experiment", "metric", F.col("mean").alias("control_mean"), F.col("n").alias("n_control"))
    t = summary.filter(F.col("group_name") == "treatment").select(
        "experiment", "metric", F.col("mean").alias("treatment_mean"), F.col("n").alias("n_treatment"))
    j = c.join(t, ["experiment", "metric"])
    diff = F.col("treatment_mean") - F.col("control_mean")
    return j.select("experiment", "metric", "control_mean", "treatment_mean", diff.alias("diff"),
                    F.when(F.col("control_mean") != 0, diff / F.col("control_mean") * 100).alias("rel_pct"),
                    "n_control", "n_treatment")


def rotate(reg: DataFrame, new_version: str = "v20260501_020000",
           now: str = "2026-05-01 00:00:00") -> DataFrame:
    """New log documents: conclude the running experiment with the smallest name
    (its treatment wins and becomes the control) and start one for ``new_version``."""
    ts = utc_timestamp(now)
    running = reg.filter(F.col("status") == "running")
    first = running.agg(F.min_by(F.struct(*[F.col(c) for c in REGISTRY_COLUMNS]), F.col("name")).alias("r"))
    concluded = (first.filter(F.col("r").isNotNull())
                 .select(F.col("r.name").alias("name"), F.col("r.control_model").alias("control_model"),
                         F.col("r.treatment_model").alias("treatment_model"),
                         F.col("r.traffic_fraction").alias("traffic_fraction"), F.lit("concluded").alias("status"),
                         F.col("r.created_at").alias("created_at"), F.col("r.treatment_model").alias("winner"),
                         ts.alias("written_at")))
    control = F.coalesce(first.select(F.col("r.treatment_model")).scalar(), F.lit("v1.0"))
    spark = reg.sparkSession
    started = spark.range(1).select(
        F.lit("exp_" + new_version).alias("name"), control.alias("control_model"),
        F.lit(new_version).alias("treatment_model"), F.lit(0.1).alias("traffic_fraction"),
        F.lit("running").alias("status"), ts.alias("created_at"), F.lit(None).cast("string").alias("winner"),
        ts.alias("written_at"))
    return concluded.unionByName(started)
