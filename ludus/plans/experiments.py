"""Experiment queries: registry, routing, accepted metrics, summaries, lift and rotation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators import experiments as ex
from ludus.plans.events import EVENT_CTES_SQL, game_events
from ludus.session import new_run_dir, path_exists
from ludus.sources.tables import SCHEMAS, read_table

RELEASES = ["v20260501_020000", "v20260508_020000", "v20260515_020000"]


def experiment_registry(spark: SparkSession, root: str) -> DataFrame:
    """Current document of every experiment (latest write per name)."""
    return ex.registry(read_table(spark, root, "experiment_log"))


def route_users(spark: SparkSession, root: str) -> DataFrame:
    """Control or treatment of every library user in every experiment."""
    users = read_table(spark, root, "user_libraries").select("user_id").distinct()
    return ex.route(users, experiment_registry(spark, root))


def record_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metric values the experiment documents keep."""
    return ex.accepted_metrics(read_table(spark, root, "experiment_metrics"),
                               read_table(spark, root, "experiment_log"))


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, count, median and p95 per experiment, group and metric."""
    return ex.summarize(record_metrics(spark, root))


def experiment_lift(spark: SparkSession, root: str) -> DataFrame:
    """Treatment versus control mean per experiment and metric."""
    return ex.lift(experiment_summary(spark, root))


def rotate_experiment(spark: SparkSession, root: str, new_version: str = "v20260501_020000",
                      now: str = "2026-05-01 00:00:00") -> DataFrame:
    """Log documents written when a new version is published."""
    return ex.rotate(experiment_registry(spark, root), new_version, now)


def experiment_event_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Users, impressions, clicks, carts, purchases and click rate per group of each running experiment."""
    # Copies of an entry are equal, so they can be checked first and compared by the few columns that count.
    checked = ev.valid_events(game_events(spark, root)).select("msg_id", "user_id", "event_type", "received_at")
    return ex.event_metrics(ev.distinct_events(checked), experiment_registry(spark, root))


def full_log(spark: SparkSession, root: str, appended: str) -> DataFrame:
    """The experiment log under ``root`` with the documents that releases appended."""
    log = read_table(spark, root, "experiment_log")
    if not path_exists(spark, appended):
        return log
    return log.unionByName(spark.read.schema(SCHEMAS["experiment_log"]).parquet(appended))


def experiment_rollout(spark: SparkSession, root: str, releases: list[str] | None = None,
                       appended: str | None = None) -> DataFrame:
    """Rotate the experiments for each release in turn, append the documents and read the registry back.

    ``appended`` is the folder that grows with the log; releases may come in one call or in several.
    """
    folder = appended or f"{new_run_dir(spark, 'rollout')}/experiment_log"
    for version in RELEASES if releases is None else releases:
        released = dt.datetime.strptime(version, "v%Y%m%d_%H%M%S").isoformat(sep=" ")
        documents = ex.rotate(ex.registry(full_log(spark, root, folder)), version, released)
        documents.write.mode("append").parquet(folder)
    return ex.registry(full_log(spark, root, folder))


def _bucket_sql(text: str) -> str:
    """DuckDB expression: SHA-256 of ``text`` as an unsigned integer, mod 1000, by Horner's rule."""
    acc = "0"
    for i in range(8):
        chunk = f"CAST('0x' || substr(sha256({text}), {8 * i + 1}, 8) AS BIGINT)"
        acc = f"(({acc}) * 296 + {chunk}) % 1000"
    return acc


def create_experiment(spark: SparkSession, root: str, now: str = "2026-05-15 08:30:00", name: str = "v2_test", control_model: str = "v1.0",
                      traffic_fraction: float = 0.1, log: str | None = None) -> DataFrame:
    """Start an experiment for the model trained at ``now`` (UTC), and count the users in both groups of every running one.

    The experiment's document is appended to the log at ``log``, by default a new copy of the one
    under ``root``; nothing else is changed.
    """
    if log is None:
        log = new_run_dir(spark, "experiment-log")
        read_table(spark, root, "experiment_log").write.parquet(log)
    at = dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc)
    document = (name, control_model, model_version(at), traffic_fraction, "running", at, None, at)
    spark.createDataFrame([document], SCHEMAS["experiment_log"]).write.mode("append").parquet(log)

    running = ex.registry(spark.read.schema(SCHEMAS["experiment_log"]).parquet(log)).filter("status = 'running'")
    users = read_table(spark, root, "user_libraries").select("user_id").distinct()
    sizes = ex.route(users, running).groupBy("experiment", "group_name").agg(F.count("*").alias("n_users"))
    groups = running.select(F.col("name").alias("experiment"), "created_at", F.explode(F.create_map(
        F.lit("control"), "control_model", F.lit("treatment"), "treatment_model")).alias("group_name", "model"))
    return groups.join(sizes, ["experiment", "group_name"], "left").select(
        "experiment", "group_name", "model", "created_at", F.coalesce("n_users", F.lit(0)).alias("n_users"))


def model_version(at: dt.datetime) -> str:
    """Version text of a model trained at a moment."""
    return at.astimezone(dt.timezone.utc).strftime("v%Y%m%d_%H%M%S")


REGISTRY_CTE_SQL = """
reg AS (SELECT name, control_model, treatment_model, traffic_fraction, status, created_at, winner
        FROM experiment_log QUALIFY row_number() OVER (PARTITION BY name ORDER BY written_at DESC) = 1)
"""

EXPERIMENT_REGISTRY_SQL = "WITH " + REGISTRY_CTE_SQL + "SELECT * FROM reg"

ROUTE_USERS_SQL = "WITH " + REGISTRY_CTE_SQL + """,
b AS (SELECT u.user_id, r.name AS experiment, r.status, r.traffic_fraction,
             (""" + _bucket_sql("u.user_id || ':' || r.name") + """) / 1000.0 AS bucket
      FROM (SELECT DISTINCT user_id FROM user_libraries) u, reg r)
SELECT user_id, experiment, bucket,
       CASE WHEN status = 'running' AND bucket < traffic_fraction THEN 'treatment' ELSE 'control' END AS group_name
FROM b
"""

ACCEPTED_METRICS_CTE_SQL = """
created AS (SELECT name, max(written_at) AS c FROM experiment_log
            WHERE status = 'running' AND created_at = written_at GROUP BY name),
kept AS (SELECT m.experiment, m.group_name, m.metric, m.value, m.user_id, m.recorded_at
         FROM experiment_metrics m JOIN created c ON c.name = m.experiment
         WHERE m.group_name IN ('control', 'treatment') AND m.value IS NOT NULL AND m.recorded_at >= c.c),
summary AS (SELECT experiment, group_name, metric, avg(value) AS mean, stddev_pop(value) AS std, count(*) AS n,
                   quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
            FROM kept GROUP BY ALL)
"""

RECORD_METRICS_SQL = "WITH " + ACCEPTED_METRICS_CTE_SQL + "SELECT * FROM kept"

EXPERIMENT_SUMMARY_SQL = "WITH " + ACCEPTED_METRICS_CTE_SQL + "SELECT * FROM summary"

EXPERIMENT_LIFT_SQL = "WITH " + ACCEPTED_METRICS_CTE_SQL + """
SELECT c.experiment, c.metric, c.mean AS control_mean, t.mean AS treatment_mean, t.mean - c.mean AS diff,
       CASE WHEN c.mean <> 0 THEN (t.mean - c.mean) / c.mean * 100 END AS rel_pct,
       c.n AS n_control, t.n AS n_treatment
FROM summary c JOIN summary t ON c.experiment = t.experiment AND c.metric = t.metric
WHERE c.group_name = 'control' AND t.group_name = 'treatment'
"""

ROTATE_EXPERIMENT_SQL = "WITH " + REGISTRY_CTE_SQL + """,
first_running AS (SELECT * FROM reg WHERE status = 'running' ORDER BY name LIMIT 1)
SELECT name, control_model, treatment_model, traffic_fraction, 'concluded' AS status, created_at,
       treatment_model AS winner, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS written_at
FROM first_running
UNION ALL
SELECT 'exp_v20260501_020000', coalesce((SELECT treatment_model FROM first_running), 'v1.0'), 'v20260501_020000',
       0.1, 'running', TIMESTAMPTZ '2026-05-01 00:00:00+00', NULL, TIMESTAMPTZ '2026-05-01 00:00:00+00'
"""

EXPERIMENT_EVENT_METRICS_SQL = "WITH " + EVENT_CTES_SQL + "," + REGISTRY_CTE_SQL + """,
running AS (SELECT * FROM reg WHERE status = 'running'),
counted AS (SELECT r.name, e.user_id, e.event_type,
                   CASE WHEN (""" + _bucket_sql("e.user_id || ':' || r.name") + """) / 1000.0 < r.traffic_fraction
                        THEN 'treatment' ELSE 'control' END AS group_name
            FROM checked e JOIN running r ON e.received_at >= r.created_at WHERE e.reason IS NULL)
SELECT r.name AS experiment, g.group_name, count(DISTINCT c.user_id) AS n_users,
       count(*) FILTER (c.event_type = 'impression') AS impressions, count(*) FILTER (c.event_type = 'click') AS clicks,
       count(*) FILTER (c.event_type = 'add_to_cart') AS carts, count(*) FILTER (c.event_type = 'purchase') AS purchases,
       count(*) FILTER (c.event_type = 'click') / nullif(count(*) FILTER (c.event_type = 'impression'), 0) AS ctr
FROM running r CROSS JOIN (VALUES ('control'), ('treatment')) g(group_name)
LEFT JOIN counted c ON c.name = r.name AND c.group_name = g.group_name
GROUP BY r.name, g.group_name
"""

# Each release ends the running experiment with the smallest name; the one it starts joins the queue.
EXPERIMENT_ROLLOUT_SQL = "WITH RECURSIVE " + REGISTRY_CTE_SQL + """,
releases AS (SELECT * FROM (VALUES (1, 'v20260501_020000', TIMESTAMPTZ '2026-05-01 02:00:00+00'),
                                   (2, 'v20260508_020000', TIMESTAMPTZ '2026-05-08 02:00:00+00'),
                                   (3, 'v20260515_020000', TIMESTAMPTZ '2026-05-15 02:00:00+00')) t(step, version, released)),
state AS (
  SELECT 0 AS step, list(reg) AS docs FROM reg
  UNION ALL
  SELECT r.step, list_append(
           list_transform(s.docs, lambda d: CASE WHEN d.name = s.first_name THEN
             {'name': d.name, 'control_model': d.control_model, 'treatment_model': d.treatment_model,
              'traffic_fraction': d.traffic_fraction, 'status': 'concluded', 'created_at': d.created_at,
              'winner': d.treatment_model} ELSE d END),
           {'name': 'exp_' || r.version,
            'control_model': coalesce(list_filter(s.docs, lambda d: d.name = s.first_name)[1].treatment_model, 'v1.0'),
            'treatment_model': r.version, 'traffic_fraction': 0.1::DOUBLE, 'status': 'running', 'created_at': r.released,
            'winner': NULL::VARCHAR})
  FROM (SELECT *, list_min(list_transform(list_filter(docs, lambda d: d.status = 'running'), lambda d: d.name)) AS first_name
        FROM state) s JOIN releases r ON r.step = s.step + 1
)
SELECT unnest(docs, recursive := true) FROM state WHERE step = 3
"""

CREATE_EXPERIMENT_SQL = """
WITH log AS (SELECT * FROM experiment_log UNION ALL
             SELECT 'v2_test', 'v1.0', 'v20260515_083000', 0.1, 'running', TIMESTAMPTZ '2026-05-15 08:30:00+00', NULL, TIMESTAMPTZ '2026-05-15 08:30:00+00'),
running AS (SELECT * FROM (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY name ORDER BY written_at DESC) = 1) WHERE status = 'running'),
routed AS (SELECT r.name, CASE WHEN (""" + _bucket_sql("u.user_id || ':' || r.name") + """) / 1000.0 < r.traffic_fraction
                               THEN 'treatment' ELSE 'control' END AS group_name
           FROM (SELECT DISTINCT user_id FROM user_libraries) u, running r)
SELECT r.name AS experiment, g.group_name, CASE g.group_name WHEN 'control' THEN r.control_model ELSE r.treatment_model END AS model, r.created_at,
       (SELECT count(*) FROM routed x WHERE x.name = r.name AND x.group_name = g.group_name) AS n_users
FROM running r, (VALUES ('control'), ('treatment')) g(group_name)
"""
