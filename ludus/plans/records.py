"""Cleaning and catalog jobs that start from the raw text lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ludus.operators import catalog as cat
from ludus.operators.cleaning import merge_with_catalog
from ludus.session import fresh_dir, last_written, new_run_dir, note_written
from ludus.sources import records
from ludus.sources.tables import read_table


def _counts(counts: dict[str, DataFrame], path: str) -> None:
    """Write the number of rows of each table as one JSON record."""
    spark = next(iter(counts.values())).sparkSession
    row = {name: df.count() for name, df in counts.items()} | {"at": dt.datetime.now(dt.timezone.utc).isoformat()}
    spark.createDataFrame([row]).coalesce(1).write.json(path)


def clean_raw_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Games of the raw user lines with the catalog lines of the same id.

    Under ``out_dir`` the job leaves the merged table, a quarantine of unreadable and cut-off
    lines, and counts, in a folder for each run.  A merged table that was written completely is
    returned as it is.
    """
    base = out_dir or new_run_dir(spark, "clean-records")
    merged = last_written(spark, f"{base}/merged_tables")
    if merged is None:
        out = fresh_dir(base, "run")
        merged = f"{out}/merged"
        records.parse_user_lines(read_table(spark, root, "raw_user_lines")).write.parquet(f"{out}/users")
        records.parse_catalog_lines(read_table(spark, root, "raw_catalog_lines")).write.parquet(f"{out}/catalog")
        users, catalog = spark.read.parquet(f"{out}/users"), spark.read.parquet(f"{out}/catalog")
        quarantine = records.quarantined(users)
        quarantine.write.parquet(f"{out}/quarantine")
        _counts({"user_lines": users, "quarantined": quarantine, "catalog_lines": catalog,
                 "unreadable_catalog_lines": catalog.filter("not readable")}, f"{out}/counts")
        merge_with_catalog(records.user_items(users), catalog.filter("readable")).write.parquet(merged)
        note_written(spark, f"{base}/merged_tables", merged)
    return spark.read.parquet(merged)


def web_catalog_from_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The web catalog of the raw JSON lines, written in display order and read back, with its counts beside it."""
    out = out_dir or new_run_dir(spark, "web-catalog")
    lines = read_table(spark, root, "raw_catalog_jsonl")
    catalog, errors = records.web_catalog_lines(lines)
    cat.build_web_catalog(catalog).orderBy(*cat.name_order()).write.parquet(f"{out}/web_catalog")
    written = spark.read.parquet(f"{out}/web_catalog")
    _counts({"lines_read": lines, "records_written": written, "lines_in_error": errors}, f"{out}/counts")
    return written
