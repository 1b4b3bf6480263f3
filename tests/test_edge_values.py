"""Values at the edge of what the jobs accept, and streams that run out of time."""

import json
import os

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import store
from shelfwise.plans import run_reports
from shelfwise.sources import tables


def test_a_name_of_only_white_space_is_no_name(spark, sf001):
    known = tables.experiments(spark, sf001)
    metric = tables.metrics(spark, sf001).join(known.select(F.col("id").alias("experiment_id")), "experiment_id", "left_semi").limit(1)
    assert store.append_metrics(metric.withColumn("name", F.lit("\t")), known).first().reason == "no_name"


def test_leaderboard_file_keeps_blanks_around_names(spark, sf001, tmp_path):
    tables.experiments(spark, sf001).withColumn("name", F.lit("  padded, name  ")).write.parquet(str(tmp_path / "experiments.parquet"))
    run_reports.export_top_runs(spark, str(tmp_path), output_dir=str(tmp_path / "board"))
    text = "".join(p.read_text() for p in (tmp_path / "board" / "csv").glob("*.csv"))
    assert "  padded, name  " in text
