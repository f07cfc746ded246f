"""Physical plans: pushed filters, pruned columns, bounded top-k, no Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from repopulse import jobs
from repopulse.operators.ingest import extract_day
from repopulse.operators.rollups import language_top_repos


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def src(spark, data_root):
    return jobs.inputs(spark, f"{data_root}/sf0.001")


def test_extract_pushes_shard_and_time_filters(src):
    text = plan(extract_day(src.archive, dt.date(2025, 9, 10)))
    assert "PushedFilters" in text and "shard" in text.split("PushedFilters")[1].split("\n")[0]
    assert "created_at" in text.split("PushedFilters")[1].split("\n")[0]


def test_activity_reads_no_payload_and_runs_no_python(src):
    text = plan(src.activity)
    read_schema = [l for l in text.splitlines() if "ReadSchema" in l]
    assert read_schema and all("payload" not in l for l in read_schema)
    assert "Python" not in text and "ArrowEval" not in text


def test_per_group_top_k_is_limited_before_the_shuffle(src):
    text = plan(language_top_repos(src.enriched(), 5))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_single_day_reads_prune_partitions(spark, src):
    wh = jobs.new_warehouse(spark)
    wh.replace("daily_repo_activity", src.activity)
    one_day = wh.read("daily_repo_activity").where(F.col("event_date") == F.lit(dt.date(2025, 9, 10)))
    text = plan(one_day)
    filters = [l for l in text.splitlines() if "PartitionFilters" in l]
    assert filters and "event_date" in filters[0]


def test_whole_pipeline_has_no_python_or_cartesian_steps(src):
    text = plan(src.enriched())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_no_step_funnels_all_rows_into_one_partition(spark, src):
    from repopulse.operators.alerts import alerts_all_days
    from repopulse.operators.rollups import trending_languages_daily
    from repopulse.operators.summary import daily_summaries

    enriched = src.enriched()
    languages = trending_languages_daily(enriched)
    alerts = alerts_all_days(enriched, languages)
    days = [dt.date(2025, 9, 10), dt.date(2025, 9, 11)]
    for df in (enriched, languages, alerts, daily_summaries(enriched, languages, alerts, days)):
        assert "SinglePartition" not in plan(df)
