"""Physical plans: pruned and filtered scans, no Python, no cartesian products,
and no many-to-many time join."""

from __future__ import annotations

import pytest

from eventlake.jobs import activity, marts, serving, silver
from eventlake.operators import gold
from eventlake.operators import silver as silver_ops
from eventlake.plans.refresh import read_bronze
from tests.plans import plan_text

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _bronze(spark, tables_dir):
    return read_bronze(spark, {n: f"{tables_dir}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]})


def test_fact_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_text(silver_ops.fact_listen_events(_bronze(spark, sf001)["listen_events"]))
    assert "PushedFilters: [IsNotNull(userId)]" in plan
    assert (
        "ReadSchema: struct<artist:string,song:string,duration:double,ts:bigint,sessionId:bigint,"
        "level:string,userId:bigint>" in plan
    )


def test_mart_reads_only_its_columns(spark, sf001):
    plan = plan_text(gold.top_songs_by_play_count(silver_ops.fact_listen_events(_bronze(spark, sf001)["listen_events"])))
    assert "ReadSchema: struct<song:string,sessionId:bigint,userId:bigint>" in plan


def test_time_join_meets_one_row_per_second(spark, sf001):
    logs = _bronze(spark, sf001)
    mart = gold.daily_user_listen_counts(
        silver_ops.fact_listen_events(logs["listen_events"]),
        silver_ops.dim_time(logs["auth_events"], logs["listen_events"], logs["page_view_events"]),
    )
    plan = plan_text(mart, "simple")
    join_line = next(line for line in plan.splitlines() if "Join" in line)
    assert "ts_ts" in join_line
    # The time side is aggregated to one row per second before the join.
    assert plan.count("HashAggregate(keys=[ts_ts") >= 1


def test_dimension_pick_combines_before_shuffle(spark, sf001):
    plan = plan_text(silver_ops.dim_user(_bronze(spark, sf001)["auth_events"]), "simple")
    assert "partial_min" in plan


@pytest.mark.parametrize(
    "job",
    [
        marts.daily_user_listen_counts_all,
        marts.free_vs_paid_users_comparison_distinct,
        marts.daily_user_listen_counts_direct,
        silver.dim_song,
        silver.dim_time_all,
        serving.listening_time_by_day_of_week,
        activity.session_duration,
        activity.upgraded_users,
        activity.topic_payload_quality,
        activity.log_quality,
        activity.ingest_lag,
        activity.hourly_listening,
        activity.level_changes,
        activity.daily_active_users,
        activity.first_week_activity,
        activity.listeners_by_level,
    ],
)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = plan_text(job(spark, sf001), "simple")
    for op in FORBIDDEN:
        assert op not in plan
