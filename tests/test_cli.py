"""The command line runs every stage over one lake root."""

from __future__ import annotations

import pytest

from eventlake.cli import run


def _report(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_streaming_stages(spark, sf0001, scratch):
    feed = f"{sf0001}/topic_messages.parquet"
    for topic in ["auth_events", "listen_events", "page_view_events"]:
        assert run(spark, ["ingest", "--topic", topic, "--lake", scratch, "--archive", feed, "--available-now"]) is None
    assert run(spark, ["silver", "--lake", scratch, "--available-now", "--state-partitions", "3"]) is None
    counts = _report(run(spark, ["gold", "--lake", scratch]))
    assert len(counts) == 8


def test_a_topic_source_is_required(spark, scratch):
    with pytest.raises(SystemExit):
        run(spark, ["ingest", "--topic", "auth_events", "--lake", scratch])


def test_command_line_program(sf0001, scratch):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "eventlake", "full-refresh", "--lake", scratch, "--archive", f"{sf0001}/topic_messages.parquet"],
        capture_output=True,
        text=True,
        timeout=600,
        env=env,
        cwd=scratch,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    for table in ["auth_events", "dim_time", "new_user_week1_behavior"]:
        assert table in done.stdout
