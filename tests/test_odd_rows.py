"""The SQL cross-checks again on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same
from keyedlog.plans import logs, users, weather

JOBS = [(users, n) for n in ["heavy_users", "windowed_user_counts", "operations_per_user",
                             "daily_heavy_users_from_events", "late_operations",
                             "heavy_users_exact_late", "session_bursts"]]
JOBS += [(logs, n) for n in ["read_topic", "dedupe_replayed_records", "list_assigned_partitions",
                             "list_from_seek_positions", "list_subscribed_records",
                             "export_record_listing", "labeled_record_lines", "convert_text_values",
                             "compact_topic", "partition_summary", "log_integrity_report",
                             "latest_committed_positions", "topic_commit_report",
                             "consumer_group_lag_over_time"]]
JOBS += [(weather, n) for n in ["weather_response_rejects", "observation_conditions"]]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_jobs_match_sql_on_odd_rows(spark, odd, module, name):
    kwargs = {"threshold": 2} if name == "heavy_users" else {}
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    if kwargs:
        sql = sql.replace("count(*) > 200", "count(*) > 2")
    assert_same(job(spark, odd, **kwargs), sql, odd)
