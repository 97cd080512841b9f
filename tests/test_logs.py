import pytest

from compare import assert_same
from keyedlog.plans import logs

ORACLE_JOBS = ["read_topic", "dedupe_replayed_records", "list_assigned_partitions",
               "list_from_seek_positions", "list_subscribed_records", "export_record_listing",
               "labeled_record_lines", "convert_text_values", "compact_topic",
               "partition_summary", "log_integrity_report", "latest_committed_positions",
               "topic_commit_report", "consumer_group_lag_over_time"]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_log_jobs_match_sql(spark, sf001, name):
    job = getattr(logs, name)
    sql = getattr(logs, name.upper() + "_SQL")
    assert_same(job(spark, sf001), sql, sf001)
