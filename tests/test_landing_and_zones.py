"""Landing overlapping batches, and results that do not depend on the session's time zone."""

from __future__ import annotations

import os
import uuid

import pytest

from dnsflow.plans import envelopes, topics


def test_landing_overlapping_batches_keeps_every_record_once(spark, sf_small, scratch_dir):
    target = os.path.join(scratch_dir, uuid.uuid4().hex)
    part = os.path.join(scratch_dir, uuid.uuid4().hex)
    for topic in topics.TEXT_TOPICS:
        rows = spark.read.parquet(os.path.join(sf_small, f"{topic}.parquet"))
        rows.where("src_offset % 3 = 0").write.parquet(os.path.join(part, f"{topic}.parquet"))
    first = topics.land_topic_records(spark, part, target).count()
    whole = topics.land_topic_records(spark, sf_small, target).count()
    assert 0 < first < whole == topics.landed_records(spark, sf_small).count()
    assert topics.land_topic_records(spark, part, target).count() == whole


def test_delivery_lag_is_the_same_in_any_session_zone(spark, sf_small):
    want = sorted(map(tuple, envelopes.shipper_delivery_lag(spark, sf_small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, envelopes.shipper_delivery_lag(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
    assert all(row[3] >= 0 for row in got if row[3] is not None)


@pytest.mark.parametrize("job", [envelopes.archive_keyed_json, envelopes.archive_shipper_logs, envelopes.ingest_dns_events])
def test_jobs_stop_at_bad_envelopes_by_default(spark, odd_dir, job):
    with pytest.raises(Exception, match="rejected record"):
        job(spark, odd_dir).collect()
