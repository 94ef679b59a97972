"""The history of all gates against a sweep of its own at single moments, over what was known then."""

from __future__ import annotations

import datetime as dt

import pytest
from tollgate.plans import readiness

KNOWN_AT = {"object_listing": "listed_at", "object_events": "received_at", "metastore_partitions": "created_at", "task_instances": "updated_at"}
TABLES = ("object_listing", "object_events", "metastore_partitions", "catalog_columns", "task_instances", "dag_runs")


def test_later_sweeps_never_change_a_ready_time(spark, sf001):
    short = {r.sensor_id: r for r in readiness.gate_history(spark, sf001, last=dt.date(2026, 3, 15)).collect()}
    for r in readiness.gate_history(spark, sf001).collect():
        early = short[r.sensor_id]
        assert early.ready_at in (None, r.ready_at) and early.n_sweeps <= r.n_sweeps
        assert r.ready_at is None or (r.ready_at >= r.due_at and r.wait_s == (r.ready_at - r.due_at).total_seconds())
