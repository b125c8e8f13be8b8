"""Tests for the data quality log and the report timestamp."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.support import rows_of, make_source_dfs
from vendamart.quality.report import dq_report
from vendamart.reconcile.layer import reconcile


def test_report_timestamp_matches_run_time(spark):
    as_of = datetime(2018, 1, 2, 3, 4)
    assert (
        rows_of(dq_report(reconcile(make_source_dfs(spark)), as_of), "report_timestamp")
        == [(as_of,)] * 12
    )
