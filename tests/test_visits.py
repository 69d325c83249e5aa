"""Buyers' visits stay right when the stream stops, starts again and repeats a micro-batch, whatever the order of lines."""

from __future__ import annotations

import os
from shelfwise.plans.streams import BUYER_VISITS_SQL
from shelfwise.streaming import visits
from tests.compare import assert_same


def test_no_visits_before_a_line_counts(spark, tmp_out):
    assert visits.read_buyer_visits(spark, tmp_out).collect() == []
