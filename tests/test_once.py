"""Records taken in once and messages sent once, also when work is cut off and repeated."""

from __future__ import annotations

import os

import numpy as np
import pytest
from featurelane.streaming import jobs


def test_offsets_keep_rising_after_years(spark):
    messages = spark.createDataFrame([(b"k", b"v"), (b"l", b"w")], "key binary, value binary")
    offsets = [sorted(r.offset for r in jobs.as_log_messages(messages, batch).collect()) for batch in (2_097_151, 2_097_152, 1 << 27)]
    assert len({o for batch in offsets for o in batch}) == 6 and sum(offsets, []) == sorted(sum(offsets, []))
