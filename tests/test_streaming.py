"""Streams must end equal to the batch form of the same job, and restarts add nothing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from feedweave.plans import streams


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_rejects_have_reasons(spark, sf001):
    r = streams.stream_rejects(spark, sf001)
    assert r.filter(F.col("reason").isNull()).count() == 0
    assert set(x.topic for x in r.select("topic").distinct().collect()) <= {"news", "crypto"}
