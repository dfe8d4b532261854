"""Burst alarms on made-up applications that land in several files, against a plain count over each customer's times."""

from __future__ import annotations

import datetime as dt
import os
import random

from churnlend.schemas import TABLES
from churnlend.sources.tables import read_stream
from churnlend.streaming.bursts import stream_burst_alarms

START = dt.datetime(2026, 3, 1)


def _bursts(times: list[dt.datetime], n: int) -> list[tuple]:
    times, found, before = sorted(times), [], False
    for i, t in enumerate(times):
        near = [s for s in times[: i + 1] if t - s < dt.timedelta(hours=1)]
        if len(near) >= n and not before:
            found.append((near[-n], t))
        before = len(near) >= n
    return found


def test_bursts_across_hours_and_restarts_are_raised_once(spark, scratch):
    rng = random.Random(3)
    seconds = [*(7 * 3600 - 300 + 100 * i for i in range(6)), *(rng.randrange(0, 20 * 3600) for _ in range(60)), *[40_000] * 9]
    made = [(i, rng.choice([1, 1, 2]) if i > 5 else 7, s) for i, s in enumerate(seconds)]
    rows = [(i, customer, None, START + dt.timedelta(seconds=s), START) for i, customer, s in made]
    rows += [(100, None, None, START, START), (101, 1, None, None, START), (102, 3, None, START + dt.timedelta(days=2), START)]
    rows.sort(key=lambda r: r[3] or START)
    table, out = os.path.join(scratch, "in", "credit_applications.parquet"), os.path.join(scratch, "out")
    # The second part begins inside the burst of customer 7 and sends the last rows before it again.
    cut = next(i for i, r in enumerate(rows) if r[0] == 3)
    for part in (rows[:cut], rows[cut - 2 :]):
        spark.createDataFrame(part, TABLES["credit_applications"]).coalesce(1).write.mode("append").parquet(table)
        alarms = stream_burst_alarms(read_stream(spark, os.path.join(scratch, "in"), "credit_applications"), out)
    want = [(c, *b) for c in (1, 2, 7) for b in _bursts([START + dt.timedelta(seconds=s) for _, k, s in made if k == c], 5)]
    assert (7, START + dt.timedelta(seconds=24_900), START + dt.timedelta(seconds=25_300)) in want
    assert sorted(tuple(r) for r in alarms.collect()) == sorted(want)


def test_applications_are_stored_and_not_kept_in_memory(spark, scratch):
    # Made up: six applications around midnight, then one that closes the hours before it.
    rows = [(i, 1, None, START + dt.timedelta(hours=24, minutes=8 * i - 20), START) for i in range(6)]
    rows.append((9, 2, None, START + dt.timedelta(days=3), START))
    table, out = os.path.join(scratch, "in", "credit_applications.parquet"), os.path.join(scratch, "out")
    spark.createDataFrame(rows, TABLES["credit_applications"]).write.parquet(table)
    alarms = stream_burst_alarms(read_stream(spark, os.path.join(scratch, "in"), "credit_applications"), out)
    assert [tuple(r) for r in alarms.collect()] == [(1, rows[0][3], rows[4][3])]
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))
