"""Streams over files that arrive in two runs, with late rows and copies, against the batch rules."""

from __future__ import annotations

import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from cardrisk.sources.schemas import TRANSACTIONS
from cardrisk.streaming import alerts
from tests.conftest import assert_same

DAY = 86_400


@pytest.fixture(scope="module")
def arrivals() -> list[list[tuple]]:
    """Five files of bursts over ten days; the later ones repeat rows and bring some very late."""
    rng = random.Random(5)
    rows, number = [], 0
    for _ in range(130):
        card, time = rng.randint(1, 6), rng.randint(0, 10 * DAY)
        for _ in range(rng.randint(1, 9)):
            number += 1
            time += rng.choice([0, 60, 400, 1500])
            rows.append((number, int(rng.random() < 0.1), time, rng.randint(1, 9999) / 100, "W", card, *[None] * 7))
    rows.sort(key=lambda r: r[2])
    late = {r[0] for r in rng.sample(rows, 60)}
    on_time = [r for r in rows if r[0] not in late]
    size = len(on_time) // 5 + 1
    files = [on_time[i * size : (i + 1) * size] for i in range(5)]
    for row in (r for r in rows if r[0] in late):
        files[rng.randint(min(4, row[2] // (2 * DAY)), 4)].append(row)
    for i in range(1, 5):
        files[i] += rng.sample(files[i - 1], 10)
    return files


def _run_in_two_parts(spark, folder, files, run):
    """The stream's result after a run over three files and one over the two that came later."""
    source = folder / "transactions.parquet"
    for part in (files[:3], files[3:]):
        for rows in part:
            spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.mode("append").parquet(str(source))
        result = run(str(source), str(folder / "work"))
    flat = folder / "all"
    flat.mkdir()
    spark.read.parquet(str(source)).toPandas().to_parquet(flat / "transactions.parquet")
    return result, str(flat)


def test_alert_state_needs_no_package_where_it_is_read(tmp_path):
    """Spark reads the state's code in a process that can't import this package."""
    sent = tmp_path / "state"
    sent.write_bytes(cloudpickle.dumps(alerts.BurstState(3600, 5, 86_400)))
    read = f"import pickle; print(pickle.load(open({str(sent)!r}, 'rb')).min_tx)"
    run = subprocess.run([sys.executable, "-P", "-c", read], cwd=tmp_path, env={}, capture_output=True, text=True)
    assert run.stdout.strip() == "5", run.stderr
