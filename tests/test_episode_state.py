"""Episodes followed by stream against the batch rule, on reports made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from absentia.operators.episodes import EPISODE_COLUMNS, injury_episodes
from absentia.schemas import REPORT_SCHEMA
from absentia.streaming import episode_state

START = dt.datetime(2023, 3, 1, 9, tzinfo=dt.timezone.utc)


def reports(seed: int, n: int) -> list[tuple]:
    """Reports of few players, uploaded late or twice, on few days, so that episodes of any age are revised."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        upload = rng.randrange(90)
        day = START.date() + dt.timedelta(days=max(0, upload - rng.choice([0, 0, 1, 7, 13, 14, 40])))
        player = rng.choice(["Ann Lee", "ANN LEE ", "Bo Diaz", "Cy Ō", None])
        injury = rng.choice(["Knee", "knee ", "Hip", "Suspension", None])
        out.append((rng.randrange(3), player, injury, "TBC", day, START + dt.timedelta(days=upload)))
        out += [out[-1]] * rng.choice([0, 0, 1, 2])
    return out


def test_followed_episodes_equal_the_batch_rule_after_every_load(spark, monkeypatch):
    monkeypatch.setattr(episode_state, "BATCHES", 3)
    folder = tempfile.mkdtemp(prefix="followed-", dir="/tmp")
    source, changes, checkpoint = (f"{folder}/{name}" for name in ("in", "changes", "checkpoint"))
    rows = reports(5, 160)
    random.Random(1).shuffle(rows)
    for part in (rows[:150], rows[150:250], rows[250:]):
        spark.createDataFrame(part, REPORT_SCHEMA).repartition(2).write.mode("append").parquet(source)
        episode_state.follow_episodes(spark, source, changes, checkpoint, max_files=1)
        arrived = spark.read.parquet(source).where("player is not null")
        want = Counter(map(tuple, injury_episodes(arrived).select(*EPISODE_COLUMNS).collect()))
        assert Counter(map(tuple, episode_state.followed_episodes(spark, changes).collect())) == want
    assert spark.read.parquet(changes).where("generation > 0").count() > 0


def test_a_batch_that_fails_is_taken_in_again(spark, monkeypatch):
    monkeypatch.setattr(episode_state, "BATCHES", 1)
    folder = tempfile.mkdtemp(prefix="followed-", dir="/tmp")
    source, changes, checkpoint = (f"{folder}/{name}" for name in ("in", "changes", "checkpoint"))
    rows = reports(6, 40)
    follow = episode_state.follow_episodes
    spark.createDataFrame(rows[:20], REPORT_SCHEMA).write.parquet(source)
    follow(spark, source, changes, checkpoint)
    spark.createDataFrame(rows[20:], REPORT_SCHEMA).write.mode("append").parquet(source)
    with monkeypatch.context() as broken, pytest.raises(Exception, match="lost"):
        def lose(_):
            raise RuntimeError("lost")

        broken.setattr(episode_state, "_latest", lose)
        follow(spark, source, changes, checkpoint)
    follow(spark, source, changes, checkpoint)
    arrived = spark.createDataFrame(rows, REPORT_SCHEMA).where("player is not null")
    want = Counter(map(tuple, injury_episodes(arrived).select(*EPISODE_COLUMNS).collect()))
    assert Counter(map(tuple, episode_state.followed_episodes(spark, changes).collect())) == want
