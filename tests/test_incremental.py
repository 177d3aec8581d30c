"""The attribution table kept by loads against computing it anew, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import uuid
from collections import Counter

import pytest

from absentia.operators.appearances import appearance_columns, appearances
from absentia.operators.containment import ATTRIBUTION_COLUMNS
from absentia.plans import incremental
from absentia.plans.attribution import attribution_of
from absentia.plans.incremental import AttributionTables, start_loads, take_in
from absentia.schemas import REPORT_SCHEMA

STATS = "match_id {0}, player_id {0}, match_date {1}, match_round string, player_team string, " \
        "player_first_name string, player_last_name string, season {2}"
START = dt.datetime(2023, 3, 1, 9, tzinfo=dt.timezone.utc)


def season(seed: int):
    """Matches of twelve players in 14 rounds and a final, some missed, and the reports of some of the gaps."""
    rng, matches, reports = random.Random(seed), [], []
    for player in range(12):
        for number in range(15):
            date = START.date() + dt.timedelta(days=7 * number)
            label = "Grand Final" if number == 14 else str(number + 1)
            if rng.random() < 0.7:
                matches.append((100 * number + player, player, date, label, "Reds", "Ann", f"Ash{player % 11}", 2023))
            elif rng.random() < 0.8:
                late = dt.timedelta(days=rng.choice([1, 1, 1, 30]))
                reports.append((0, f"ann ash{player % 11} ", rng.choice(["Knee", "Hip"]), "TBC", date,
                                START + dt.timedelta(days=7 * number) + late))
    rng.shuffle(reports)
    return matches, reports


def test_each_load_gives_what_a_full_rebuild_gives(spark, monkeypatch):
    database = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tempfile.mkdtemp(prefix='loads-', dir='/tmp')}'")
    names = AttributionTables(**{k: f"{database}.{v}" for k, v in vars(AttributionTables()).items()})
    matches, reports = season(8)
    # The landing lacks the later rounds, so the final is renumbered when they arrive; some landed rows get a new name.
    landed = [m for m in matches if m[3] in ("1", "2", "3", "4", "5", "6", "7", "Grand Final")]
    landed = spark.createDataFrame([tuple(map(str, m)) for m in landed], STATS.format("string", "string", "string"))
    renamed = [(*m[:5], "Ann", "Ash0", 2023) for m in matches[:40:9]]
    feeds = [[], renamed + [m for m in matches if m[3] in ("8", "9")], [m for m in matches if m[3].isdigit() and int(m[3]) > 9]]
    start_loads(landed, names)

    def rows(n: int):
        return (spark.createDataFrame(reports[n::3], REPORT_SCHEMA),
                spark.createDataFrame(feeds[n], STATS.format("long", "date", "int")))

    arrived = None
    for n in range(3):
        if n == 1:  # a load that breaks off after the landing has changed, and is repeated
            with monkeypatch.context() as broken, pytest.raises(RuntimeError):
                broken.setattr(incremental, "attribute", lambda *_: (_ for _ in ()).throw(RuntimeError()))
                take_in(spark, names, str(n), *rows(n))
        found = Counter(map(tuple, take_in(spark, names, str(n), *rows(n)).collect()))
        arrived = rows(n) if arrived is None else tuple(a.unionByName(b) for a, b in zip(arrived, rows(n)))
        apps = appearances(landed, arrived[1], appearance_columns(["player_id"]))
        full = attribution_of(arrived[0], apps).select(*ATTRIBUTION_COLUMNS)
        assert found == Counter(map(tuple, full.collect())) != Counter()
    assert Counter(map(tuple, take_in(spark, names, "2", *rows(2)).collect())) == found
