"""Model pipelines learn a planted signal on held-out rows; labels and text parsing are exact."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from absentia.plans import models as M


def test_return_weeks_and_kind(spark):
    texts = ["2-3 weeks", "1 week", "10 days", "Season", "TBC", "Round 14", None, " 4 - 6 Weeks "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(M.return_weeks("t"), M.return_kind("t")).collect()]
    assert got == [(2.5, "weeks"), (1.0, "weeks"), (10 / 7, "weeks"), (26.0, "season"), (None, "tbc"),
                   (None, "round"), (None, "other"), (5.0, "weeks")]


def test_next_episode_labels_match_brute_force(spark):
    rng = random.Random(3)
    day0 = dt.date(2023, 3, 1)
    apps = [("p1", f"m{i}", "id1", day0 + dt.timedelta(days=7 * i)) for i in range(10)]
    starts = [("p1", day0 + dt.timedelta(days=rng.randrange(80))) for _ in range(6)] + [("p1", day0)]
    a = spark.createDataFrame(apps, "player_key string, match_id string, player_id string, match_date date")
    e = spark.createDataFrame(starts, "player_key string, min_updated_date date")
    got = {r["match_id"]: r["label"] for r in M.next_episode_labels(a, e).collect()}
    dates = [d for *_, d in apps]
    want = {}
    for i, (_, m, _, d) in enumerate(apps):
        nxt = dates[i + 1] if i + 1 < len(dates) else dt.date.max
        want[m] = 1.0 if any(d <= s < nxt for _, s in starts) else 0.0
    assert got == want


def test_risk_pipeline_learns_a_planted_signal(spark):
    # Made-up appearances: an injury follows high tackle counts.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        tackles = float(rng.randrange(12))
        rows.append((float(rng.randrange(60, 100)), tackles, rng.choice(["North Oval", "South Park", None]),
                     1.0 if tackles >= 8 else 0.0, 2023 if i < 400 else 2024))
    df = spark.createDataFrame(rows, "time_on_ground_percentage double, tackles double, venue_name string, "
                                     "label double, season int")
    train, test = df.where("season = 2023"), df.where("season = 2024")
    _, scored = M.fit_and_score(train, test, M.risk_pipeline(["time_on_ground_percentage", "tackles"]))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert scored.count() == 200 and auc > 0.95


def test_length_pipeline_beats_the_mean(spark):
    # Made-up injury reports: rounds missed follow the estimate in weeks.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        weeks = rng.randrange(1, 8)
        text = rng.choice(["hamstring", "knee", "ankle"])
        rows.append((text, f"{weeks}-{weeks + 1} weeks", float(rng.randrange(3)), float(weeks + 2),
                     2023 if i < 300 else 2024))
    df = spark.createDataFrame(rows, "injury_text string, first_estimate string, earlier_episodes double, "
                                     "label double, season int")
    df = df.withColumns({"estimate_weeks": M.return_weeks("first_estimate"),
                         "estimate_kind": M.return_kind("first_estimate")})
    train, test = df.where("season = 2023"), df.where("season = 2024")
    _, scored = M.fit_and_score(train, test, M.length_pipeline())
    mean = train.agg(F.avg("label")).first()[0]
    r = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base")).first()
    assert r["model"] < r["base"] / 3
