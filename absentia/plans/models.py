"""Learned models over appearances and attributed absences (Spark MLlib).

Both models are fitted by MLlib's distributed optimisers on DataFrames; the
only values collected to the driver are model parameters and the small
category vocabularies (venues).  Training and scoring are split by season, so
the returned predictions are for seasons the model did not see: by default it
learns from every season but the last.

* ``injury_risk_model``: probability that a player starts an injury episode
  after an appearance and no later than their next one, from match load,
  venue, rest days and injury history (logistic regression).
* ``absence_length_model``: rounds missed for an explained absence from the
  injury text, the first listed estimated return and injury history (random
  forest regression).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, Imputer, OneHotEncoder, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.plans import common
from absentia.plans.factors import prior_episode_counts
from absentia.plans.summaries import build
from absentia.session import run_dir

LOAD_COLUMNS = ["time_on_ground_percentage", "disposals", "kicks", "handballs", "tackles", "pressure_acts",
                "contested_possessions", "metres_gained"]
SEED = 42


# ---------------------------------------------------------------- injury risk after an appearance

def next_episode_labels(apps: DataFrame, episodes: DataFrame) -> DataFrame:
    """``apps`` with ``label`` 1.0 when an episode of the player starts after the match and by the next one.

    Appearances and episode starts are interleaved in one time-ordered pass
    per player; each start belongs to the latest appearance on or before its
    date (appearances sort first on a tie), so no range join is needed.
    """
    starts = episodes.select("player_key", F.col("min_updated_date").alias("__d"), F.lit(1).alias("__kind"))
    events = apps.select("player_key", "match_id", "player_id", F.col("match_date").alias("__d"),
                         F.lit(0).alias("__kind")).unionByName(starts, allowMissingColumns=True)
    w = (Window.partitionBy("player_key").orderBy("__d", "__kind", "match_id", "player_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    owner = events.withColumns({
        "__m": F.last("match_id", ignorenulls=True).over(w),
        "__p": F.last("player_id", ignorenulls=True).over(w),
    }).where((F.col("__kind") == 1) & F.col("__m").isNotNull())
    owned = owner.select(F.col("__m").alias("match_id"), F.col("__p").alias("player_id")).distinct().withColumn(
        "label", F.lit(1.0))
    labelled = apps.join(owned, ["match_id", "player_id"], "left")
    return labelled.withColumn("label", F.coalesce("label", F.lit(0.0)))


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post-cutoff appearance: load, venue, rest days, prior episodes, season and label."""
    att = build(spark, tables_dir)
    apps = common.merged_appearances(spark, tables_dir, ["player_id", "venue_name"] + LOAD_COLUMNS,
                                     ab.DEFAULT_SINCE)
    one = apps.groupBy("match_id", "player_id").agg(
        F.min("player_key").alias("player_key"), F.min("match_date").alias("match_date"),
        F.min("venue_name").alias("venue_name"),
        *[F.min(F.col(c).try_cast("double")).alias(c) for c in LOAD_COLUMNS],
    )
    w = Window.partitionBy("player_key").orderBy("match_date", "match_id", "player_id")
    one = one.withColumn("rest_days", F.datediff("match_date", F.lag("match_date").over(w)).cast("double"))
    with_prior = prior_episode_counts(one, att.episodes).withColumn("prior_episodes",
                                                                    F.col("prior_episodes").cast("double"))
    return next_episode_labels(with_prior, att.episodes).withColumn("season", F.year("match_date"))


def risk_pipeline(numeric: list[str], category: str = "venue_name") -> Pipeline:
    imputed = [f"{c}_i" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCol=category, outputCol=f"{category}_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol=f"{category}_idx", outputCol=f"{category}_vec", handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + [f"{category}_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def split_seasons(rows: DataFrame, train_seasons: tuple[int, ...] | None) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from and rows to score; without ``train_seasons``, the last season is scored.

    The rows are stored first, as fitting reads them many times.
    """
    path = run_dir(rows.sparkSession, "model_rows")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    if train_seasons is None:
        known = F.col("season") < F.lit(rows.agg(F.max("season")).first()[0])
    else:
        known = F.col("season").isin(*train_seasons)
    return rows.where(known), rows.where(~known)


def fit_and_score(train: DataFrame, test: DataFrame, pipeline: Pipeline) -> tuple[PipelineModel, DataFrame]:
    model = pipeline.fit(train)
    return model, model.transform(test)


def injury_risk_model(spark: SparkSession, tables_dir: str,
                      train_seasons: tuple[int, ...] | None = None) -> DataFrame:
    """Held-out season appearances with the learned probability of an injury before the next match."""
    rows = risk_features(spark, tables_dir)
    numeric = LOAD_COLUMNS + ["rest_days", "prior_episodes"]
    train, test = split_seasons(rows, train_seasons)
    _, scored = fit_and_score(train, test, risk_pipeline(numeric))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("match_id", "player_id", "match_date", "venue_name", "prior_episodes", "label",
                         prob.alias("probability"))


# ---------------------------------------------------------------- rounds missed for an injury report

def return_weeks(text) -> Column:
    """Weeks implied by an estimated-return text: ``2-3 weeks`` -> 2.5, ``1 week`` -> 1, ``Season`` -> 26.

    Day counts are divided by 7; other texts (``TBC``, ``Round 14``, ``Test``)
    give NULL, and models see them through ``return_kind``.
    """
    t = F.lower(F.trim(F.col(text) if isinstance(text, str) else text))
    rng = r"^(\d+)\s*-\s*(\d+)\s*(week|weeks|day|days)$"
    one = r"^(\d+)\s*(week|weeks|day|days)$"
    lo, hi = F.regexp_extract(t, rng, 1).cast("double"), F.regexp_extract(t, rng, 2).cast("double")
    unit_r = F.regexp_extract(t, rng, 3)
    n, unit_o = F.regexp_extract(t, one, 1).cast("double"), F.regexp_extract(t, one, 2)

    def scale(v: Column, unit: Column) -> Column:
        return F.when(unit.startswith("day"), v / 7).otherwise(v)

    return (F.when(t.rlike(rng), scale((lo + hi) / 2, unit_r))
            .when(t.rlike(one), scale(n, unit_o))
            .when(t.rlike("season"), F.lit(26.0)))


def return_kind(text) -> Column:
    """Coarse class of an estimated-return text: weeks, season, round, tbc, test or other."""
    t = F.lower(F.trim(F.col(text) if isinstance(text, str) else text))
    return (F.when(t.rlike(r"\d.*(week|day)"), "weeks").when(t.contains("season"), "season")
            .when(t.startswith("round"), "round").when(t.contains("tbc"), "tbc").when(t.contains("test"), "test")
            .otherwise("other"))


def length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attribution pair: injury text, first listed return estimate, prior episodes, label."""
    att = build(spark, tables_dir)
    reports = ep.with_report_keys(ep.injury_only(common.reports(spark, tables_dir)))
    labelled = ep.label_reports_collapsed(reports)
    first = labelled.groupBy(ep.PLAYER_KEY, ep.INJURY_KEY, "injury_group").agg(
        F.min_by("estimated_return_time", F.struct("updated_date", "upload_timestamp")).alias("first_estimate"))
    pairs = att.pairs.join(first, ["player_key", "injury_key", "injury_group"], "left")
    return pairs.select(
        "player", "injury", "injury_group", "return_date", "first_estimate",
        F.lower(F.coalesce("injury", F.lit(""))).alias("injury_text"),
        return_weeks("first_estimate").alias("estimate_weeks"),
        return_kind("first_estimate").alias("estimate_kind"),
        F.greatest(F.col("injury_group") - 1, F.lit(0)).cast("double").alias("earlier_episodes"),
        F.year("return_date").alias("season"),
        F.col("rounds_missed").cast("double").alias("label"),
    )


def length_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="injury_text", outputCol="injury_words"),
        HashingTF(inputCol="injury_words", outputCol="injury_vec", numFeatures=256),
        StringIndexer(inputCol="estimate_kind", outputCol="kind_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="kind_idx", outputCol="kind_vec", handleInvalid="keep"),
        Imputer(inputCols=["estimate_weeks"], outputCols=["estimate_weeks_i"], strategy="median"),
        VectorAssembler(inputCols=["estimate_weeks_i", "earlier_episodes", "kind_vec", "injury_vec"],
                        outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6,
                              featureSubsetStrategy="all", seed=SEED),
    ])


def absence_length_model(spark: SparkSession, tables_dir: str,
                         train_seasons: tuple[int, ...] | None = None) -> DataFrame:
    """Held-out season pairs with predicted rounds missed next to the actual figure."""
    rows = length_features(spark, tables_dir)
    train, test = split_seasons(rows, train_seasons)
    _, scored = fit_and_score(train, test, length_pipeline())
    return scored.select("player", "injury", "injury_group", "return_date", "first_estimate", "estimate_weeks",
                         F.col("label").cast("int").alias("rounds_missed"),
                         F.col("prediction").alias("predicted_rounds_missed"))
