"""How much each factor adds to the odds of an injury when the others are held equal."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.plans import common
from absentia.plans.factors import age_on, prior_episode_counts
from absentia.plans.summaries import build

NUMBERS = ["age", "time_on_ground_percentage", "prior_episodes"]
EFFECTS = "factor string, value string, effect double, standard_error double"


def factor_effects(rows: DataFrame, group: str, numbers: list[str], label: str = "positive") -> DataFrame:
    """Coefficients of a logistic model of ``label`` with a constant per ``group``, and their standard errors.

    The fit maximises the likelihood without penalty.  Rows with a NULL factor are left out, and so are groups in
    which ``label`` never varies, since their constants would be infinite.  Equal rows are counted first, so the
    fit passes over their distinct values only.  Without any group left the result is empty.
    """
    counts = rows.dropna(subset=[group, *numbers]).groupBy(group, *numbers).agg(
        F.count(F.lit(1)).cast("double").alias("weight"), F.avg(F.col(label).cast("double")).alias("share"))
    varied = counts.groupBy(group).agg(F.max("share").alias("most"), F.min("share").alias("least")).where(
        "most > 0 and least < 1").select(group)
    counts = counts.join(varied, group).cache()
    try:
        if counts.isEmpty():
            return rows.sparkSession.createDataFrame([], EFFECTS)
        # One more, unused category keeps the encoder working with a single group.
        index = StringIndexer(inputCol=group, outputCol="_group", stringOrderType="alphabetAsc", handleInvalid="keep")
        stages = [index, OneHotEncoder(inputCols=["_group"], outputCols=["_groups"], dropLast=True),
                  VectorAssembler(inputCols=[*numbers, "_groups"], outputCol="_factors"),
                  GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_factors", labelCol="share",
                                              weightCol="weight", fitIntercept=False, maxIter=50, tol=1e-10)]
        fitted = Pipeline(stages=stages).fit(counts)
        names = [(n, "") for n in numbers] + [(group, value) for value in fitted.stages[0].labels]
        model = fitted.stages[-1]
        values = zip(names, model.coefficients.toArray().tolist(), model.summary.coefficientStandardErrors)
        return rows.sparkSession.createDataFrame([(*name, effect, error) for name, effect, error in values], EFFECTS)
    finally:
        counts.unpersist()


def injury_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of venue, time on ground, age and injury history on the odds that an injury absence follows a match."""
    att = build(spark, tables_dir)
    apps = common.merged_appearances(spark, tables_dir, ["player_id", "venue_name", "time_on_ground_percentage"], ab.DEFAULT_SINCE)
    one = apps.groupBy("match_id", "player_id").agg(
        *(F.min(c).alias(c) for c in ("player_key", "match_date", "venue_name")),
        F.min(F.col("time_on_ground_percentage").try_cast("double")).alias("time_on_ground_percentage"))
    born = common.register(spark, tables_dir).groupBy(F.col("player_id").cast("string").alias("player_id")).agg(
        F.min("birth_date").alias("birth_date"))
    rows = prior_episode_counts(one, att.episodes).join(born, "player_id", "left").withColumn(
        "age", age_on("match_date", "birth_date"))
    injured = att.explained_ids().select("player_key", F.col("last_match_date_before_injury").alias("match_date"),
                                         F.lit(True).alias("positive")).distinct()
    rows = rows.join(injured, ["player_key", "match_date"], "left").withColumn("positive", F.coalesce("positive", F.lit(False)))
    return factor_effects(rows, "venue_name", NUMBERS)
