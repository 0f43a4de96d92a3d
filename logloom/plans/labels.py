"""Known subscriber demographics: cleaning, app weight estimation, model training.

The labels table holds (mdn, gender, age_band, source, updated_at) for some
subscribers; a subscriber can appear more than once and the latest row is
current.  Gender is trimmed and upper-cased and kept only as ``M`` or ``F``;
an age band is kept only in 1..5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.profile_fold import AGES, DEFAULT_PRIOR, PROFILE_VALUES
from logloom.plans.profiles import (
    _stored, _usage, _weights, attach_weights, kept_usage, refresh_profiles, with_app_number,
)
from logloom.session import checkpoint_root, job_folder, table_path


def clean_gender(col: str = "gender") -> F.Column:
    """``M`` or ``F`` after trimming white space and upper-casing; else null."""
    g = F.upper(F.regexp_replace(F.col(col), r"\A\s+|\s+\z", ""))
    return F.when(g.isin("M", "F"), g)


def current_labels(labels: DataFrame) -> DataFrame:
    """One current, cleaned label per subscriber.

    The latest ``updated_at`` wins; ties go to the smaller cleaned gender,
    then the smaller age band, nulls last, then the smaller source.  A subscriber has only a handful
    of label rows, so the window groups stay small.
    """
    cleaned = labels.select(
        "mdn", clean_gender().alias("gender"),
        F.when(F.col("age_band").between(1, 5), F.col("age_band")).cast("int").alias("age_band"),
        "source", "updated_at")
    w = Window.partitionBy("mdn").orderBy(F.desc("updated_at"), F.asc_nulls_last("gender"),
                                          F.asc_nulls_last("age_band"), "source")
    return (cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def weights_from_labels(usage: DataFrame, labels: DataFrame) -> DataFrame:
    """Per app, the usage-time share of each gender and age band among labelled users.

    Usage is first reduced to one row per (mdn, app) - a hot subscriber or
    app becomes one row per pair - and only then joined to the labels.
    """
    per_user = (with_app_number(usage).groupBy("mdn", "app_num")
                .agg(F.sum("duration").alias("t")).where(F.col("t") > 0))
    known = labels.where(F.col("gender").isNotNull() | F.col("age_band").isNotNull())
    joined = per_user.join(known.select("mdn", "gender", "age_band"), "mdn")
    t = F.col("t")
    gender_total = F.sum(F.when(F.col("gender").isNotNull(), t))
    band_total = F.sum(F.when(F.col("age_band").isNotNull(), t))
    aggs = [F.sum(F.when(F.col("gender") == "M", t)).alias("_m"), gender_total.alias("_g")]
    aggs += [F.sum(F.when(F.col("age_band") == i + 1, t)).alias(f"_a{i + 1}")
             for i in range(len(AGES))]
    aggs += [band_total.alias("_b"), F.count_distinct("mdn").alias("labelled_users")]
    sums = joined.groupBy(F.col("app_num").alias("app_id")).agg(*aggs)
    male = F.try_divide(F.coalesce("_m", F.lit(0)).cast("double"), F.col("_g"))
    cols = [male.alias("male"), (F.lit(1.0) - male).alias("female")]
    cols += [F.try_divide(F.coalesce(f"_a{i + 1}", F.lit(0)).cast("double"), F.col("_b"))
             .alias(a) for i, a in enumerate(AGES)]
    return sums.select("app_id", *cols, "labelled_users")


def with_known_labels(before: DataFrame, after: DataFrame, labels: DataFrame) -> DataFrame:
    """Refreshed profiles of labelled subscribers beside the profiles they started from.

    ``max_change`` is the largest change of a value; ``gender_before`` and the like
    are the probabilities given to the known gender and age band, null where the
    label lacks them or a profile has a value outside 0 to 1.
    """
    def profile(prefix: str, defaults: bool) -> list[Column]:
        return [F.coalesce(F.col(f"{prefix}.{c}"), F.lit(DEFAULT_PRIOR[c]) if defaults else F.lit(None))
                for c in PROFILE_VALUES]

    joined = (labels.select("mdn", "gender", "age_band", "source")
              .join(after.select("mdn", F.struct(*PROFILE_VALUES).alias("a")), "mdn")
              .join(before.select("mdn", F.struct(*PROFILE_VALUES).alias("b")), "mdn", "left"))
    old, new = profile("b", True), profile("a", False)
    sound = reduce(Column.__and__, [value.between(0, 1) for value in old + new])
    known = []
    for name, values in (("before", old), ("after", new)):
        gender = F.when(F.col("gender") == "M", values[0]).when(F.col("gender") == "F", values[1])
        known += [F.when(sound, gender).alias(f"gender_{name}"),
                  F.when(sound, F.get(F.array(*values[2:]), F.col("age_band") - 1)).alias(f"age_{name}")]
    change = F.greatest(*[F.abs(b - a) for a, b in zip(old, new)])
    return joined.select("source", "mdn", F.when(sound, change).alias("max_change"), *known)


def drift_by_source(known: DataFrame) -> DataFrame:
    """Average change, and agreement with the labels before and after, per label source."""
    return known.groupBy("source").agg(
        F.count("*").alias("subscribers"), F.avg("max_change").alias("mean_change"),
        *[F.avg(c).alias(c) for c in ("gender_before", "gender_after", "age_before", "age_after")])


def label_agreement(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Per gender label: matched subscribers, mean stored male and agreement share."""
    gendered = labels.where(F.col("gender").isNotNull()).select("mdn", "gender")
    joined = gendered.join(profiles.select("mdn", "male", "female"), "mdn")
    agrees = F.when(F.col("gender") == "M", F.col("male") > F.col("female")).otherwise(
        F.col("female") > F.col("male"))
    return joined.groupBy("gender").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("male").alias("mean_male"),
        F.avg(agrees.cast("double")).alias("agreement"))


# --- demographic classifier -------------------------------------------------

FEATURES = ("f_male", "f_female", "f_age1", "f_age2", "f_age3", "f_age4", "f_age5",
            "f_known_share", "f_log_time", "f_log_apps",
            "f_lab_male", "f_lab_age1", "f_lab_age2", "f_lab_age3", "f_lab_age4", "f_lab_age5")

#: Pseudo usage time (seconds) pulling label-derived app shares towards uniform.
LABEL_SHARE_SMOOTHING = 600.0


def usage_features(usage: DataFrame, weights: DataFrame) -> DataFrame:
    """Per subscriber: usage-time weighted app demographics and activity volume.

    Each feature is an aggregate over the subscriber's (mdn, app) totals, so
    the vector has a fixed, small width whatever the number of apps.
    """
    from logloom.plans.profiles import usage_totals
    totals = attach_weights(usage_totals(usage), weights)
    t = F.greatest(F.col("total_duration"), F.lit(0)).cast("double")
    known_t = F.when(F.col("has_weights"), t)
    aggs = [F.sum(known_t * F.col(c)).alias(f"_s_{c}") for c in ("male", "female") + AGES]
    aggs += [F.sum(known_t).alias("_known"), F.sum(t).alias("_all"),
             F.count(F.lit(1)).alias("_apps")]
    per_user = totals.groupBy("mdn").agg(*aggs)
    cols = [F.coalesce(F.try_divide(F.col(f"_s_{c}"), F.col("_known")), F.lit(0.0))
            .alias(f"f_{c}") for c in ("male", "female") + AGES]
    cols += [F.coalesce(F.try_divide(F.col("_known"), F.col("_all")), F.lit(0.0))
             .alias("f_known_share"),
             F.log1p(F.col("_all")).alias("f_log_time"),
             F.log1p(F.col("_apps").cast("double")).alias("f_log_apps")]
    return per_user.select("mdn", *cols)


def label_share_features(usage: DataFrame, labels: DataFrame,
                         smoothing: float = LABEL_SHARE_SMOOTHING) -> DataFrame:
    """Per subscriber: usage-time weighted label shares of the apps they use.

    Each app's share of male usage time and of each age band's usage time
    is taken from the labelled subscribers, leaving each subscriber's own
    usage out of the shares of the apps it uses (so its label does not leak
    into its own features), and smoothed towards uniform by ``smoothing``
    seconds.  Everything is aggregation and equi-joins on (mdn) and (app).
    """
    per_user = (with_app_number(usage).groupBy("mdn", "app_num")
                .agg(F.sum("duration").alias("t")).where(F.col("t") > 0))
    tagged = per_user.join(labels.select("mdn", "gender", "age_band"), "mdn", "left")
    t = F.col("t").cast("double")
    parts = {"g": F.when(F.col("gender").isNotNull(), t).otherwise(0.0),
             "m": F.when(F.col("gender") == "M", t).otherwise(0.0),
             "b": F.when(F.col("age_band").isNotNull(), t).otherwise(0.0)}
    parts.update({f"a{i}": F.when(F.col("age_band") == i, t).otherwise(0.0) for i in range(1, 6)})
    mine = tagged.select("mdn", "app_num", "t", *[v.alias(f"u_{k}") for k, v in parts.items()])
    per_app = mine.groupBy("app_num").agg(*[F.sum(f"u_{k}").alias(f"s_{k}") for k in parts])
    joined = mine.join(per_app, "app_num")

    def share(num: str, den: str, prior: float) -> F.Column:
        n = F.col(f"s_{num}") - F.col(f"u_{num}")
        d = F.col(f"s_{den}") - F.col(f"u_{den}")
        return (n + F.lit(smoothing * prior)) / (d + F.lit(smoothing))

    shares = joined.select("mdn", "t", share("m", "g", 0.5).alias("lab_male"),
                           *[share(f"a{i}", "b", 0.2).alias(f"lab_age{i}") for i in range(1, 6)])
    names = ["lab_male"] + [f"lab_age{i}" for i in range(1, 6)]
    sums = shares.groupBy("mdn").agg(F.sum("t").alias("_t"),
                                     *[F.sum(F.col(n) * F.col("t")).alias(f"_{n}") for n in names])
    return sums.select("mdn", *[(F.col(f"_{n}") / F.col("_t")).alias(f"f_{n}") for n in names])


def model_features(usage: DataFrame, weights: DataFrame, labels: DataFrame) -> DataFrame:
    """The full feature table: app-weight features and label-share features."""
    defaults = {"f_lab_male": 0.5, **{f"f_lab_age{i}": 0.2 for i in range(1, 6)}}
    return (usage_features(usage, weights)
            .join(label_share_features(usage, labels), "mdn", "left").fillna(defaults))


def train_and_score(features: DataFrame, labels: DataFrame, max_iter: int = 30):
    """Fit gender and age-band models on labelled subscribers.

    Returns ``(gender_model, age_model)``.  Training and scoring are
    Spark ML pipelines, distributed over the feature table.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # One feature preparation for both models; the scaler is unsupervised, so
    # fitting it on every subscriber leaks no label.
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(
        assembler.transform(features))
    joined = features.join(labels.select("mdn", "gender", "age_band"), "mdn", "left")
    prepared = scaler.transform(assembler.transform(joined))
    gender_train = prepared.where(F.col("gender").isNotNull()).withColumn(
        "label", (F.col("gender") == "M").cast("double"))
    age_train = prepared.where(F.col("age_band").isNotNull()).withColumn(
        "label", (F.col("age_band") - 1).cast("double"))
    gender_lr = LogisticRegression(
        maxIter=max_iter, regParam=0.01, probabilityCol="_gp", rawPredictionCol="_gr",
        predictionCol="_gpred").fit(gender_train)
    age_lr = LogisticRegression(
        maxIter=max_iter, regParam=0.01, family="multinomial", probabilityCol="_ap",
        rawPredictionCol="_ar", predictionCol="_apred").fit(age_train)
    return (PipelineModel(stages=[assembler, scaler, gender_lr]),
            PipelineModel(stages=[assembler, scaler, age_lr]))


def score(features: DataFrame, gender_model, age_model) -> DataFrame:
    """Gender probability and predicted classes per subscriber."""
    from pyspark.ml.functions import vector_to_array

    scored = age_model.transform(gender_model.transform(features).drop("_raw", "features"))
    return scored.select(
        "mdn",
        vector_to_array("_gp")[1].alias("male_probability"),
        F.when(F.col("_gpred") == 1.0, "M").otherwise("F").alias("predicted_gender"),
        (F.col("_apred") + 1).cast("int").alias("predicted_age_band"))


def demographic_predictions(usage: DataFrame, weights: DataFrame,
                            labels: DataFrame) -> DataFrame:
    """Predicted demographics of subscribers with usage but no known gender or age band.

    The feature table is computed once and checkpointed to the shared
    checkpoint folder: both model fits and the scoring read it back instead
    of re-aggregating the usage log.
    """
    checkpoint_root(usage.sparkSession)
    features = model_features(usage, weights, labels).checkpoint()
    gender_model, age_model = train_and_score(features, labels)
    known = labels.where("gender IS NOT NULL OR age_band IS NOT NULL").select("mdn")
    unlabelled = features.join(known, "mdn", "left_anti")
    return score(unlabelled, gender_model, age_model)


# --- jobs over a folder of tables -------------------------------------------

def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_labels(spark.read.parquet(table_path(tables_dir, "subscriber_labels")))


def current_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current label per subscriber."""
    return _labels(spark, tables_dir)


def weights_from_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App weights estimated from labelled subscribers' usage."""
    return weights_from_labels(kept_usage(_usage(spark, tables_dir)), _labels(spark, tables_dir))


def label_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of stored gender probabilities with known gender."""
    return label_agreement(_stored(spark, tables_dir), _labels(spark, tables_dir))


def demographic_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for unlabelled subscribers from models trained on labelled ones."""
    return demographic_predictions(kept_usage(_usage(spark, tables_dir)),
                                   _weights(spark, tables_dir), _labels(spark, tables_dir))


def refresh_by_source_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Refresh profiles, write those of labelled subscribers per label source, and compare the sources."""
    output = output or job_folder(spark, "profile_refresh_by_source")
    stored = _stored(spark, tables_dir)
    after = refresh_profiles(kept_usage(_usage(spark, tables_dir)), _weights(spark, tables_dir), stored)
    current = current_labels(spark.read.parquet(table_path(tables_dir, "subscriber_labels")))
    known = with_known_labels(stored, after, current)
    known.write.mode("errorifexists").partitionBy("source").parquet(output)
    return drift_by_source(spark.read.schema(known.schema).parquet(output))
