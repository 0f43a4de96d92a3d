"""Subscriber demographic profiles from mobile app usage.

Inputs:

* the usage log: pipe-delimited records of 16 or more fields; field 0 is the
  subscriber (``mdn``), field 12 the duration in seconds, field 15 the app id;
* the app weights: ``app_id|name|male|female|age1..age5|category`` lines, the
  later line winning for a repeated id;
* the profile store: cells (row key, family, qualifier, write time, value),
  family ``f1`` holding ``mdn``, ``male``, ``female`` and ``age1``..``age5``.

A refresh folds each subscriber's app usage into the stored profile (see
``logloom.operators.profile_fold``), rounds the result to three decimals on
the exact binary value and upserts it into the store.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.numbers import (
    DECIMAL_TEXT, DIGITS_TEXT, SIGNED_DIGITS_TEXT, bounded_integer, finite_decimal, matches,
    round_half_away_3, round_half_away_3_sql,
)
from logloom.functions.text import piece, with_split
from logloom.operators.joins import broadcast_if_small
from logloom.operators.profile_fold import (
    AGES, DEFAULT_PRIOR, GENDER, PROFILE_VALUES, default_prior_sql, fold_profile, fold_profile_sql,
)
from logloom.operators.ranking import top_n_per_group
from logloom.session import job_folder, table_path
from logloom.sinks.commits import is_committed
from logloom.sinks.store import SnapshotStore
from logloom.sources.lines import read_lines

QUALIFIERS = ("mdn",) + PROFILE_VALUES
PROFILE_FAMILY = "f1"


# --- usage ------------------------------------------------------------------

def usage_records(lines: DataFrame) -> DataFrame:
    """(log_date, mdn, duration, app_id) per record of 16+ fields with an integer duration."""
    fields = F.col("_f")
    return (with_split(lines, "value", "|")
            .where(F.coalesce(F.size(fields) >= 16, F.lit(False)))
            .select("log_date", piece(fields, 0).alias("mdn"),
                    bounded_integer(piece(fields, 12), SIGNED_DIGITS_TEXT).alias("duration"),
                    piece(fields, 15).alias("app_id"))
            .where(F.col("duration").isNotNull()))


def kept_usage(records: DataFrame) -> DataFrame:
    """Records that feed profiles: a subscriber and an all-digit app id."""
    return records.where((F.col("mdn") != "") & matches("app_id", DIGITS_TEXT))


def with_app_number(usage: DataFrame) -> DataFrame:
    """Add ``app_num``, the 64-bit integer value of the app id text."""
    return usage.withColumn("app_num", F.col("app_id").try_cast("bigint")).where(
        F.col("app_num").isNotNull())


def usage_totals(usage: DataFrame) -> DataFrame:
    """Total duration and uses per (mdn, app id text)."""
    return usage.groupBy("mdn", "app_id").agg(
        F.sum("duration").alias("total_duration"), F.count(F.lit(1)).alias("use_count"))


def top_apps(totals: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` apps with most usage time per subscriber."""
    top = top_n_per_group(totals, ["mdn"], [F.desc("total_duration"), F.asc("app_id")],
                          n, "rank")
    return top.select("mdn", F.col("rank").cast("int"), "app_id", "total_duration")


def daily_active_by_app(usage: DataFrame) -> DataFrame:
    """Distinct subscribers, usage time and records per (landing day, app)."""
    return (with_app_number(usage).groupBy("log_date", F.col("app_num").alias("app_id"))
            .agg(F.count_distinct("mdn").alias("subscribers"),
                 F.sum("duration").alias("total_duration"),
                 F.count(F.lit(1)).alias("records")))


def approx_subscribers_by_app(usage: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct subscribers per app from mergeable HLL sketches."""
    return (with_app_number(usage).groupBy(F.col("app_num").alias("app_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mdn", lg_k)).cast("double")
                 .alias("subscribers")))


# --- app weights ------------------------------------------------------------

def app_weights(lines: DataFrame) -> DataFrame:
    """The current weights per app id: the valid line with the largest line_no."""
    fields = F.col("_f")
    weights = [finite_decimal(piece(fields, i + 2)).alias(n)
               for i, n in enumerate(PROFILE_VALUES)]
    valid_numbers = [matches(piece(fields, i + 2), DECIMAL_TEXT)
                     for i in range(len(PROFILE_VALUES))]
    cond = F.coalesce(F.size(fields) >= 9, F.lit(False))
    for v in valid_numbers:
        cond = cond & v
    parsed = (with_split(lines, "value", "|")
              .withColumn("app_id", bounded_integer(piece(fields, 0), DIGITS_TEXT, "int"))
              .where(cond & F.col("app_id").isNotNull())
              .select("app_id", "line_no", *weights))
    latest = F.max_by(F.struct(*PROFILE_VALUES, "line_no"), "line_no")
    return (parsed.groupBy("app_id").agg(latest.alias("_w"))
            .select("app_id", *[F.col(f"_w.{c}").alias(c) for c in PROFILE_VALUES],
                    F.col("_w.line_no").alias("line_no")))


def weights_dimension(weights: DataFrame) -> DataFrame:
    """The weights keyed by a 64-bit app number, marked for broadcast when small."""
    return broadcast_if_small(weights.select(F.col("app_id").cast("bigint").alias("_app"),
                                             *PROFILE_VALUES))


def attach_weights(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Usage totals with the weights of their app (null for unknown apps)."""
    dim = weights_dimension(weights)
    joined = totals.join(dim, F.col("app_id").try_cast("bigint") == dim["_app"], "left")
    return joined.withColumn("has_weights", F.col("_app").isNotNull()).drop("_app")


def user_app_order(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Each subscriber's apps numbered in fold order: app id text descending."""
    w = Window.partitionBy("mdn").orderBy(F.desc("app_id"))
    return (attach_weights(totals, weights)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .select("mdn", "position", "app_id", "total_duration", "has_weights"))


# --- stored profiles --------------------------------------------------------

def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per row key with the latest value of each profile qualifier."""
    f1 = cells.where(F.col("family") == PROFILE_FAMILY)
    latest = [F.max_by("value", F.when(F.col("qualifier") == q, F.col("cell_ts"))).alias(q)
              for q in QUALIFIERS]
    return f1.groupBy("row_key").agg(*latest)


def stored_profiles(cells: DataFrame) -> DataFrame:
    """Each stored profile, with defaults for an unreadable gender or age vector."""
    latest = latest_cells(cells)
    parsed = {q: finite_decimal(F.col(q)) for q in PROFILE_VALUES}
    gender_ok = parsed["male"].isNotNull() & parsed["female"].isNotNull()
    ages_ok = parsed["age1"].isNotNull()
    for a in AGES[1:]:
        ages_ok = ages_ok & parsed[a].isNotNull()
    cols = [F.when(gender_ok, parsed[g]).otherwise(F.lit(DEFAULT_PRIOR[g])).alias(g)
            for g in GENDER]
    cols += [F.when(ages_ok, parsed[a]).otherwise(F.lit(DEFAULT_PRIOR[a])).alias(a)
             for a in AGES]
    return latest.select(F.col("row_key").alias("mdn"), *cols)


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """Scale gender and ages each to sum to one; a zero sum keeps the values."""
    def scaled(names):
        total = F.lit(0.0)
        for n in names:
            total = total + F.col(n)
        return [F.when(total != 0, F.col(n) / total).otherwise(F.col(n)).alias(n)
                for n in names]
    return profiles.select("mdn", *scaled(GENDER), *scaled(AGES))


def profile_export_lines(cells: DataFrame) -> DataFrame:
    """The store's export line per row key: present values joined by '|', plus '|'."""
    latest = latest_cells(cells)
    return latest.select(F.concat(F.concat_ws("|", *QUALIFIERS), F.lit("|")).alias("line"))


def validate_profile_lines(lines: DataFrame) -> DataFrame:
    """Lines of exactly eight fields with a subscriber id, typed where possible."""
    fields = F.col("_f")
    return (with_split(lines, "line", "|")
            .where(F.coalesce(F.size(fields) == 8, F.lit(False)) & (piece(fields, 0) != ""))
            .select(piece(fields, 0).alias("mdn"),
                    *[finite_decimal(piece(fields, i + 1)).alias(n)
                      for i, n in enumerate(PROFILE_VALUES)]))


def round_profiles(profiles: DataFrame) -> DataFrame:
    """Round the seven values to three decimals, ties away from zero."""
    return profiles.select("mdn", *[round_half_away_3(c).alias(c) for c in PROFILE_VALUES])


def profile_text_lines(profiles: DataFrame) -> DataFrame:
    """The text form ``mdn|male|female|age1|..|age5|`` of rounded profiles."""
    rounded = round_profiles(profiles)
    text = [F.col(c).cast("string") for c in PROFILE_VALUES]
    return rounded.select("mdn", F.concat(F.concat_ws("|", "mdn", *text), F.lit("|"))
                          .alias("line"))


def export_cells(profiles: DataFrame, cell_ts) -> DataFrame:
    """Store cells of profiles: family f1, one qualifier per column."""
    values = [F.col("mdn")] + [F.col(c).cast("string") for c in PROFILE_VALUES]
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value"))
                      for q, v in zip(QUALIFIERS, values)])
    return profiles.select(
        F.col("mdn").alias("row_key"), F.lit(PROFILE_FAMILY).alias("family"),
        F.explode(cells).alias("_c"), F.lit(cell_ts).cast("timestamp").alias("cell_ts")
    ).select("row_key", "family", "_c.qualifier", "cell_ts", "_c.value")


def profile_usage_union(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Profiles and usage totals in one table, each row tagged with its origin."""
    tagged_profiles = profiles.withColumn("source", F.lit("profile"))
    tagged_usage = totals.withColumn("source", F.lit("usage"))
    return (tagged_profiles.unionByName(tagged_usage, allowMissingColumns=True)
            .select("source", "mdn", "app_id", "total_duration", "use_count",
                    *PROFILE_VALUES))


# --- refresh ----------------------------------------------------------------

def refresh_profiles(usage: DataFrame, weights: DataFrame, priors: DataFrame,
                     only_active: bool = False) -> DataFrame:
    """Fold app usage into the priors; one rounded row per stored or active mdn.

    ``usage`` holds kept records (mdn, duration, app_id); ``priors`` holds
    (mdn, seven values).  With ``only_active``, stored subscribers without usage
    are left out.
    """
    return refresh_totals(usage_totals(usage), weights, priors, only_active)


def refresh_totals(totals: DataFrame, weights: DataFrame, priors: DataFrame,
                   only_active: bool = False) -> DataFrame:
    """``refresh_profiles`` for usage that is already summed per (mdn, app id)."""
    apps = apps_in_fold_order(totals, weights, "mdn")
    aligned = priors.select("mdn", F.struct(*PROFILE_VALUES).alias("prior")).join(
        apps, "mdn", "right" if only_active else "full")
    folded = aligned.select("mdn", fold_profile("prior", "apps").alias("_p"))
    return round_profiles(folded.select("mdn", *[F.col(f"_p.{c}").alias(c)
                                                 for c in PROFILE_VALUES]))


def apps_in_fold_order(totals: DataFrame, weights: DataFrame, *keys: str) -> DataFrame:
    """``apps`` per group: its apps with known weights, by app id text descending.

    The array has at most one entry per known app; it is empty, not null, for
    a group with unknown apps only.
    """
    app = F.struct(F.col("app_id"), F.col("total_duration").cast("double").alias("t"),
                   *PROFILE_VALUES)
    return attach_weights(totals, weights).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("has_weights"), app)), asc=False).alias("apps"))


def refresh_by_day(totals: DataFrame, weights: DataFrame, priors: DataFrame,
                   days: list[datetime.date]) -> DataFrame:
    """The profiles after each of ``days``: run_id (the day as text), mdn, seven values.

    ``totals`` are those of ``daily_usage_totals``.  A subscriber's days are folded in
    one pass, each starting from the rounded result of the day before.  New
    subscribers appear from their first day on.
    """
    by_day = apps_in_fold_order(totals, weights, "mdn", "log_date").groupBy("mdn").agg(
        F.map_from_entries(F.collect_list(F.struct("log_date", "apps"))).alias("by_day"))
    aligned = priors.select("mdn", F.struct(*PROFILE_VALUES).alias("prior")).join(
        by_day, "mdn", "full")
    dates = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    results = F.expr(f"aggregate(array({dates}), array(prior), (done, day) -> {_NEXT_DAY_SQL})")
    runs = F.array(*[F.lit(day.isoformat()) for day in days])
    return (aligned.select("mdn", F.inline(F.arrays_zip(
                runs.alias("run_id"), F.slice(results, 2, len(days)).alias("profile"))))
            .where("profile IS NOT NULL").select("run_id", "mdn", "profile.*"))


#: SQL text appending one day's rounded profile to ``done``; null before any usage.
_NEXT_DAY_SQL = f"""concat(done, transform(transform(
    array(named_struct('last', element_at(done, -1), 'apps', element_at(by_day, day))),
    d -> CASE WHEN d.last IS NOT NULL OR d.apps IS NOT NULL
         THEN {fold_profile_sql(f"coalesce(d.last, {default_prior_sql()})", "d.apps")} END),
    p -> CASE WHEN p IS NOT NULL THEN named_struct(
         {", ".join(f"'{c}', {round_half_away_3_sql(f'p.{c}')}" for c in PROFILE_VALUES)}) END))"""


def refresh_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each refreshed subscriber moved from its stored profile."""
    b = before.select("mdn", *[F.col(c).alias(f"b_{c}") for c in PROFILE_VALUES],
                      F.lit(True).alias("_stored"))
    joined = after.join(b, "mdn", "left")
    diffs = [F.col(c) - F.coalesce(F.col(f"b_{c}"), F.lit(DEFAULT_PRIOR[c]))
             for c in PROFILE_VALUES]
    changed = F.lit(False)
    for d in diffs:
        changed = changed | (d != 0)
    return joined.select(
        "mdn",
        F.when(F.col("_stored").isNull(), "new").when(changed, "updated")
        .otherwise("unchanged").alias("status"),
        diffs[0].alias("male_change"),
        F.greatest(*[F.abs(d) for d in diffs]).alias("max_change"))


class ProfileStore(SnapshotStore):
    """The profile table: one row per mdn with the seven values, a snapshot per run."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "mdn")


def _empty_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "mdn string, " + ", ".join(f"{c} double" for c in PROFILE_VALUES))


def run_refresh(store: ProfileStore, usage: DataFrame, weights: DataFrame,
                run_id: str, seed_priors: DataFrame | None = None) -> DataFrame:
    """One refresh run: priors from the store (or ``seed_priors``), upsert the result.

    Rerunning a committed ``run_id`` returns that run's snapshot unchanged.
    """
    if store.has(run_id):
        return store.read(run_id)
    current = store.current()
    if current is None:
        priors = seed_priors if seed_priors is not None else _empty_profiles(store.spark)
        return store.write(refresh_profiles(usage, weights, priors), run_id)
    # Stored profiles are rounded already, so those without usage stay as they are.
    return store.upsert(refresh_profiles(usage, weights, current, only_active=True), run_id)


def daily_usage_totals(usage: DataFrame) -> DataFrame:
    """Usage totals per (landing day, mdn, app id text)."""
    return usage.groupBy("log_date", "mdn", "app_id").agg(
        F.sum("duration").alias("total_duration"), F.count(F.lit(1)).alias("use_count"))


def run_daily_refreshes(store: ProfileStore, usage: DataFrame, weights: DataFrame,
                        seed_priors: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One refresh per landing day without one, in date order, each seeded by the run before.

    Days are those of ``landed`` (column ``log_date``), which may include days
    without usable records; by default those of ``usage``.  A day without usage
    commits the table of the day before again.  The usage of new days is read once
    and reduced to totals per (day, mdn, app), written beside the store.  One new
    day is upserted; several are folded in one pass.  Only lists of days are
    brought to the driver.  Every run notes in which call it was made.
    """
    spark = store.spark
    last = store.log.last()
    call = 1 if last is None else last["call"] + 1
    days = [day for day in _days(usage if landed is None else landed) if not store.has(day.isoformat())]
    if not days:
        return seed_priors.limit(0) if last is None else store.current()
    folder = f"{store.path}/_usage_by_day/{uuid.uuid4().hex}"
    daily_usage_totals(usage.where(F.col("log_date").isin(days))).write.parquet(folder)
    totals = spark.read.parquet(folder)
    if last is not None and len(days) == 1:
        changed = refresh_totals(totals, weights, store.current(), only_active=True)
        return store.upsert(changed, days[0].isoformat(), call=call)
    used = set(_days(totals)) | ({days[0]} if last is None else set())
    priors = seed_priors if last is None else store.current()
    store.write_runs(refresh_by_day(totals, weights, priors, [day for day in days if day in used]),
                     [day.isoformat() for day in days], call=call)
    return store.current()


def _days(rows: DataFrame) -> list[datetime.date]:
    return [row[0] for row in rows.select("log_date").distinct().orderBy("log_date").collect()]


def refresh_runs(store: ProfileStore, usage: DataFrame, seed_priors: DataFrame) -> DataFrame:
    """What each daily refresh of a store did, one row per landing day.

    ``call`` counts the calls that made the runs; ``subscribers`` are stored after
    the run, ``added`` not before it, and ``updated`` were stored before and had
    ``usage`` that day.  Averages leave out profiles with a value outside 0 to 1.
    """
    spark = store.spark
    sound = F.lit(True)
    for name in PROFILE_VALUES:
        sound &= F.col(name).between(0, 1)
    runs = [store.table_of(entry).agg(F.count("*").alias("subscribers"),
                                    *[F.avg(F.when(sound, F.col(c))).alias(c) for c in PROFILE_VALUES])
            .select(F.lit(entry["run_id"]).cast("date").alias("log_date"),
                    F.lit(entry["call"]).alias("call"), "*") for entry in store.log.entries()]
    if not runs:
        return spark.createDataFrame([], "log_date date, call int, subscribers long, added long, updated "
                                     "long, " + ", ".join(f"{c} double" for c in PROFILE_VALUES))
    active = usage.groupBy("log_date").agg(F.count_distinct("mdn").alias("active"))
    # One row per day, so the window over all of them stays small.
    before = F.lag("subscribers", 1, seed_priors.count()).over(Window.orderBy("log_date"))
    added = F.col("subscribers") - before
    return (reduce(DataFrame.union, runs).withColumn("added", added).join(active, "log_date", "left")
            .select("log_date", "call", "subscribers", "added",
                    (F.coalesce("active", F.lit(0)) - F.col("added")).alias("updated"), *PROFILE_VALUES))


# --- jobs over a folder of tables -------------------------------------------

def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_records(read_lines(spark, table_path(tables_dir, "usage_log"), "log_date"))


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_weights(read_lines(spark, table_path(tables_dir, "app_weights"), "line_no"))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_profiles(spark.read.parquet(table_path(tables_dir, "profile_cells")))


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_totals(kept_usage(_usage(spark, tables_dir)))


def usage_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed usage records."""
    return _usage(spark, tables_dir)


def usage_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage time and uses per subscriber and app."""
    return _totals(spark, tables_dir)


def app_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current app weights."""
    return _weights(spark, tables_dir)


def stored_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles assembled from cells."""
    return _stored(spark, tables_dir)


def usage_with_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage totals with their app's weights."""
    return attach_weights(_totals(spark, tables_dir), _weights(spark, tables_dir)).drop(
        "has_weights")


def user_app_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's apps in fold order."""
    return user_app_order(_totals(spark, tables_dir), _weights(spark, tables_dir))


def normalized_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles rescaled to sum to one."""
    return normalize_profiles(_stored(spark, tables_dir))


def profile_usage_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles and usage totals in one tagged table."""
    return profile_usage_union(_stored(spark, tables_dir), _totals(spark, tables_dir))


def top_apps_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top apps per subscriber by usage time."""
    return top_apps(_totals(spark, tables_dir), n)


def daily_active_by_app_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct subscribers and usage per app."""
    return daily_active_by_app(kept_usage(_usage(spark, tables_dir)))


def approx_subscribers_by_app_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subscribers per app."""
    return approx_subscribers_by_app(kept_usage(_usage(spark, tables_dir)))


def profile_line_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines of the stored cells that pass the eight-field check."""
    cells = spark.read.parquet(table_path(tables_dir, "profile_cells"))
    return validate_profile_lines(profile_export_lines(cells))


def profile_text_lines_job(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Stored profiles written as pipe-terminated text lines."""
    lines = profile_text_lines(_stored(spark, tables_dir))
    output = output or job_folder(spark, "profile_text_lines")
    lines.select("line").write.mode("errorifexists").text(output)
    back = spark.read.text(output)
    return back.select(F.substring_index("value", "|", 1).alias("mdn"),
                       F.col("value").alias("line"))


CELLS_SCHEMA = ("row_key string, family string, qualifier string, cell_ts timestamp, "
                "value string")


def export_run_cells(store: ProfileStore, run_id: str, cell_ts) -> DataFrame:
    """Write a run's snapshot as store cells under ``<store>/cells/run_id=<id>``.

    The export is written once per run id (a rerun keeps the first export)
    and read back in the cell layout the stored-profile reader accepts.
    """
    path = f"{store.path}/cells/run_id={run_id}"
    if not is_committed(store.spark, path):
        export_cells(store.read(run_id), cell_ts).write.mode("overwrite").parquet(path)
    return store.spark.read.schema(CELLS_SCHEMA).parquet(path)


def profile_refresh_job(spark: SparkSession, tables_dir: str, run_id: str = "refresh",
                        store_path: str | None = None) -> DataFrame:
    """Refresh profiles from all usage, upsert them and export the store cells."""
    store = ProfileStore(spark, store_path or job_folder(spark, "profile_store"))
    usage = kept_usage(_usage(spark, tables_dir))
    result = run_refresh(store, usage, _weights(spark, tables_dir), run_id,
                         seed_priors=_stored(spark, tables_dir))
    export_run_cells(store, run_id, _export_time(usage))
    return result


def _export_time(usage: DataFrame):
    """Write time of exported cells: the day after the last landing day."""
    last = usage.select("log_date").agg(F.max("log_date")).collect()[0][0]
    return None if last is None else datetime.datetime.combine(
        last + datetime.timedelta(days=1), datetime.time())


def profile_store_export_job(spark: SparkSession, tables_dir: str, run_id: str = "refresh",
                             store_path: str | None = None) -> DataFrame:
    """Refresh profiles and return the exported store cells of the new snapshot."""
    store_path = store_path or job_folder(spark, "profile_store")
    profile_refresh_job(spark, tables_dir, run_id, store_path)
    return spark.read.schema(CELLS_SCHEMA).parquet(f"{store_path}/cells/run_id={run_id}")


def profile_refresh_daily_job(spark: SparkSession, tables_dir: str,
                              store_path: str | None = None) -> DataFrame:
    """One refresh per landing day, chained through the store."""
    store = ProfileStore(spark, store_path or job_folder(spark, "profile_store_daily"))
    lines = read_lines(spark, table_path(tables_dir, "usage_log"), "log_date")
    return run_daily_refreshes(store, kept_usage(usage_records(lines)), _weights(spark, tables_dir),
                               _stored(spark, tables_dir), landed=lines)


def profile_refresh_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of each subscriber's profile in one refresh."""
    stored = _stored(spark, tables_dir)
    usage = kept_usage(_usage(spark, tables_dir))
    after = refresh_profiles(usage, _weights(spark, tables_dir), stored)
    return refresh_diff(stored, after)
