"""Split jobs: cutoff splits from per-series plans, future grids, expanding
folds and their summaries, positional takes and the lag-baseline backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import lags, scoring, splits
from loadcast.operators.future import future_grid, horizon_within_lag
from loadcast.operators.profile import rank_within
from loadcast.plans import common
from loadcast.sources import tables

# Expanding-fold settings per resolution: folds, test rows, gap rows.
FOLDS = {"hourly": (5, 8760, 24), "daily": (5, 60, 1)}
HOLDOUT_START = "2018-01-01 00:00:00"


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.parse_plans(tables.split_plans(spark, data_dir))


def _plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated row of each plan's series with its role; plans without a
    parsed cutoff drop out."""
    plans = _plans(spark, data_dir).filter(F.col("cutoff_ts").isNotNull())
    rows = plans.select("plan_id", "series_id", "cutoff_ts", "boundary").join(
        common.curated(spark, data_dir), "series_id"
    )
    return rows.withColumn("role", splits.split_role("reading_ts", "cutoff_ts", "boundary"))


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of each plan's series labelled train or test at its cutoff."""
    return _plan_rows(spark, data_dir).select("plan_id", "series_id", "reading_ts", "load_mw", "role")


def unparseable_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose cutoff text is null, blank or unparseable."""
    return _plans(spark, data_dir).filter(F.col("cutoff_ts").isNull()).select(
        "plan_id", "series_id", "cutoff_text"
    )


PLANS_SQL = """
plans AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(trim(cutoff_text), '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(try_strptime(trim(cutoff_text), '%Y-%m-%d') AS TIMESTAMP) END,
      CASE WHEN regexp_matches(trim(cutoff_text), '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN CAST(try_strptime(trim(cutoff_text), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END,
      CASE WHEN regexp_matches(trim(cutoff_text), '^\\d{2}-\\d{2}-\\d{4}$') THEN CAST(try_strptime(trim(cutoff_text), '%m-%d-%Y') AS TIMESTAMP) END,
      CASE WHEN regexp_matches(trim(cutoff_text), '^\\d{2}-[A-Za-z]{3}-\\d{4}$') THEN CAST(try_strptime(trim(cutoff_text), '%d-%b-%Y') AS TIMESTAMP) END
    ) AS cutoff_ts
  FROM split_plans)"""

PLAN_ROWS_SQL = (
    common.CURATED_SQL
    + ","
    + PLANS_SQL
    + """,
plan_rows AS (
  SELECT p.plan_id, p.series_id, c.reading_ts, c.load_mw,
         CASE WHEN (p.boundary = 'train' AND c.reading_ts <= p.cutoff_ts)
                OR (p.boundary <> 'train' AND c.reading_ts < p.cutoff_ts) THEN 'train' ELSE 'test' END AS role
  FROM plans p JOIN curated c USING (series_id)
  WHERE p.cutoff_ts IS NOT NULL)"""
)

CUTOFF_SPLIT_SQL = "WITH " + PLAN_ROWS_SQL + "\nSELECT plan_id, series_id, reading_ts, load_mw, role FROM plan_rows\n"


def split_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: parsed cutoff, train and test sizes, last train and first test time."""
    plans = _plans(spark, data_dir)
    agg = _plan_rows(spark, data_dir).groupBy("plan_id").agg(
        F.count(F.when(F.col("role") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("role") == "test", 1)).alias("n_test"),
        F.max(F.when(F.col("role") == "train", F.col("reading_ts"))).alias("train_last"),
        F.min(F.when(F.col("role") == "test", F.col("reading_ts"))).alias("test_first"),
    )
    out = plans.select("plan_id", "series_id", "cutoff_ts").join(agg, "plan_id", "left")
    parsed = F.col("cutoff_ts").isNotNull()
    return out.select(
        "plan_id",
        "series_id",
        "cutoff_ts",
        F.when(parsed, F.coalesce(F.col("n_train"), F.lit(0))).cast("long").alias("n_train"),
        F.when(parsed, F.coalesce(F.col("n_test"), F.lit(0))).cast("long").alias("n_test"),
        "train_last",
        "test_first",
    )


SPLIT_PLAN_SUMMARY_SQL = (
    "WITH "
    + PLAN_ROWS_SQL
    + """,
agg AS (
  SELECT plan_id, count(*) FILTER (WHERE role = 'train') AS n_train, count(*) FILTER (WHERE role = 'test') AS n_test,
         max(reading_ts) FILTER (WHERE role = 'train') AS train_last, min(reading_ts) FILTER (WHERE role = 'test') AS test_first
  FROM plan_rows GROUP BY plan_id)
SELECT p.plan_id, p.series_id, p.cutoff_ts,
       CASE WHEN p.cutoff_ts IS NOT NULL THEN coalesce(a.n_train, 0) END AS n_train,
       CASE WHEN p.cutoff_ts IS NOT NULL THEN coalesce(a.n_test, 0) END AS n_test,
       a.train_last, a.test_first
FROM plans p LEFT JOIN agg a USING (plan_id)
"""
)


def train_test_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's train and test values on one time axis. A time is on one side
    only, so one projection lays them side by side without a join."""
    side = lambda role: F.when(F.col("role") == role, F.col("load_mw"))
    return _plan_rows(spark, data_dir).select(
        "plan_id", "reading_ts", side("train").alias("train_mw"), side("test").alias("test_mw")
    )


TRAIN_TEST_SIDE_BY_SIDE_SQL = (
    "WITH "
    + PLAN_ROWS_SQL
    + """
SELECT plan_id, reading_ts, CASE WHEN role = 'train' THEN load_mw END AS train_mw,
       CASE WHEN role = 'test' THEN load_mw END AS test_mw
FROM plan_rows
"""
)


def recombine_scored_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored with the latest 'rolling-v1' forecast, stacked with the
    unscored training rows of each plan."""
    rows = _plan_rows(spark, data_dir).select("plan_id", "series_id", "reading_ts", "load_mw", "role")
    latest = scoring.latest_forecasts(tables.forecasts(spark, data_dir))
    f = latest.filter(F.col("model_tag") == "rolling-v1").select(
        "series_id", F.col("target_ts").alias("reading_ts"), F.col("predicted_mw").alias("prediction")
    )
    scored = rows.filter(F.col("role") == "test").join(f, ["series_id", "reading_ts"], "left")
    train = rows.filter(F.col("role") == "train")
    out = scored.unionByName(train, allowMissingColumns=True)
    return out.select("plan_id", "series_id", "reading_ts", "load_mw", "role", "prediction")


RECOMBINE_SCORED_AND_TRAIN_SQL = (
    "WITH "
    + PLAN_ROWS_SQL.replace("plans AS (", "plans AS (", 1)
    + ",\n"
    + """latest AS (
  SELECT series_id, target_ts, CASE WHEN isnan(predicted_mw) THEN NULL ELSE predicted_mw END AS predicted_mw
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, target_ts, model_tag
                                     ORDER BY issued_at DESC, forecast_id DESC) AS rk
        FROM forecast_submissions WHERE model_tag = 'rolling-v1') t WHERE rk = 1)
SELECT r.plan_id, r.series_id, r.reading_ts, r.load_mw, r.role,
       CASE WHEN r.role = 'test' THEN l.predicted_mw END AS prediction
FROM plan_rows r LEFT JOIN latest l ON l.series_id = r.series_id AND l.target_ts = r.reading_ts
"""
)


def _grid_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    last = tables.readings(spark, data_dir).groupBy("series_id").agg(
        F.max("reading_ts").alias("last_ts")
    )
    plans = tables.split_plans(spark, data_dir).select("plan_id", "series_id", "horizon_steps")
    return plans.join(common.series_steps(spark, data_dir), "series_id").join(last, "series_id")


def future_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's future timestamps: k = 1..horizon steps after its series' last reading."""
    plans = _grid_plans(spark, data_dir).filter(horizon_within_lag("horizon_steps", "step_s"))
    grid = future_grid(plans, "last_ts", "step_s", "horizon_steps")
    return grid.select("plan_id", "series_id", F.col("step").cast("int"), "ts")


def rejected_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans whose horizon reaches beyond 364 days, where yearly lags run out."""
    out = _grid_plans(spark, data_dir).filter(~horizon_within_lag("horizon_steps", "step_s"))
    return out.select("plan_id", "series_id", "horizon_steps", "resolution")


FUTURE_TIME_GRID_SQL = """
WITH last AS (SELECT series_id, max(reading_ts) AS last_ts FROM load_readings GROUP BY series_id),
p AS (
  SELECT p.plan_id, p.series_id, p.horizon_steps, l.last_ts,
         CASE s.resolution WHEN 'hourly' THEN 3600 ELSE 86400 END AS step_s
  FROM split_plans p JOIN load_series s USING (series_id) JOIN last l USING (series_id))
SELECT plan_id, series_id, CAST(k AS INT) AS step, last_ts + to_seconds(k * step_s) AS ts
FROM p, LATERAL (SELECT range AS k FROM range(1, p.horizon_steps + 1)) r
WHERE p.horizon_steps * step_s <= 364 * 86400
"""


def fold_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series_id, k, test_size, gap): expanding-fold settings of each series."""
    s = tables.series(spark, data_dir).select("series_id", "resolution")
    def pick(i: int):
        e = None
        for res, vals in FOLDS.items():
            e = F.when(F.col("resolution") == res, F.lit(vals[i])) if e is None else e.when(
                F.col("resolution") == res, F.lit(vals[i])
            )
        return e.cast("long")
    return s.select("series_id", pick(0).alias("k"), pick(1).alias("test_size"), pick(2).alias("gap"))


def positioned_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with zero-based position, series row count and fold settings."""
    pos = common.clean_positioned(spark, data_dir, count_name="n")
    return pos.join(fold_params(spark, data_dir), "series_id")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows assigned to expanding-window folds (train or test), by position."""
    out = splits.expanding_folds(positioned_clean(spark, data_dir), "position", "n", "k", "test_size", "gap")
    return out.select("series_id", F.col("fold").cast("int"), "reading_ts", "position", "role")


def series_too_short_for_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with too few clean rows for their expanding folds."""
    counts = common.clean(spark, data_dir).groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    p = counts.join(fold_params(spark, data_dir), "series_id")
    return p.filter(~splits.has_folds(F.col("n"), F.col("k"), F.col("test_size"), F.col("gap")))


FOLD_ROWS_SQL = (
    common.CLEAN_SQL
    + """,
pos AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.series_id ORDER BY reading_ts) - 1 AS position,
         count(*) OVER (PARTITION BY c.series_id) AS n,
         CASE s.resolution WHEN 'hourly' THEN 8760 ELSE 60 END AS t,
         CASE s.resolution WHEN 'hourly' THEN 24 ELSE 1 END AS g
  FROM clean c JOIN load_series s USING (series_id)),
folds AS (
  SELECT pos.*, f.fold, n - (5 - f.fold) * t AS s FROM pos, (SELECT range AS fold FROM range(5)) f
  WHERE n - g - 5 * t > 0),
fold_rows AS (
  SELECT series_id, CAST(fold AS INT) AS fold, reading_ts, position, load_mw,
         CASE WHEN position < s - g THEN 'train' WHEN position >= s AND position < s + t THEN 'test' END AS role
  FROM folds)"""
)

EXPANDING_FOLDS_SQL = (
    "WITH " + FOLD_ROWS_SQL + "\nSELECT series_id, fold, reading_ts, position, role FROM fold_rows WHERE role IS NOT NULL\n"
)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time range of every fold's train and test part.

    Computed from position ranges: sizes are range lengths and the first and
    last timestamps come from looking up the rows at the range ends, so rows
    are never replicated per fold.
    """
    pos = positioned_clean(spark, data_dir)
    params = pos.select("series_id", "n", "k", "test_size", "gap").distinct()
    ranges = splits.fold_ranges(params, ["series_id"], "n", "k", "test_size", "gap")
    ends = ranges.select(
        "series_id", "fold", "role",
        F.explode(F.array(
            F.struct(F.lit("first").alias("end"), F.col("lo").alias("position")),
            F.struct(F.lit("last").alias("end"), (F.col("hi") - 1).alias("position")),
        )).alias("e"),
    ).select("series_id", "fold", "role", "e.end", "e.position")
    at = ends.join(pos.select("series_id", "position", "reading_ts"), ["series_id", "position"])
    times = at.groupBy("series_id", "fold", "role").agg(
        F.max(F.when(F.col("end") == "first", F.col("reading_ts"))).alias("first_ts"),
        F.max(F.when(F.col("end") == "last", F.col("reading_ts"))).alias("last_ts"),
    )
    out = ranges.withColumn("n_rows", F.col("hi") - F.col("lo")).join(
        times, ["series_id", "fold", "role"]
    )
    return out.select("series_id", "fold", "role", "n_rows", "first_ts", "last_ts")


FOLD_SUMMARY_SQL = (
    "WITH "
    + FOLD_ROWS_SQL
    + """
SELECT series_id, fold, role, count(*) AS n_rows, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM fold_rows WHERE role IS NOT NULL GROUP BY ALL
"""
)


def lag_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE per fold of the 364-day lag used as the forecast, and the mean over folds."""
    pos = positioned_clean(spark, data_dir)
    clean = common.clean(spark, data_dir)
    n, k, t, g = (F.col(c) for c in ("n", "k", "test_size", "gap"))
    test = pos.filter(splits.has_folds(n, k, t, g)).withColumn(
        "fold", splits.test_fold_of(F.col("position"), n, k, t)
    ).filter(F.col("fold").isNotNull())
    test = lags.time_offset_lags(test, clean, ["series_id"], "reading_ts", "load_mw", days=(364,), names=("lag1",))
    scored = test.groupBy("series_id", "fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("lag1").alias("n_scored"),
        scoring.rmse("load_mw", "lag1").alias("rmse"),
    )
    params = pos.select("series_id", "n", "k", "test_size", "gap").distinct()
    ranges = splits.fold_ranges(params, ["series_id"], "n", "k", "test_size", "gap")
    n_train = ranges.filter(F.col("role") == "train").select(
        "series_id", "fold", (F.col("hi") - F.col("lo")).alias("n_train")
    )
    out = n_train.join(scored, ["series_id", "fold"])
    mean = out.groupBy("series_id").agg(F.avg("rmse").alias("mean_rmse"))
    return out.join(mean, "series_id").select(
        "series_id", "fold", "n_train", "n_test", "n_scored", "rmse", "mean_rmse"
    )


LAG_BASELINE_BACKTEST_SQL = (
    "WITH "
    + FOLD_ROWS_SQL
    + """,
scored AS (
  SELECT f.series_id, f.fold, count(*) FILTER (WHERE role = 'train') AS n_train,
         count(*) FILTER (WHERE role = 'test') AS n_test,
         count(l.load_mw) FILTER (WHERE role = 'test') AS n_scored,
         sqrt(avg((f.load_mw - l.load_mw) ^ 2) FILTER (WHERE role = 'test')) AS rmse
  FROM fold_rows f LEFT JOIN clean l ON l.series_id = f.series_id AND l.reading_ts = f.reading_ts - INTERVAL 364 DAY
  WHERE role IS NOT NULL GROUP BY ALL)
SELECT s.*, avg(rmse) OVER (PARTITION BY series_id) AS mean_rmse FROM scored s
"""
)


def worst_days_lag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten 2018 days each series' 364-day-lag forecast missed by the most."""
    clean = common.clean(spark, data_dir)
    hold = clean.filter(F.col("reading_ts") >= F.lit(HOLDOUT_START).cast("timestamp_ntz"))
    hold = lags.time_offset_lags(hold, clean, ["series_id"], "reading_ts", "load_mw", days=(364,), names=("lag1",))
    daily = scoring.daily_abs_error(hold, ["series_id"], "reading_ts", "load_mw", "lag1")
    top = rank_within(daily, ["series_id"], [F.col("mae").desc(), F.col("date")], 10)
    return top.select("series_id", F.col("rank").cast("int"), "date", "mae", F.col("n_pairs").alias("n"))


WORST_DAYS_LAG_BASELINE_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + """,
d AS (
  SELECT c.series_id, CAST(c.reading_ts AS DATE) AS date, avg(abs(c.load_mw - l.load_mw)) AS mae, count(*) AS n
  FROM clean c JOIN clean l ON l.series_id = c.series_id AND l.reading_ts = c.reading_ts - INTERVAL 364 DAY
  WHERE c.reading_ts >= TIMESTAMP '2018-01-01 00:00:00' GROUP BY ALL)
SELECT series_id, CAST(rank AS INT) AS rank, date, mae, n FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY mae DESC, date) AS rank FROM d) t
WHERE rank <= 10
"""
)


def take_rows_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows at positions 100 to 199 of each series."""
    pos = common.curated_positioned(spark, data_dir)
    return pos.filter((F.col("position") >= 100) & (F.col("position") < 200)).select(
        "series_id", "position", "reading_ts", "load_mw"
    )


TAKE_ROWS_BY_POSITION_SQL = (
    "WITH "
    + common.CURATED_SQL
    + """
SELECT * FROM (
  SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY reading_ts) - 1 AS position,
         reading_ts, load_mw FROM curated) t
WHERE position >= 100 AND position < 200
"""
)


def first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last five curated rows of every series, flagged.

    Two top-5 windows (earliest, latest); Spark keeps only five rows per
    series and map task before shuffling, so the job never moves whole series.
    """
    c = common.curated(spark, data_dir)
    head = rank_within(c, ["series_id"], [F.col("reading_ts").asc()], 5).select(
        "series_id", "reading_ts", "load_mw", F.lit(True).alias("is_head"), F.lit(False).alias("is_tail")
    )
    tail = rank_within(c, ["series_id"], [F.col("reading_ts").desc()], 5).select(
        "series_id", "reading_ts", "load_mw", F.lit(False).alias("is_head"), F.lit(True).alias("is_tail")
    )
    both = head.unionByName(tail).groupBy("series_id", "reading_ts").agg(
        F.first("load_mw").alias("load_mw"), F.max("is_head").alias("is_head"), F.max("is_tail").alias("is_tail")
    )
    return both.select("series_id", "reading_ts", "load_mw", "is_head", "is_tail")


FIRST_LAST_ROWS_SQL = (
    "WITH "
    + common.CURATED_SQL
    + """
SELECT series_id, reading_ts, load_mw, position < 5 AS is_head, position >= n - 5 AS is_tail FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY reading_ts) - 1 AS position,
         count(*) OVER (PARTITION BY series_id) AS n FROM curated) t
WHERE position < 5 OR position >= n - 5
"""
)


UNPARSEABLE_CUTOFFS_SQL = "WITH " + PLANS_SQL + "\nSELECT plan_id, series_id, cutoff_text FROM plans WHERE cutoff_ts IS NULL\n"

REJECTED_HORIZONS_SQL = """
SELECT p.plan_id, p.series_id, p.horizon_steps, s.resolution
FROM split_plans p JOIN load_series s USING (series_id)
WHERE EXISTS (SELECT 1 FROM load_readings r WHERE r.series_id = p.series_id)
  AND p.horizon_steps * CASE s.resolution WHEN 'hourly' THEN 3600 ELSE 86400 END > 364 * 86400
"""

SERIES_TOO_SHORT_FOR_FOLDS_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + """
SELECT c.series_id, count(*) AS n, 5 AS k,
       CASE any_value(s.resolution) WHEN 'hourly' THEN 8760 ELSE 60 END AS test_size,
       CASE any_value(s.resolution) WHEN 'hourly' THEN 24 ELSE 1 END AS gap
FROM clean c JOIN load_series s USING (series_id) GROUP BY c.series_id
HAVING count(*) - gap - 5 * test_size <= 0
"""
)
