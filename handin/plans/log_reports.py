"""Reports over the upload log itself (uploads, contests and teams).

Every report first removes repeated log rows, then aggregates with built-in
functions. Contests are a small reference table that Spark broadcasts by its
measured size; the log is joined and grouped with shuffles on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from handin.functions import calendar as cal
from handin.functions import ordering as order
from handin.operators import dedupe
from handin.operators.intake import missing
from handin.sources.tables import read_table

LATE_LOG_THRESHOLD_SECONDS = 3600
FINAL_WINDOW_HOURS = 24
TOP_TEAMS = 10


def _uploads(spark: SparkSession, data_dir: str, columns=dedupe.UPLOAD_COLUMNS) -> DataFrame:
    """The log with repeated rows removed, reading only ``columns`` (and upload_id)."""
    return dedupe.uploads_once(read_table(spark, data_dir, "uploads"), columns)


def _with_contest(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    contests = read_table(spark, data_dir, "contests").select("contest_id", "opens_at", "closes_at")
    return _uploads(spark, data_dir, columns).join(contests, "contest_id", "left")


_NAMED = ["contest_id", "team_id", "submission_id", "submitted_at"]


def dedupe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload log with repeated rows removed, one row per upload_id with its copy count."""
    return _uploads(spark, data_dir).select("upload_id", *dedupe.UPLOAD_COLUMNS, "n_logged")


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team submission name, the upload that counts now: the latest one sent."""
    named = _uploads(spark, data_dir, _NAMED).filter(~missing("submission_id"))
    latest = F.max(order.time_id_key(F.col("submitted_at"), F.col("upload_id")))
    return (
        named.groupBy("contest_id", "team_id", "submission_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_uploads"))
        .select(
            "contest_id",
            "team_id",
            "submission_id",
            order.key_id(F.col("_latest")).alias("upload_id"),
            order.key_time(F.col("_latest")).alias("submitted_at"),
            "n_uploads",
        )
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's attempt number within its team submission, and the upload it replaced."""
    named = _uploads(spark, data_dir, _NAMED).filter(~missing("submission_id"))
    w = Window.partitionBy("contest_id", "team_id", "submission_id").orderBy("submitted_at", "upload_id")
    prev_at = F.lag("submitted_at").over(w)
    return named.select(
        "upload_id",
        "contest_id",
        "team_id",
        "submission_id",
        F.row_number().over(w).cast("int").alias("attempt"),
        F.lag("upload_id").over(w).alias("replaces"),
        F.when(prev_at.isNotNull(), cal.whole_seconds(F.col("submitted_at"), prev_at)).alias("gap_seconds"),
        F.lead("upload_id").over(w).isNull().alias("is_last"),
    )


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads sent before their contest opened or at or after it closed."""
    u = _with_contest(spark, data_dir, ["contest_id", "team_id", "submitted_at"])
    early = F.col("submitted_at") < F.col("opens_at")
    late = F.col("submitted_at") >= F.col("closes_at")
    return u.filter(early | late).select(
        "upload_id",
        "contest_id",
        "team_id",
        "submitted_at",
        F.when(early, F.lit("early")).otherwise(F.lit("late")).alias("side"),
        F.when(early, cal.whole_seconds(F.col("opens_at"), F.col("submitted_at")))
        .otherwise(cal.whole_seconds(F.col("submitted_at"), F.col("closes_at")))
        .alias("seconds_outside"),
    )


def late_logged(spark: SparkSession, data_dir: str, threshold_seconds: int = LATE_LOG_THRESHOLD_SECONDS) -> DataFrame:
    """Log rows written at least ``threshold_seconds`` after their upload was sent."""
    u = _uploads(spark, data_dir, ["contest_id", "submitted_at", "logged_at"])
    delay = cal.micros_between(F.col("logged_at"), F.col("submitted_at"))
    return u.filter(delay >= F.lit(threshold_seconds * 1_000_000)).select(
        "upload_id",
        "contest_id",
        "submitted_at",
        "logged_at",
        cal.whole_seconds(F.col("logged_at"), F.col("submitted_at")).alias("delay_seconds"),
    )


def team_daily_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and UTC day: uploads, distinct submission names, and a running total."""
    u = _uploads(spark, data_dir, _NAMED).withColumn("day", cal.utc_day(F.col("submitted_at")))
    # A team belongs to one contest, so grouping by it too changes no group.
    daily = u.groupBy("team_id", "day", "contest_id").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("submission_id").alias("n_submission_ids"),
    )
    running = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "team_id",
        "day",
        "contest_id",
        "n_uploads",
        "n_submission_ids",
        F.sum("n_uploads").over(running).alias("running_uploads"),
    )


def contest_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contest and UTC day: uploads, active teams and uploads sent after closing."""
    u = _with_contest(spark, data_dir, ["contest_id", "team_id", "submitted_at"]).withColumn("day", cal.utc_day(F.col("submitted_at")))
    return u.groupBy("contest_id", "day").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("team_id").alias("n_teams"),
        F.count_if(F.col("submitted_at") >= F.col("closes_at")).alias("n_late"),
    )


def top_teams(spark: SparkSession, data_dir: str, k: int = TOP_TEAMS) -> DataFrame:
    """The ``k`` teams of each contest with the most distinct uploads.

    The rank filter lets Spark keep only the top ``k`` rows per contest in each
    task before the shuffle (a window group limit).
    """
    per_team = _uploads(spark, data_dir, ["contest_id", "team_id", "submitted_at"]).groupBy("contest_id", "team_id").agg(
        F.count(F.lit(1)).alias("n_uploads"), F.max("submitted_at").alias("last_submitted_at")
    )
    w = Window.partitionBy("contest_id").orderBy(F.col("n_uploads").desc(), F.col("team_id").asc())
    return (
        per_team.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("contest_id", "rank", "team_id", "n_uploads", "last_submitted_at")
    )


def deadline_rush(spark: SparkSession, data_dir: str, hours: int = FINAL_WINDOW_HOURS) -> DataFrame:
    """Share of each contest's uploads, and its teams, in the final ``hours`` before closing."""
    u = _with_contest(spark, data_dir, ["contest_id", "team_id", "submitted_at"])
    start = F.col("closes_at") - F.expr(f"INTERVAL {int(hours)} HOURS")
    final = (F.col("submitted_at") >= start) & (F.col("submitted_at") < F.col("closes_at"))
    return (
        u.groupBy("contest_id")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.count_if(final).alias("n_final"),
            F.count_distinct(F.when(final, F.col("team_id"))).alias("n_final_teams"),
        )
        .select(
            "contest_id",
            "n_uploads",
            "n_final",
            (F.col("n_final") / F.col("n_uploads")).alias("final_share"),
            "n_final_teams",
        )
    )


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active teams per contest and UTC month, for dashboards.

    Counted over distinct (contest, month, team) triples, which Spark collapses
    map-side before one small shuffle: the count is exact, so it is within any
    error bound and exact for small counts, where a HyperLogLog sketch is not.
    """
    u = read_table(spark, data_dir, "uploads").select(
        "contest_id", cal.utc_month(F.col("submitted_at")).alias("month"), "team_id"
    )
    triples = u.distinct()
    return triples.groupBy("contest_id", "month").agg(F.count(F.lit(1)).alias("teams_estimate"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of logging delay (seconds) per contest, and the exact maximum.

    ``percentile_approx`` keeps a mergeable quantile sketch per contest, so the
    shuffle carries one small sketch per contest and task; with the default
    accuracy the rank error is at most n/10000.
    """
    u = _uploads(spark, data_dir, ["contest_id", "submitted_at", "logged_at"]).withColumn("delay", cal.seconds(F.col("logged_at"), F.col("submitted_at")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        u.groupBy("contest_id")
        .agg(q.alias("_q"), F.max("delay").alias("max_delay"))
        .select(
            "contest_id",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "max_delay",
        )
    )


@F.pandas_udf(T.StringType())
def _normal_name(names):
    import unicodedata

    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def team_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of one contest whose names are equal after NFC, trimming and case folding.

    Spark has no Unicode normalization function, so the normal form is computed
    by a vectorized pandas UDF on Arrow batches; grouping stays in Spark.
    """
    teams = read_table(spark, data_dir, "teams").filter(F.col("team_name").isNotNull())
    normal = teams.select("contest_id", "team_id", _normal_name("team_name").alias("normal_name"))
    return (
        normal.filter(F.col("normal_name") != "")
        .groupBy("contest_id", "normal_name")
        .agg(F.count(F.lit(1)).alias("n_teams"), F.array_sort(F.collect_list("team_id")).alias("team_ids"))
        .filter(F.col("n_teams") >= 2)
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# exactly defined reports above return; the tests compare each report with it.

DISTINCT_UPLOADS = "WITH u AS (SELECT DISTINCT * FROM uploads)"

DEDUPE_LOG_SQL = """
SELECT upload_id, any_value(contest_id) AS contest_id, any_value(team_id) AS team_id,
       any_value(submission_id) AS submission_id, any_value(memo) AS memo,
       any_value(file_name) AS file_name, any_value(submitted_at) AS submitted_at,
       any_value(logged_at) AS logged_at, count(*) AS n_logged
FROM uploads GROUP BY upload_id
"""

LATEST_SUBMISSION_SQL = f"""
{DISTINCT_UPLOADS},
named AS (SELECT * FROM u WHERE coalesce(submission_id, '') <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contest_id, team_id, submission_id
                               ORDER BY submitted_at DESC, upload_id DESC) AS rn,
         count(*) OVER (PARTITION BY contest_id, team_id, submission_id) AS n_uploads
  FROM named)
SELECT contest_id, team_id, submission_id, upload_id, submitted_at, n_uploads FROM ranked WHERE rn = 1
"""

RETRY_CHAINS_SQL = f"""
{DISTINCT_UPLOADS}
SELECT upload_id, contest_id, team_id, submission_id,
       CAST(row_number() OVER w AS INTEGER) AS attempt,
       lag(upload_id) OVER w AS replaces,
       CAST(floor((epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w)) / 1e6) AS BIGINT) AS gap_seconds,
       lead(upload_id) OVER w IS NULL AS is_last
FROM u WHERE coalesce(submission_id, '') <> ''
WINDOW w AS (PARTITION BY contest_id, team_id, submission_id ORDER BY submitted_at, upload_id)
"""

LATE_UPLOADS_SQL = f"""
{DISTINCT_UPLOADS}
SELECT u.upload_id, u.contest_id, u.team_id, u.submitted_at,
       CASE WHEN u.submitted_at < c.opens_at THEN 'early' ELSE 'late' END AS side,
       CAST(floor(CASE WHEN u.submitted_at < c.opens_at
                       THEN epoch_us(c.opens_at) - epoch_us(u.submitted_at)
                       ELSE epoch_us(u.submitted_at) - epoch_us(c.closes_at) END / 1e6) AS BIGINT) AS seconds_outside
FROM u JOIN contests c ON u.contest_id = c.contest_id
WHERE u.submitted_at < c.opens_at OR u.submitted_at >= c.closes_at
"""

LATE_LOGGED_SQL = f"""
{DISTINCT_UPLOADS}
SELECT upload_id, contest_id, submitted_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(submitted_at)) / 1e6) AS BIGINT) AS delay_seconds
FROM u WHERE epoch_us(logged_at) - epoch_us(submitted_at) >= {LATE_LOG_THRESHOLD_SECONDS * 1_000_000}
"""

TEAM_DAILY_UPLOADS_SQL = f"""
{DISTINCT_UPLOADS},
daily AS (
  SELECT team_id, CAST(timezone('UTC', submitted_at) AS DATE) AS day, any_value(contest_id) AS contest_id,
         count(*) AS n_uploads, count(DISTINCT submission_id) AS n_submission_ids
  FROM u GROUP BY team_id, day)
SELECT team_id, day, contest_id, n_uploads, n_submission_ids,
       CAST(sum(n_uploads) OVER (PARTITION BY team_id ORDER BY day) AS BIGINT) AS running_uploads
FROM daily
"""

CONTEST_DAILY_ACTIVITY_SQL = f"""
{DISTINCT_UPLOADS}
SELECT u.contest_id, CAST(timezone('UTC', u.submitted_at) AS DATE) AS day, count(*) AS n_uploads,
       count(DISTINCT u.team_id) AS n_teams, count(*) FILTER (WHERE u.submitted_at >= c.closes_at) AS n_late
FROM u LEFT JOIN contests c ON u.contest_id = c.contest_id
GROUP BY u.contest_id, day
"""

TOP_TEAMS_SQL = f"""
{DISTINCT_UPLOADS},
per_team AS (
  SELECT contest_id, team_id, count(*) AS n_uploads, max(submitted_at) AS last_submitted_at
  FROM u GROUP BY contest_id, team_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY contest_id ORDER BY n_uploads DESC, team_id) AS INTEGER) AS rank
  FROM per_team)
SELECT contest_id, rank, team_id, n_uploads, last_submitted_at FROM ranked WHERE rank <= {TOP_TEAMS}
"""

DEADLINE_RUSH_SQL = f"""
{DISTINCT_UPLOADS},
marked AS (
  SELECT u.contest_id, u.team_id,
         u.submitted_at >= c.closes_at - INTERVAL {FINAL_WINDOW_HOURS} HOURS AND u.submitted_at < c.closes_at AS final
  FROM u LEFT JOIN contests c ON u.contest_id = c.contest_id)
SELECT contest_id, count(*) AS n_uploads, count(*) FILTER (WHERE final) AS n_final,
       count(*) FILTER (WHERE final) / count(*) AS final_share,
       count(DISTINCT team_id) FILTER (WHERE final) AS n_final_teams
FROM marked GROUP BY contest_id
"""

REFERENCE_SQL = {
    "dedupe_log": DEDUPE_LOG_SQL,
    "latest_submission": LATEST_SUBMISSION_SQL,
    "retry_chains": RETRY_CHAINS_SQL,
    "late_uploads": LATE_UPLOADS_SQL,
    "late_logged": LATE_LOGGED_SQL,
    "team_daily_uploads": TEAM_DAILY_UPLOADS_SQL,
    "contest_daily_activity": CONTEST_DAILY_ACTIVITY_SQL,
    "top_teams": TOP_TEAMS_SQL,
    "deadline_rush": DEADLINE_RUSH_SQL,
}
