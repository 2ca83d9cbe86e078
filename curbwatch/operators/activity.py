"""When and how steadily people report: local-time activity views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions import labels
from curbwatch.functions.text import js_trim


def reporter_streaks(reports: DataFrame, zone: str = labels.LOCAL_ZONE) -> DataFrame:
    """Per reporter: active local days and the longest run of consecutive active days.

    Reports are first reduced to distinct (reporter, day) pairs, so a reporter's
    window holds at most one row per calendar day however many reports they
    file.  Consecutive days share ``day - row_number`` (gaps and islands).
    """
    days = (reports.filter(F.col("created_at").isNotNull())
            .select("user_id", F.to_date(labels.local_time("created_at", zone)).alias("day"))
            .distinct())
    by_day = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(by_day)))
    runs = islands.groupBy("user_id", "island").agg(F.count(F.lit(1)).alias("run"),
                                                     F.max("day").alias("run_end"))
    return runs.groupBy("user_id").agg(
        F.sum("run").alias("active_days"),
        F.max("run").alias("longest_streak_days"),
        F.max("run_end").alias("last_active_day"))


def weekly_hour_profile(reports: DataFrame, zone: str = labels.LOCAL_ZONE) -> DataFrame:
    """Reports per local weekday (1 = Monday) and hour, for planning enforcement."""
    local = labels.local_time("created_at", zone)
    return (reports.filter(F.col("created_at").isNotNull())
            .select(((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"),
                    F.hour(local).alias("hour"), "user_id")
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("reports"), F.countDistinct("user_id").alias("reporters")))


def repeat_offender_plates(reports: DataFrame, min_days: int = 2,
                           zone: str = labels.LOCAL_ZONE) -> DataFrame:
    """Plates reported on at least ``min_days`` distinct local days.

    Per plate: days, reports, distinct reporters, distinct 0.01-degree cells and
    first and last report time.  Reports without a plate or a time are skipped.
    Repeated combinations are counted together first, since counting several
    columns' distinct values copies each row once per column.
    """
    plated = (reports.filter(F.nullif(F.col("license_plate"), F.lit("")).isNotNull()
                             & F.col("created_at").isNotNull())
              .select("license_plate", "user_id", "created_at",
                      F.to_date(labels.local_time("created_at", zone)).alias("day"),
                      F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_lat"),
                      F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_lon")))
    combinations = plated.groupBy("license_plate", "user_id", "day", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))
    per_plate = combinations.groupBy("license_plate").agg(
        F.countDistinct("day").alias("days"),
        F.sum("n").alias("reports"),
        F.countDistinct("user_id").alias("reporters"),
        F.countDistinct("cell_lat", "cell_lon").alias("cells"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return per_plate.filter(F.col("days") >= min_days)


# Statuses that close a report, compared after trimming and lower-casing.
CLOSING_STATUSES = ("resolved", "rejected")


def report_resolution_times(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Per report closed by an UPDATE event: its closing status and hours to close.

    The closing event is the UPDATE with the smallest ``seq`` whose status,
    trimmed and lower-cased, is a closing status; hours run from the report's
    ``created_at`` (stored row, else its first INSERT event) to that event's
    ``commit_ts``.  Repeated deliveries of an event count once.
    """
    status = F.lower(F.trim(F.col("status")))
    closes = (changes.filter((F.col("op") == "UPDATE") & status.isin(*CLOSING_STATUSES))
              .groupBy("id").agg(F.min_by(F.struct(status.alias("closed_as"), "commit_ts"),
                                          F.col("seq")).alias("c")))
    inserted = (changes.filter(F.col("op") == "INSERT").groupBy("id")
                .agg(F.min_by("created_at", F.col("seq")).alias("inserted_at")))
    stored = reports.select("id", F.col("created_at").alias("stored_at"))
    opened = (closes.join(stored, "id", "left").join(inserted, "id", "left")
              .withColumn("opened_at", F.coalesce("stored_at", "inserted_at")))
    hours = (F.unix_micros(F.col("c.commit_ts")) - F.unix_micros(F.col("opened_at"))) / 3.6e9
    return opened.select("id", F.col("c.closed_as").alias("closed_as"), "opened_at",
                         F.col("c.commit_ts").alias("closed_at"), hours.alias("hours_to_close"))


def status_normalization(reports: DataFrame) -> DataFrame:
    """Stored statuses with their trimmed, lower-case form, and how many reports have each.

    NULL is a status of its own, and so is an empty text.
    """
    counts = reports.groupBy(F.col("status").alias("stored_status")).agg(
        F.count(F.lit(1)).alias("reports"))
    forms = counts.withColumn("normalized_status", F.lower(js_trim("stored_status")))
    same_form = Window.partitionBy("normalized_status")
    return forms.select("stored_status", "normalized_status", "reports",
                        F.sum("reports").over(same_form).alias("normalized_reports"))


def reporter_retention(reports: DataFrame, zone: str = labels.LOCAL_ZONE) -> DataFrame:
    """Reporters who come back, per local month of their first report and months since.

    Reports without a time are left out.  Each reporter is first reduced to the
    months they were active in, however many reports they made.
    """
    month = F.trunc(labels.local_time("created_at", zone), "month")
    active = reports.filter(F.col("created_at").isNotNull()).select("user_id", month.alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("reporters"))
    in_first_month = F.max(F.when(F.col("months_later") == 0, F.col("reporters")))
    return counts.withColumn("cohort_size", in_first_month.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", "months_later", "cohort_size", "reporters")
