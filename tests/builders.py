"""Small hand-made tables with the declared schemas."""

from __future__ import annotations

import datetime

from curbwatch.sources import schemas

T0 = datetime.datetime(2025, 10, 1, 12, 0, 0)


def report(rid, user, lat=50.08, lon=14.43, minutes=0, plate="1AB 2345", desc="d",
           url=None, status=None):
    url = url or f"https://x.example/storage/v1/object/public/report-photos/{user}/{rid}.jpg"
    created = None if minutes is None else T0 + datetime.timedelta(minutes=minutes)
    return (rid, user, desc, url, plate, lat, lon, created, status)


def reports(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORTS)


def profile(user, name="name", url=None):
    return (user, name, datetime.date(1990, 1, 15), url, T0)


def profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.PROFILES)


def change(seq, op, rid, user=None, status=None, lat=50.08, lon=14.43, minutes=0, plate="1AB 2345"):
    if op == "DELETE":
        return (seq, op, T0, rid, None, None, None, None, None, None, None, None)
    return (seq, op, T0) + report(rid, user, lat, lon, minutes, plate, status=status)


def changes(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT_CHANGES)
