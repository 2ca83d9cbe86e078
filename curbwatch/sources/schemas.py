"""Declared schemas of every stored table and stream.

Tables are always read with these schemas, never with inferred ones, so a file
with a drifted type fails loudly instead of silently changing a result.
"""

from pyspark.sql.types import (BinaryType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REPORT_FIELDS = (
    ("id", StringType()),
    ("user_id", StringType()),
    ("description", StringType()),
    ("photo_url", StringType()),
    ("license_plate", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("created_at", TimestampType()),
    ("status", StringType()),
)
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]

REPORTS = _schema(*REPORT_FIELDS)

REPORT_CHANGES = _schema(
    ("seq", LongType()),
    ("op", StringType()),
    ("commit_ts", TimestampType()),
    *REPORT_FIELDS,
)

SUBMISSIONS = _schema(
    ("id", StringType()),
    ("user_id", StringType()),
    ("description", StringType()),
    ("photo_uri", StringType()),
    ("content", BinaryType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("submitted_at", TimestampType()),
    ("ocr_json", StringType()),
)

PROFILES = _schema(
    ("user_id", StringType()),
    ("username", StringType()),
    ("birthdate", DateType()),
    ("profile_photo_url", StringType()),
    ("updated_at", TimestampType()),
)
PROFILE_COLUMNS = [f.name for f in PROFILES.fields]

ACCOUNTS = _schema(
    ("user_id", StringType()),
    ("email", StringType()),
)

PROFILE_EDITS = _schema(
    ("seq", LongType()),
    ("user_id", StringType()),
    ("username", StringType()),
    ("birthdate_text", StringType()),
    ("image_uri", StringType()),
    ("content", BinaryType()),
    ("edited_at", TimestampType()),
)

DELETE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("report_id", StringType()),
    ("requester_email", StringType()),
    ("requested_at", TimestampType()),
)

PLACES = _schema(
    ("place_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("name", StringType()),
    ("street", StringType()),
    ("city", StringType()),
    ("subregion", StringType()),
    ("region", StringType()),
    ("country", StringType()),
)

PHOTO_OBJECTS = _schema(
    ("bucket", StringType()),
    ("path", StringType()),
    ("content_type", StringType()),
    ("cache_control", StringType()),
    ("content", BinaryType()),
)
PHOTO_OBJECT_COLUMNS = [f.name for f in PHOTO_OBJECTS.fields]

TABLES = {
    "reports": REPORTS,
    "report_changes": REPORT_CHANGES,
    "submissions": SUBMISSIONS,
    "profiles": PROFILES,
    "accounts": ACCOUNTS,
    "profile_edits": PROFILE_EDITS,
    "delete_requests": DELETE_REQUESTS,
    "places": PLACES,
    "photo_objects": PHOTO_OBJECTS,
}
