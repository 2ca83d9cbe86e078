"""Queries of the profile screen, profile form edits and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import profiles as prof
from curbwatch.plans.sql_parts import JS_WS_CLASS
from curbwatch.sources.tables import read_table

_FORM = r"^[0-9]{2}[^\n\r\x{2028}\x{2029}][0-9]{2}[^\n\r\x{2028}\x{2029}][0-9]{4}$"
_FORM_OK = f"coalesce(regexp_full_match(birthdate_text, '{_FORM}', 's'), false)"
_ERRORS = f"""
list_filter([
  CASE WHEN NULLIF(username, '') IS NULL THEN 'username_required'
       WHEN length(username) + length(regexp_replace(username, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) < 3
       THEN 'username_too_short' END,
  CASE WHEN NULLIF(birthdate_text, '') IS NULL THEN 'birthdate_required'
       WHEN NOT {_FORM_OK} THEN 'birthdate_format' END], lambda x: x IS NOT NULL)
"""
_BIRTHDATE = (f"CASE WHEN {_FORM_OK} THEN try_strptime(substr(birthdate_text, 7, 4) || '-' || "
              f"substr(birthdate_text, 4, 2) || '-' || substr(birthdate_text, 1, 2), '%Y-%m-%d')::DATE END")
_BASE = "https://qzkfrtmvbnplxyaw.objstore.example/storage/v1/object/public/profile-photos/"
_LOCAL = "coalesce(starts_with(image_uri, 'file://'), false)"
_EXT = ("coalesce(NULLIF(CASE WHEN strpos(image_uri, '.') > 0 "
        "THEN regexp_extract(image_uri, '[^.]*$', 0) ELSE image_uri END, ''), 'jpg')")
_AVATAR = f"""
CASE WHEN {_LOCAL} THEN user_id || '/avatar.' || {_EXT} END AS path,
({_LOCAL} AND content IS NULL) AS upload_failed,
CASE WHEN {_LOCAL} AND content IS NOT NULL THEN '{_BASE}' || user_id || '/avatar.' || {_EXT}
     WHEN {_LOCAL} THEN NULL ELSE image_uri END AS profile_photo_url
"""


def validate_profile_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.validate_profile_edits(read_table(spark, tables_dir, "profile_edits"))


VALIDATE_PROFILE_EDITS_SQL = f"""
SELECT seq, user_id, {_ERRORS} AS errors, len({_ERRORS}) = 0 AS is_valid FROM profile_edits
"""


def parse_birthdates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.parse_birthdates(read_table(spark, tables_dir, "profile_edits"))


PARSE_BIRTHDATES_SQL = f"SELECT seq, user_id, birthdate_text, {_BIRTHDATE} AS birthdate FROM profile_edits"


def resolve_avatars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.resolve_avatars(read_table(spark, tables_dir, "profile_edits"))


RESOLVE_AVATARS_SQL = f"SELECT seq, user_id, {_AVATAR} FROM profile_edits"

_CHECKED = f"""
SELECT *, len(errors) = 0 AND birthdate IS NOT NULL AND NOT upload_failed AS is_valid FROM (
  SELECT DISTINCT ON (seq) seq, user_id, username, birthdate_text, image_uri, content, edited_at,
         {_ERRORS} AS errors, {_BIRTHDATE} AS birthdate, {_EXT} AS ext, {_AVATAR}
  FROM profile_edits ORDER BY seq)
"""


def apply_profile_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next profiles table after the latest valid edit per user."""
    return prof.apply_profile_edits(read_table(spark, tables_dir, "profiles"),
                                    read_table(spark, tables_dir, "profile_edits"))


APPLY_PROFILE_EDITS_SQL = f"""
WITH win AS (SELECT DISTINCT ON (user_id) user_id, username, birthdate, profile_photo_url,
                    edited_at AS updated_at
             FROM ({_CHECKED}) WHERE is_valid ORDER BY user_id, seq DESC)
SELECT user_id, username, birthdate, profile_photo_url, updated_at FROM profiles
WHERE user_id NOT IN (SELECT user_id FROM win)
UNION ALL SELECT * FROM win
"""


def store_avatars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.store_avatars(read_table(spark, tables_dir, "photo_objects"),
                              read_table(spark, tables_dir, "profile_edits"))


STORE_AVATARS_SQL = f"""
WITH up AS (SELECT DISTINCT ON (path) 'profile-photos' AS bucket, path, 'image/' || ext AS content_type,
                   '3600' AS cache_control, content
            FROM ({_CHECKED}) WHERE len(errors) = 0 AND path IS NOT NULL AND content IS NOT NULL
            ORDER BY path, seq DESC)
SELECT bucket, path, content_type, cache_control, content FROM photo_objects o
WHERE NOT EXISTS (SELECT 1 FROM up WHERE up.bucket = o.bucket AND up.path = o.path)
UNION ALL SELECT * FROM up
"""


def birthdate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.birthdate_labels(read_table(spark, tables_dir, "profiles"))


BIRTHDATE_LABELS_SQL = "SELECT user_id, strftime(birthdate, '%d.%m.%Y') AS birthdate_label FROM profiles"

_TRIMMED = f"NULLIF(regexp_replace(email, '^[{JS_WS_CLASS}]+|[{JS_WS_CLASS}]+$', '', 'g'), '')"


def clean_account_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.clean_account_emails(read_table(spark, tables_dir, "accounts"))


CLEAN_ACCOUNT_EMAILS_SQL = f"""
SELECT user_id, {_TRIMMED} AS email_clean, {_TRIMMED} IS NOT NULL AS is_valid FROM accounts
"""


def accounts_needing_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.accounts_needing_setup(read_table(spark, tables_dir, "accounts"),
                                       read_table(spark, tables_dir, "profiles"))


ACCOUNTS_NEEDING_SETUP_SQL = """
SELECT user_id, email FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.user_id = a.user_id)
"""


def lookup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.lookup_profiles(read_table(spark, tables_dir, "accounts"),
                                read_table(spark, tables_dir, "profiles"))


LOOKUP_PROFILES_SQL = """
SELECT p.* FROM profiles p
WHERE p.user_id IN (SELECT user_id FROM accounts)
  AND p.user_id IN (SELECT user_id FROM profiles GROUP BY user_id HAVING count(*) = 1)
"""


def profile_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_cards(read_table(spark, tables_dir, "accounts"),
                              read_table(spark, tables_dir, "profiles"))


PROFILE_CARDS_SQL = f"""
SELECT a.user_id, {_TRIMMED} AS email,
       coalesce(NULLIF(p.username, ''), 'Uživatel') AS display_name,
       strftime(p.birthdate, '%d.%m.%Y') AS birthdate_label,
       NULLIF(p.profile_photo_url, '') AS profile_photo_url,
       p.user_id IS NULL AS needs_setup
FROM accounts a LEFT JOIN profiles p ON p.user_id = a.user_id
"""
