"""Identifier and storage-path rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.text import nz

# Marker in a public object URL after which the report-photos object path follows.
REPORT_PHOTOS_MARKER = "/storage/v1/object/public/report-photos/"
REPORT_PHOTOS_BUCKET = "report-photos"
PROFILE_PHOTOS_BUCKET = "profile-photos"
# Host of the public object URLs the store hands out.
DEFAULT_PUBLIC_BASE = "https://qzkfrtmvbnplxyaw.objstore.example"
CACHE_CONTROL = "3600"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_key(c: Column | str) -> Column:
    """All-digit ids lose their leading zeros (one '0' stays); other ids are kept.

    Done on the text, so long ids keep every digit.
    """
    col = _col(c)
    return F.when(col.rlike(r"\A[0-9]+\z"),
                  F.regexp_replace(col, r"\A0+(?=[0-9])", "")).otherwise(col)


def photo_path(url: Column | str, marker: str = REPORT_PHOTOS_MARKER) -> Column:
    """Object path after the first ``marker`` in a public URL; NULL if absent or empty.

    No URL decoding: a query string stays part of the path.
    """
    u = _col(url)
    pos = F.instr(u, marker)
    return F.when(pos > 0, nz(F.substr(u, pos + F.lit(len(marker)))))


def file_extension(uri: Column | str) -> Column:
    """Text after the last '.'; 'jpg' when that is empty; the whole URI without a '.'."""
    u = _col(uri)
    return F.coalesce(nz(F.substring_index(u, ".", -1)), F.lit("jpg"))


def public_url(bucket: str, path: Column, base: str = DEFAULT_PUBLIC_BASE) -> Column:
    return F.concat(F.lit(f"{base.rstrip('/')}/storage/v1/object/public/{bucket}/"), path)
