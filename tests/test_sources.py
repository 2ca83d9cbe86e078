"""Photo files, embedded authors and versioned tables."""

from __future__ import annotations

import os

from curbwatch.operators import feed
from curbwatch.sources import schemas, versioned
from curbwatch.sources.photos import attach_photo_bytes, read_photos
from tests.builders import T0


def test_photo_bytes_join_submissions_by_uri(spark, scratch):
    folder = os.path.join(scratch, "photos")
    os.makedirs(folder)
    # Made-up image bytes for the test.
    with open(os.path.join(folder, "a.jpg"), "wb") as handle:
        handle.write(b"\xff\xd8fake")
    photos = read_photos(spark, folder)
    uri = photos.first().uri
    subs = spark.createDataFrame(
        [("s1", "u", "", uri, None, 50.0, 14.0, T0, None),
         ("s2", "u", "", "file:///missing.jpg", None, 50.0, 14.0, T0, None)], schemas.SUBMISSIONS)
    got = {r.id: r.content for r in attach_photo_bytes(subs, photos).collect()}
    assert got == {"s1": bytearray(b"\xff\xd8fake"), "s2": None}


def test_normalize_author_takes_first_array_element(spark):
    arrays = spark.createDataFrame(
        [("1", [("ann", "https://a")]), ("2", [])],
        "id string, profiles array<struct<username:string, profile_photo_url:string>>")
    got = {r.id: (r.username, r.profile_photo_url) for r in feed.normalize_author(arrays).collect()}
    assert got == {"1": ("ann", "https://a"), "2": (None, None)}
    objects = spark.createDataFrame(
        [("1", ("bob", None))], "id string, profiles struct<username:string, profile_photo_url:string>")
    assert feed.normalize_author(objects).first().username == "bob"


def test_versions_publish_only_when_complete(spark, scratch):
    root = os.path.join(scratch, "table")
    assert versioned.read_latest(spark, root, schemas.ACCOUNTS) is None
    first = spark.createDataFrame([("u1", "a@b")], schemas.ACCOUNTS)
    versioned.write_version(first, root)
    os.makedirs(os.path.join(root, "v000000000001"))  # an unfinished write
    assert [r.user_id for r in versioned.read_latest(spark, root, schemas.ACCOUNTS).collect()] == ["u1"]
    second = spark.createDataFrame([("u2", None)], schemas.ACCOUNTS)
    path = versioned.write_version(second, root)
    assert path.endswith("v000000000002")
    assert [r.user_id for r in versioned.read_latest(spark, root, schemas.ACCOUNTS).collect()] == ["u2"]
    again = versioned.write_version(first, root, version=2)
    assert again == path
