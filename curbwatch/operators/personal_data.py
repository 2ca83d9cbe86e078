"""All records stored about each account, for people who ask what is kept about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per table: the owner's id, the record's id and its time.
RECORDS = {
    "accounts": ("user_id", "user_id", None),
    "profiles": ("user_id", "user_id", "updated_at"),
    "profile_edits": ("user_id", "seq", "edited_at"),
    "submissions": ("user_id", "id", "submitted_at"),
    "reports": ("user_id", "id", "created_at"),
    "report_changes": ("user_id", "seq", "commit_ts"),
    "photo_objects": ("if(contains(path, '/'), substring_index(path, '/', 1), null)",
                      "concat(bucket, '/', path)", None),
}
RECORD_KEY = ["user_id", "source", "record_id"]


def personal_data(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per record that belongs to an account; ``record`` holds it whole, as JSON.

    ``tables`` holds the tables named in ``RECORDS``.  Records of users without an
    account are left out, repeated deliveries count once, bytes are Base64.  The
    rows come ordered by user, so files written from them cover few users each; a
    user with very many records fills several.
    """
    records = reduce(DataFrame.unionByName, [
        tables[name].select(
            F.expr(owner).alias("user_id"), F.lit(name).alias("source"),
            F.expr(key).cast("string").alias("record_id"),
            (F.col(time) if time else F.lit(None).cast("timestamp")).alias("recorded_at"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        for name, (owner, key, time) in RECORDS.items()])
    owned = records.join(tables["accounts"].select("user_id"), "user_id", "left_semi")
    # Copies of a record share a partition already, so dropping them moves no rows.
    return owned.repartitionByRange(*RECORD_KEY).dropDuplicates(RECORD_KEY).sortWithinPartitions(*RECORD_KEY)
