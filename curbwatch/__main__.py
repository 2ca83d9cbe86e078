"""Command line: run one job given its input tables and an output folder.

    python -m curbwatch <job> --tables DIR --out DIR [--master URL] [--follow]

``--tables`` is a folder holding ``<table>.parquet`` datasets; each job reads
the tables it needs from it.  Batch jobs publish new versions under ``--out``.
Streaming jobs follow their input table (a folder of Parquet files) and keep
their checkpoint under ``--out``; they stop once everything available has been
processed unless ``--follow`` keeps them running.
"""

from __future__ import annotations

import argparse
import sys

from curbwatch.plans import jobs
from curbwatch.session import create_session
from curbwatch.sources.tables import table_path
from curbwatch.streaming import changes as live
from curbwatch.streaming import ingest as stream_ingest
from curbwatch.streaming import moderation as stream_moderation
from curbwatch.streaming import profiles as stream_profiles
from curbwatch.streaming.runner import StreamLocations, finish


def _t(args, name: str) -> str:
    return table_path(args.tables, name)


BATCH = {
    "publish-feed": lambda s, a: jobs.run_publish_report_feed(
        s, _t(a, "reports"), _t(a, "profiles"), a.out),
    "publish-map": lambda s, a: jobs.run_publish_map_markers(
        s, _t(a, "reports"), _t(a, "profiles"), a.out),
    "publish-search-copy": lambda s, a: jobs.run_publish_search_copy(s, _t(a, "reports"), a.out),
    "publish-map-clusters": lambda s, a: jobs.run_publish_map_clusters(s, _t(a, "reports"), a.out),
    "export-personal-data": lambda s, a: jobs.run_export_personal_data(s, a.tables, a.out),
    "publish-leaderboard": lambda s, a: jobs.run_publish_leaderboard(
        s, _t(a, "reports"), _t(a, "profiles"), a.out),
    "ingest": lambda s, a: jobs.run_ingest_submissions(
        s, _t(a, "submissions"), _t(a, "reports"), _t(a, "photo_objects"), a.out),
    "store-photos": lambda s, a: jobs.run_store_report_photos(
        s, _t(a, "submissions"), _t(a, "photo_objects"), a.out),
    "append-reports": lambda s, a: jobs.run_append_reports(
        s, _t(a, "report_changes"), _t(a, "reports"), a.out),
    "merge-changes": lambda s, a: jobs.run_merge_report_changes(
        s, _t(a, "report_changes"), _t(a, "reports"), a.out),
    "history": lambda s, a: jobs.run_report_history(
        s, _t(a, "report_changes"), _t(a, "reports"), a.out),
    "audit": lambda s, a: jobs.run_audit_reports(
        s, _t(a, "reports"), _t(a, "accounts"), _t(a, "photo_objects"), a.out),
    "write-tables": lambda s, a: jobs.run_write_tables(
        s, _t(a, "reports"), _t(a, "profiles"), _t(a, "photo_objects"), a.out),
    "moderate": lambda s, a: jobs.run_moderate_deletes(
        s, _t(a, "delete_requests"), _t(a, "reports"), _t(a, "photo_objects"), a.out),
    "delete-reports": lambda s, a: jobs.run_delete_reports(
        s, _t(a, "delete_requests"), _t(a, "reports"), a.out),
    "purge-photos": lambda s, a: jobs.run_purge_report_photos(
        s, _t(a, "delete_requests"), _t(a, "reports"), _t(a, "photo_objects"), a.out),
    "apply-profile-edits": lambda s, a: jobs.run_apply_profile_edits(
        s, _t(a, "profile_edits"), _t(a, "profiles"), _t(a, "photo_objects"), a.out),
    "store-avatars": lambda s, a: jobs.run_store_avatars(
        s, _t(a, "profile_edits"), _t(a, "photo_objects"), a.out),
}


def _locations(args) -> StreamLocations:
    out = args.out.rstrip("/")
    return StreamLocations(output_root=f"{out}/tables", checkpoint=f"{out}/checkpoint")


STREAMS = {
    "live-feed": lambda s, a, now: live.run_live_feed(
        s, _t(a, "report_changes"), _t(a, "reports"), _locations(a), available_now=now),
    "live-map": lambda s, a, now: live.run_live_map(
        s, _t(a, "report_changes"), _t(a, "reports"), _t(a, "places"), _locations(a),
        available_now=now),
    "live-leaderboard": lambda s, a, now: live.run_live_leaderboard(
        s, _t(a, "report_changes"), _t(a, "reports"), _t(a, "profiles"), _locations(a),
        available_now=now),
    "live-count": lambda s, a, now: live.run_live_report_count(
        s, _t(a, "report_changes"), _t(a, "reports"), _locations(a), available_now=now),
    "enrich-inserts": lambda s, a, now: live.run_enrich_inserts(
        s, _t(a, "report_changes"), _t(a, "profiles"), _locations(a), available_now=now),
    "subscribe-changes": lambda s, a, now: live.run_read_report_changes(
        s, _t(a, "report_changes"), _locations(a), available_now=now),
    "ingest-stream": lambda s, a, now: stream_ingest.run_ingest_stream(
        s, _t(a, "submissions"), _t(a, "reports"), _t(a, "photo_objects"), _locations(a),
        available_now=now),
    "moderate-stream": lambda s, a, now: stream_moderation.run_moderation_stream(
        s, _t(a, "delete_requests"), _t(a, "reports"), _t(a, "photo_objects"), _locations(a),
        available_now=now),
    "profile-edits-stream": lambda s, a, now: stream_profiles.run_profile_edits_stream(
        s, _t(a, "profile_edits"), _t(a, "profiles"), _t(a, "photo_objects"), _locations(a),
        available_now=now),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="curbwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(BATCH) + sorted(STREAMS))
    parser.add_argument("--tables", required=True, help="folder of input tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--follow", action="store_true",
                        help="keep a streaming job running for new input")
    args = parser.parse_args(argv)
    spark = create_session(f"curbwatch-{args.job}", master=args.master)
    if args.job in BATCH:
        print(BATCH[args.job](spark, args))
        return 0
    query = STREAMS[args.job](spark, args, not args.follow)
    if args.follow:
        query.awaitTermination()
    else:
        finish(query)
    return 0


if __name__ == "__main__":
    sys.exit(main())
