"""curbwatch: Spark jobs for crowd-sourced, geotagged reports of badly parked cars.

The package turns the raw tables of a photo-report service (reports, their change
stream, device submissions, profiles, accounts, moderator delete requests, address
candidates and stored photo objects) into the views the service shows: a
newest-first feed, map markers with addresses, a leaderboard with ranks, profile
cards, and the moderation and ingestion side effects that keep those tables
correct.

Layout:

* ``sources``    declared schemas, table readers and versioned table writers
* ``functions``  column expressions (plate rule, labels, id and date parsing, geo)
* ``operators``  DataFrame-to-DataFrame jobs, one module per domain
* ``plans``      named queries over a folder of stored tables, with DuckDB SQL
                 that states what each returns
* ``streaming``  Structured Streaming versions of the jobs that follow a stream
"""

__version__ = "0.1.0"
