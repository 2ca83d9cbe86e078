"""Tables kept as changes: many small changes stay cheap to read and lose nothing."""

from __future__ import annotations

from curbwatch.sources import keyed, versioned
from tests.helpers import rows_of


def test_many_small_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 4)
    start = spark.createDataFrame([(i, -1, "old") for i in range(60)], "id int, key int, value string")
    state = keyed.KeyedState(scratch)
    want = {i: (-1, "old") for i in range(60)}
    as_of = {}
    for batch in range(40):
        ids = {batch, batch * 7 % 50, 100 + batch % 3}
        changed = spark.createDataFrame([(i, batch, f"new {batch}") for i in sorted(ids)], start.schema)
        state.publish(spark, changed.coalesce(1), batch)
        want |= {i: (batch, f"new {batch}") for i in ids}
        as_of[batch] = dict(want)
        # At most three single changes beside the merged ones since the last whole table.
        number = state.table(spark)[0]
        assert len(state.versions(spark, after=number)) <= (batch - number) // 4 + 4
        if batch in (13, 29):
            state.write_table(spark, lambda: start)
    for batch in (39, 30, 16, 2):
        found = state.rows(spark, lambda: start, upto=batch).collect()
        assert {r.id: (r.key, r.value) for r in found} == as_of[batch]
        assert len(found) == len(as_of[batch])
    # Deltas and merged versions hold changed rows only.
    for root in (state.deltas_root, state.merged_root):
        written = spark.read.parquet(*versioned.published_paths(spark, root))
        assert written.filter("value = 'old'").isEmpty()


def test_jobs_go_on_from_a_whole_table_alone(spark, sf001, scratch):
    """Once the whole table is written, neither the input nor older changes are read."""
    from curbwatch.plans import jobs
    inputs = [f"{sf001}/{t}.parquet" for t in ("reports", "profiles", "photo_objects")]
    changes = f"{sf001}/report_changes.parquet"
    jobs.run_merge_report_changes(spark, changes, inputs[0], f"{scratch}/out")
    table = jobs.Output(f"{scratch}/out").table("reports", inputs[0])
    before = rows_of(table.current(spark))
    path, = jobs.run_write_tables(spark, *inputs, f"{scratch}/out").values()
    assert jobs.run_write_tables(spark, *inputs, f"{scratch}/out") == {"reports": path}
    # A copy that holds nothing but the whole table stands for removed older versions.
    spark.read.parquet(path).write.parquet(f"{scratch}/moved/reports/tables/{path.rsplit('/', 1)[1]}")
    moved = jobs.Output(f"{scratch}/moved").table("reports", f"{scratch}/no-input")
    assert rows_of(moved.current(spark)) == before
    gone = moved.current(spark).select("id").limit(5).collect()
    assert moved.apply(spark, deletes=spark.createDataFrame(gone)) == 1
    assert moved.current(spark).count() == len(before) - 5


def test_a_missing_merge_is_made_up_for(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    state = keyed.KeyedState(scratch)
    rows = [spark.createDataFrame([(n, n)], "id int, key int") for n in range(3)]
    state.publish(spark, rows[0], 0)
    # A run stopped between publishing its change and merging.
    versioned.write_version(rows[1], state.deltas_root, 1)
    assert len(state.versions(spark)) == 2
    state.publish(spark, rows[2], 2)
    assert len(state.versions(spark)) == 2
    assert rows_of(state.rows(spark, None)) == rows_of(rows[0].union(rows[1]).union(rows[2]))
