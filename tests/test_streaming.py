"""The streaming overlap survives restarts and counts late or repeated lines once."""

import datetime
import itertools
import os

from idaudit.streaming.hashed_overlap import (CHANGE_SCHEMA, DELIVERY_SCHEMA, SET_SEP, current_overlap,
                                              file_set_changes, fold_changes, overlap_from_regions, run_overlap_stream)


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _brute(rows):
    sets = {}
    for f, _, line, _ in rows:
        sets.setdefault(f, set()).add(line)
    names = sorted(sets)
    out = {}
    for k in range(1, len(names) + 1):
        for combo in itertools.combinations(names, k):
            out[", ".join(combo)] = (k, len(set.intersection(*[sets[c] for c in combo])))
    return out


def test_stream_restart_and_late_lines(spark, scratch):
    t0 = datetime.datetime(2024, 1, 1)
    # Made-up delivered lines: short stand-ins for hashes, a blank line, repeats across batches.
    first = [("a.hashed", 1, "h1", t0), ("a.hashed", 2, "h2", t0), ("b.hashed", 1, "h1", t0), ("b.hashed", 2, "", t0)]
    late = [("c.hashed", 1, "h1", t0 - datetime.timedelta(days=3)), ("a.hashed", 3, "", t0)]
    again = [("b.hashed", 3, "h2", t0 + datetime.timedelta(days=1)), ("a.hashed", 1, "h1", t0)]
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")

    _deliver(spark, source, "part1", first)
    run_overlap_stream(spark, os.path.join(source, "*"), state, checkpoint, files_per_batch=1)
    got = {r.entities: (r.quantity, r.intersections) for r in current_overlap(spark, state).collect()}
    assert got == _brute(first)

    # Stop, deliver more (one batch older than what was seen), restart from saved progress.
    _deliver(spark, source, "part2", late)
    _deliver(spark, source, "part3", again)
    run_overlap_stream(spark, os.path.join(source, "*"), state, checkpoint, files_per_batch=1)
    got = {r.entities: (r.quantity, r.intersections) for r in current_overlap(spark, state).collect()}
    assert got == _brute(first + late + again)



def test_odd_lines_and_repeats(spark, scratch):
    t0 = datetime.datetime(2024, 1, 1)
    # Made-up deliveries: null and blank lines, a line without a file, copies within a batch and across batches.
    batches = [[("b", 1, None, t0), ("b", 2, "h1", t0), ("b", 2, "h1", t0), (None, 3, "h2", t0)],
               [("b", 1, None, t0), ("a", 1, None, t0), ("c", 1, "h1", t0), ("a", 2, "h1", t0), ("b", 2, "h1", t0)],
               [("c", 2, "", t0), ("a", 2, "h1", t0), (None, 1, "h1", t0), ("a", 3, " ", t0), ("c", 3, "H1", t0)]]
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    os.makedirs(source)
    for i, rows in enumerate(batches):
        _deliver(spark, source, f"part{i}", rows)
        run_overlap_stream(spark, os.path.join(source, "*"), state, os.path.join(scratch, "checkpoint"))
        got = {r.entities: (r.quantity, r.intersections) for r in current_overlap(spark, state).collect()}
        assert got == _brute([r for b in batches[:i + 1] for r in b if r[0]])


def test_file_sets_are_kept_without_python(spark, scratch):
    stream = spark.readStream.schema(DELIVERY_SCHEMA).parquet(scratch)
    assert "Pandas" not in file_set_changes(stream)._jdf.queryExecution().analyzed().toString()


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    ab = SET_SEP.join(["a", "b"])
    first = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b")], CHANGE_SCHEMA)
    second = spark.createDataFrame([("a", ab), (None, "b")], CHANGE_SCHEMA)
    fold_changes(first, 0, scratch)
    once = sorted(tuple(r) for r in fold_changes(second, 1, scratch).collect())
    again = sorted(tuple(r) for r in fold_changes(second, 1, scratch).collect())
    assert once == again == sorted([("a", 1), ("b", 2), (ab, 1)])
    got = {r.entities: r.intersections for r in overlap_from_regions(fold_changes(second, 1, scratch)).collect()}
    assert got == {"a": 2, "b": 3, "a, b": 1}


def test_seventy_files(spark, scratch):
    t0 = datetime.datetime(2024, 1, 1)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    # Made-up delivered lines: one that all 70 parties hold.
    _deliver(spark, source, "part1", [(f"f{i:02}.hashed", 1, "h1", t0) for i in range(70)])
    state = os.path.join(scratch, "state")
    run_overlap_stream(spark, os.path.join(source, "*"), state, os.path.join(scratch, "checkpoint"), max_size=2)
    assert [r.intersections for r in current_overlap(spark, state).collect()] == [1] * 2485
