"""Randomised checks of the distributed building blocks against brute force."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idaudit.operators import overlap
from idaudit.operators.numbering import number_rows

ROWS = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 12)),
                          st.sampled_from(["a", "b", "hot", None])), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_number_rows_is_a_stable_sort(spark, rows):
    # A third of the rows repeat one line, as a hot group of copies would.
    rows = rows + [(1, 7, "hot")] * (len(rows) // 3)
    df = spark.createDataFrame(rows, "g int, pos int, v string")
    got = number_rows(df, ["g", "pos"]).toPandas()
    assert sorted(got.serial_no) == list(range(1, len(rows) + 1))
    key = lambda r: (r[0], r[1] is not None, r[1] if r[1] is not None else 0, r[2] is not None, r[2] or "")
    ordered = sorted(rows, key=key)
    got = got.sort_values("serial_no")
    assert [tuple(None if x != x else x for x in r) for r in got[["g", "pos", "v"]].itertuples(index=False)] == \
        [(a, b, c) for a, b, c in ordered]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.sampled_from(["e1", "e2", "e3", "e4"]), st.integers(0, 15)), max_size=80))
def test_overlap_counts_equal_set_intersections(spark, pairs):
    names = ["e1", "e2", "e3", "e4"]
    df = spark.createDataFrame([(e, str(i)) for e, i in pairs], "entity string, id_value string")
    got = {r.entities: r.intersections for r in
           overlap.overlap_all_combinations(spark, overlap.id_masks(df, names), names).collect()}
    sets = {n: {str(i) for e, i in pairs if e == n} for n in names}
    for k in range(1, 5):
        for combo in itertools.combinations(names, k):
            assert got[", ".join(combo)] == len(set.intersection(*[sets[c] for c in combo]))
