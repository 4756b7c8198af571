from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.dedupe import first_per_key
from starloom.operators.loads import replace_by_key, replay_replace_by_key

ROWS = st.lists(st.tuples(st.sampled_from([None, "a", "b"]), st.one_of(st.none(), st.integers(0, 4)),
                          st.sampled_from([None, "x", "y", "z"])), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _nl(v):
    return (1, 0) if v is None else (0, v)


@SETTINGS
@given(rows=ROWS)
def test_first_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(3)
    got = {tuple(r)[0]: tuple(r)[1:] for r in first_per_key(df, ["k"], ["o", "v"]).collect()}
    want = {}
    for k, o, v in sorted(rows, key=lambda r: (_nl(r[1]), _nl(r[2]))):
        want.setdefault(k, (o, v))
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_replay_matches_sequential_loads(spark, rows):
    seq = [(i % 3, o, v) for i, (_, o, v) in enumerate(rows)]
    batches = spark.createDataFrame(seq, "seq int, k int, v string").distinct()
    state = spark.createDataFrame([], "k int, v string")
    for s in range(3):
        state = replace_by_key(state, batches.where(F.col("seq") == s).drop("seq"), ["k"])
    got = sorted(map(tuple, replay_replace_by_key(batches, ["k"], "seq").drop("seq").collect()), key=str)
    assert got == sorted(map(tuple, state.collect()), key=str)
