"""Properties checked on generated rows (few examples: each one runs Spark jobs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshore.operators.changes import merge_upsert
from lakeshore.operators.quality import quarantined_rows, valid_rows
from lakeshore.operators.ranking import rank_desc
from lakeshore.functions.rules import not_null, positive

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.one_of(st.none(), st.integers(-2, 3))), max_size=30)


def _key(row):
    return [(v is None, str(v)) for v in row]


@SETTINGS
@given(data=rows)
def test_split_loses_no_distinct_row(spark, data):
    df = spark.createDataFrame(data, "k STRING, q INT")
    rules = [not_null("k"), positive("q")]
    valid = {tuple(r) for r in valid_rows(df, rules).collect()}
    bad = [tuple(r) for r in quarantined_rows(df, rules).collect()]
    assert len(bad) == len(set(bad))
    assert valid.isdisjoint(bad)
    assert valid | set(bad) == set(data)
    assert valid_rows(df, rules).count() == sum(1 for r in data if r in valid)


@SETTINGS
@given(target=st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), max_size=12),
       source=st.dictionaries(st.sampled_from("abcdefgh"), st.one_of(st.none(), st.integers(0, 9)), max_size=6))
def test_merge_matches_brute_force_and_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "k STRING, v INT")
    s = spark.createDataFrame(list(source.items()), "k STRING, v INT")
    once = merge_upsert(t, s, ["k"])
    expect = [(k, source[k]) if k in source else (k, v) for k, v in target]
    expect += [(k, v) for k, v in source.items() if k not in {k2 for k2, _ in target}]
    got = sorted((tuple(r) for r in once.collect()), key=_key)
    assert got == sorted(expect, key=_key)
    twice = merge_upsert(once, s, ["k"])
    assert sorted((tuple(r) for r in twice.collect()), key=_key) == got


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 6).map(float)), min_size=1, max_size=40))
def test_bucketed_rank_equals_rank(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id INT, v DOUBLE")
    got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", buckets=4).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == (len(non_null) + 1 if v is None else 1 + sum(w > v for w in non_null))
