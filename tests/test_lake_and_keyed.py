from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import data_dir
from riverbed import schemas
from riverbed.operators.keyed import last_write_wins, upsert
from riverbed.operators.relational import filter_with_function, research_consented, semi_join
from riverbed.plans import lake


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER)


def cust(email, consent, serial="S1"):
    return ("N", email, "555", "2000-01-01", serial, 1, 2, consent, None)


def test_consent_filter_keeps_only_positive(spark):
    df = customers(spark, [cust("a", 5), cust("b", 0), cust("c", -1), cust("d", None)])
    assert [r["email"] for r in research_consented(df).collect()] == ["a"]
    assert [r["email"] for r in lake.consent_filter(df).collect()] == ["a"]


def test_callable_filter_errors_fail_the_job(spark):
    df = customers(spark, [cust("a", None)])
    try:
        filter_with_function(df, lambda r: r["shareWithResearchAsOfDate"] > 0).collect()
    except Exception as e:
        assert "TypeError" in str(e) or "not supported" in str(e)
    else:
        raise AssertionError("a failing function must fail the job")


def test_semi_join_cases(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert sorted(r["k"] for r in semi_join(left, right, "k").collect()) == ["a"]
    empty = spark.createDataFrame([], "k string")
    assert semi_join(left, empty, "k").count() == 0


def test_semi_join_plans_as_left_semi_without_python(spark):
    plan = semi_join(spark.range(5).withColumnRenamed("id", "k"), spark.range(3).withColumnRenamed("id", "k"), "k") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Python" not in plan


def test_curated_customers_only_and_serial_matches(spark):
    cs = customers(spark, [cust("a", 5, "S1"), cust("a", 5, "S1"), cust("b", 7, "S2"), cust("c", 0, "S1")])
    readings = spark.createDataFrame([("a", 1, 0.0, 0.0, 0.0), ("a", 2, 0.0, 0.0, 0.0)], schemas.ACCELEROMETER)
    trusted = lake.customer_trusted(cs)
    assert lake.customer_curated(trusted, readings).count() == 4
    assert lake.customer_curated(trusted, readings, customers_only=True).count() == 2
    matches = lake.customer_serial_matches(lake.customer_curated(trusted, readings), cs)
    assert matches.count() == 4 * 3
    assert "right_email" in matches.columns


def test_pushed_filter_reaches_parquet_scan(spark):
    from riverbed.plans import keyed
    lib = keyed.music_library_job(spark, data_dir("sf0.001"))
    plan = keyed.song_in_session(lib, 338, 4)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(item_number_in_session), EqualTo(session_id,338)" in plan


rows = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50), st.text(max_size=3)), max_size=25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 6))
def test_last_write_wins_equals_dictionary_replay(spark, data, parts):
    # Write order is the position in the list; later positions win.
    df = spark.createDataFrame([(k, i, v) for i, (k, _, v) in enumerate(data)] or [], "k int, o int, v string")
    got = {r["k"]: r["v"] for r in last_write_wins(df.repartition(parts), ["k"], ["o"], ["v"]).collect()}
    want = {}
    for k, _, v in data:
        want[k] = v
    assert got == want


def test_upsert_latest_batch_wins(spark):
    b1 = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z")], "k int, o int, v string")
    t1 = upsert(None, b1, ["k"], ["o"], ["v"], 1)
    b2 = spark.createDataFrame([(1, 0, "late")], "k int, o int, v string")
    t2 = upsert(t1, b2, ["k"], ["o"], ["v"], 2)
    assert {r["k"]: r["v"] for r in t2.collect()} == {1: "late", 2: "z"}


def test_null_key_fails(spark):
    df = spark.createDataFrame([(None, 1, "x")], "k int, o int, v string")
    try:
        last_write_wins(df, ["k"], ["o"], ["v"]).collect()
    except Exception as e:
        assert "null in key" in str(e)
    else:
        raise AssertionError("null key must fail")


def test_listeners_one_row_per_user(spark):
    from riverbed.plans import keyed
    # Made-up plays: one user plays a title twice; two users share a name.
    rows = [("A", "Ann", 1, "Lee", 1, "t", 7, "f", 1), ("A", "Ann", 2, "Lee", 1, "t", 7, "f", 2),
            ("A", "Ann", 1, "Lee", 2, "t", 8, "f", 3)]
    ev = spark.createDataFrame(rows, "artist string, first_name_of_user string, item_number_in_session int, "
                                     "last_name_of_user string, session_id int, song_title string, user_id int, "
                                     "__o1 string, __o2 int")
    out = keyed.song_listeners(keyed.music_artist_detail(ev), "t").collect()
    assert [(r[0], r[1]) for r in out] == [("Ann", "Lee"), ("Ann", "Lee")]
