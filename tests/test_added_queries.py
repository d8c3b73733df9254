import datetime as dt

from riverbed import schemas
from riverbed.plans import customers, listening

LOG = ("log_file string, line_no int, artist string, auth string, firstName string, gender string, "
       "itemInSession int, lastName string, length double, level string, location string, method string, "
       "page string, registration double, sessionId bigint, song string, status int, ts bigint, "
       "userAgent string, userId string")
DAY = 86_400_000
T0 = 1_761_955_200_000  # 2025-11-01 00:00 UTC, a Saturday


def log_row(user, level, ts, page="Home", line=1):
    return ("f", line, None, "Logged In", "A", "F", 0, "B", None, level, "X, TX", "PUT", page, None, 1,
            None, 200, ts, "ua", user)


def test_level_conversion_funnel_counts_by_horizon(spark):
    # Made-up users: paid from the start, paid after 10 days, never paid, and a guest row.
    rows = [log_row("1", "paid", T0), log_row("2", "free", T0 + DAY), log_row("2", "paid", T0 + 11 * DAY),
            log_row("3", "free", T0 + 2 * DAY), log_row("", "paid", T0)]
    out = listening.level_conversion_funnel(spark.createDataFrame(rows, LOG)).collect()
    # Users 1 and 2 are first seen on Nov 1 and 2 (week of Oct 27); user 2 turns paid 10 days later.
    # User 3 is first seen on Monday Nov 3 and never pays; the guest row is ignored.
    assert sorted(tuple(r) for r in out) == [(dt.date(2025, 10, 27), 2, 1, 2, 2),
                                             (dt.date(2025, 11, 3), 1, 0, 0, 0)]


def test_consent_revocations_finds_withdrawn_consent(spark):
    # Made-up customers: one withdraws consent in a later record (email case differs), one keeps it.
    cs = spark.createDataFrame([
        ("N", "a@x", "1", "2000-01-01", "S1", 1, 10, 5, None),
        ("N", "A@x ", "1", "2000-01-01", "S1", 1, 20, None, None),
        ("M", "b@x", "2", "2000-01-01", "S2", 1, 10, 7, None),
    ], schemas.CUSTOMER)
    readings = spark.createDataFrame([("a@x", 1, 0.0, 0.0, 0.0), ("a@x", 2, None, None, None),
                                      ("b@x", 3, 1.0, 1.0, 1.0)], schemas.ACCELEROMETER)
    out = [tuple(r) for r in customers.consent_revocations(cs, readings).collect()]
    assert out == [("a@x", 5, 20, 2)]
