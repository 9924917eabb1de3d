"""Lenient timestamps, weekend flags and failure rules of the stay-log jobs."""

import datetime as dt

import pytest
from line_tables import lines_df

from bookingscope.functions.columns import parse_lenient_timestamp
from bookingscope.plans import stay_log as S

HEADER = ",".join(f"h{i}" for i in range(50))


def stay(ts="03/07/2015 09:05", flag="1", n=50):
    fields = ["0"] * 50
    fields[1], fields[22] = ts, flag
    return ",".join(fields[:n] + ["9"] * (n - 50))


@pytest.mark.parametrize("text,expected", [
    ("03/07/2015 09:05", dt.datetime(2015, 3, 7, 9, 5)),
    ("3/7/2015 9:05", dt.datetime(2015, 3, 7, 9, 5)),
    ("3/7/15 9:05", dt.datetime(15, 3, 7, 9, 5)),
    ("03/07/2015 09:05:59", dt.datetime(2015, 3, 7, 9, 5)),
    ("  03/07/2015  09:05", dt.datetime(2015, 3, 7, 9, 5)),
    ("02/30/2015 10:00", dt.datetime(2015, 3, 2, 10, 0)),
    ("13/01/2015 10:00", dt.datetime(2016, 1, 1, 10, 0)),
    ("01/31/2015 24:00", dt.datetime(2015, 2, 1, 0, 0)),
    ("03/00/2015 10:00", dt.datetime(2015, 2, 28, 10, 0)),
    ("2015-03-07 09:05:00", None),
    ("03/07/2015", None),
    ("", None),
])
def test_lenient_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_lenient_timestamp("t").alias("ts")).first().ts
    assert got == expected


def test_monthly_split(spark):
    lines = lines_df(spark, {"s.csv": [HEADER, stay(), stay(flag="01"), stay(flag="0"), stay(flag="2"),
                                       stay(flag="-1"), stay(ts="03/07/2016 09:05"), stay(ts="02/30/2015 10:00"),
                                       stay(ts="13/01/2015 10:00"), stay(ts="01/31/2015 24:00"),
                                       stay(ts="2015-03-07 09:05:00"), stay(ts=""), stay(n=49), ""]})
    got = [tuple(r) for r in S.monthly_weekend_bookings(lines).collect()]
    assert got == [(1, 1, 0, 1), (2, 1, 0, 1), (3, 4, 3, 7)]
    by_year = S.weekend_split_by_year_month(lines).collect()
    assert sum(r.total_bookings for r in by_year) == 9
    assert {(r.year, r.month) for r in by_year} == {(2015, 2), (2015, 3), (2016, 1), (2016, 3)}


@pytest.mark.parametrize("flag", ["", "NULL", "1.0"])
def test_bad_flag_fails_even_with_bad_timestamp(spark, flag):
    lines = lines_df(spark, {"s.csv": [HEADER, stay(), stay(ts="bad", flag=flag)]})
    with pytest.raises(Exception, match="saturday flag"):
        S.monthly_weekend_bookings(lines).collect()


def test_audit_law(spark):
    lines = lines_df(spark, {"s.csv": [HEADER, stay(), stay(ts="3/7/2015 9:05"), stay(ts="bad"), stay(n=51), ""]})
    a = S.stay_log_line_audit(lines).collect()[0]
    assert (a.header_lines, a.blank_lines, a.bad_field_count, a.bad_timestamp, a.nonstandard_timestamp,
            a.good_lines) == (1, 1, 1, 1, 1, 1)
    assert a.total_lines == 6
