"""Edge cases of the booking-log jobs on small hand-built files."""

import pytest
from line_tables import lines_df

from bookingscope.plans import booking_log as B

HEADER = ",".join(f"h{i}" for i in range(24))


def row(children="2", destination="700", booking="1", cluster="7", n=24):
    fields = ["0"] * 24
    fields[14], fields[16], fields[18], fields[23] = children, destination, booking, cluster
    return ",".join(fields[:n] + ["9"] * (n - 24))


def counts(df):
    return {tuple(r)[0]: tuple(r)[1] for r in df.collect()}


def test_cluster_counts_edge_cases(spark):
    lines = lines_df(spark, {
        "a.csv": [HEADER, row(), row(), row(booking="01"), row(booking="1.0"), row(booking=" 1"),
                  row(children="x"), row(n=23), row() + ",,,", row(cluster="07"), row(cluster=""),
                  row(destination='"a,b"'), ""],
        "b.csv": [row(cluster="10"), row(cluster="2")],  # first line of a file is a header whatever it holds
    })
    got = [tuple(r) for r in B.hotel_cluster_bookings(lines).collect()]
    # 7: two plain rows, one with a bad child count, one with trailing commas; quoted comma adds a field.
    assert got == [("07", 1), ("2", 1), ("7", 4)]


def test_family_counts_and_child_parse(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, row(children="0"), row(children="-1"), row(children="+1"),
                                       row(children="01", destination=""), row(children="3", booking="0")]})
    assert counts(B.family_destination_counts(lines)) == {"700": 1, "": 1}


@pytest.mark.parametrize("bad", ["", "1.0", " 1", "2147483648", "x"])
def test_family_job_fails_on_bad_child_count(spark, bad):
    lines = lines_df(spark, {"a.csv": [HEADER, row(), row(children=bad, booking="0")]})
    with pytest.raises(Exception, match="child count"):
        B.family_destination_counts(lines).collect()
    # The cluster count never parses the child count.
    assert counts(B.hotel_cluster_bookings(lines)) == {"7": 1}


def test_bad_child_count_on_short_row_does_not_fail(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, row(), row(children="x", n=23), row(children="x", n=25)]})
    assert counts(B.family_destination_counts(lines)) == {"700": 1}


def test_quarantine_variant_sets_bad_lines_aside(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, row(), row(children="x"), row(children="", booking="0")]})
    got, quarantine = B.family_destination_counts_quarantine(lines)
    assert counts(got) == {"700": 1}
    assert quarantine.count() == 2


def test_top_k_cuts_through_ties_in_string_order(spark):
    rows = [row(destination="9")] * 5 + [row(destination="10")] * 5 + [row(destination="2")] * 7 \
        + [row(destination="30")] * 5
    lines = lines_df(spark, {"a.csv": [HEADER] + rows})
    got = [tuple(r) for r in B.top_family_destinations(lines, k=3).collect()]
    assert got == [("2", 7), ("10", 5), ("30", 5)]
    assert len(B.top_family_destinations(lines).collect()) == 4


def test_per_file_and_per_country_ranking(spark):
    lines = lines_df(spark, {"a.csv": [HEADER] + [row(destination=str(d)) for d in range(20)],
                             "b.csv": [HEADER, row(destination="5")]})
    per_file = B.top_family_destinations_per_file(lines).collect()
    assert [r.rank_in_file for r in per_file if r.file_name == "a.csv"] == list(range(1, 15))
    assert [(r.file_name, r.destination_id) for r in per_file if r.file_name == "b.csv"] == [("b.csv", "5")]
    countries = B.country_popular_destinations(lines).collect()
    assert len(countries) == 14 and [r.destination_id for r in countries[:3]] == ["5", "0", "1"]


def test_state_bookings_with_cluster_position_equals_cluster_count(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, row(), row(cluster="3"), row(cluster="3")]})
    assert counts(B.state_bookings(lines, key="hotel_cluster")) == counts(B.hotel_cluster_bookings(lines))


def test_load_and_audit_partition_every_line(spark):
    lines = lines_df(spark, {"a.csv": [HEADER, row(), "", row(n=23), row(booking="true"), row(children="x")]})
    valid, quarantine = B.load_booking_log(lines)
    assert valid.count() + quarantine.count() == 6
    assert sorted(r.reason for r in quarantine.collect()) == ["blank", "field_count", "header"]
    audit = B.booking_log_line_audit(lines).collect()[0]
    assert (audit.total_lines, audit.header_lines, audit.blank_lines, audit.bad_field_count, audit.valid_lines,
            audit.booked_lines, audit.odd_booking_flags, audit.bad_child_counts) == (6, 1, 1, 1, 3, 2, 1, 1)


def test_downsamples_keep_lines_unchanged_within_bounds(spark, sf001):
    import math

    from bookingscope import jobs
    from bookingscope.plans.booking_log import downsample_booking_lines

    lines = spark.read.parquet(f"{sf001}/booking_log_lines.parquet")
    source = {(r.file_name, r.line_offset): r.line for r in lines.collect()}
    n = len(source)
    per_file = {}
    for f, _ in source:
        per_file[f] = per_file.get(f, 0) + 1
    for job in (jobs.downsample_booking_lines, jobs.downsample_per_file_cap):
        rows = job(spark, sf001).collect()
        keys = [(r.file_name, r.line_offset) for r in rows]
        assert len(keys) == len(set(keys))
        assert all(source[(r.file_name, r.line_offset)] == r.line for r in rows)
        assert abs(len(rows) - n / 2) <= 3 * math.sqrt(n) / 2
        for f, m in per_file.items():
            got = sum(1 for k in keys if k[0] == f)
            assert abs(got - m / 2) <= 3 * math.sqrt(m) / 2
    again = downsample_booking_lines(lines.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, jobs.downsample_booking_lines(spark, sf001).collect()))


def test_registered_jobs_write_what_they_return(spark, sf001):
    import glob
    import os

    from bookingscope import jobs
    from bookingscope.session import checkpoint_root

    rows = jobs.hotel_cluster_bookings(spark, sf001).collect()
    root = checkpoint_root(spark).replace("file:", "", 1)
    folder = max(glob.glob(os.path.join(root, "hotel_cluster_bookings-*", "tsv")), key=os.path.getmtime)
    written = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        written += [line.rstrip("\n") for line in open(path, encoding="utf-8")]
    assert written == [f"{r.hotel_cluster}\t{r.bookings}" for r in rows]
    assert rows == sorted(rows, key=lambda r: r.hotel_cluster.encode())
