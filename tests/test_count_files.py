"""Count-file loading, merging of re-run attempts, sorting and last-value rules."""

import pytest
from line_tables import lines_df

from bookingscope.plans import count_files as C


def f(kind, day, attempt, shard="000"):
    return f"results/{kind}/{shard}/dt={day}/attempt={attempt}/part-r-00000"


def test_sorting_program_as_coded(spark):
    lines = lines_df(spark, {f("clusters", "2015-01-01", 1): ["0\t1", "2\t10", "10\t1", "2\t9", "2\t9", ""]})
    got = [tuple(r) for r in C.cluster_counts_sorted(lines).collect()]
    assert got == [("10", 1), ("2", 9), ("2", 9), ("2", 10)]


def test_bad_count_fails(spark):
    lines = lines_df(spark, {f("clusters", "2015-01-01", 1): ["0\t1", "2\tx"]})
    with pytest.raises(Exception, match="count"):
        C.cluster_counts_sorted(lines).collect()


def test_merge_uses_final_attempt_only(spark):
    lines = lines_df(spark, {
        f("clusters", "2015-01-01", 1): ["a\t100", "b\t100"],
        f("clusters", "2015-01-01", 2): ["a\t9", "b\t2", "a\t1\tstale"],
        f("clusters", "2015-01-02", 1): ["a\t5"],
        f("family_destinations", "2015-01-01", 1): ["x\t3"],
    })
    got = {(r.kind, r.key): r.n for r in C.merge_count_runs(lines).collect()}
    assert got == {("clusters", "a"): 15, ("clusters", "b"): 2, ("family_destinations", "x"): 3}
    top = [tuple(r) for r in C.top_clusters_from_count_runs(lines, k=1).collect()]
    assert top == [("a", 15)]


def test_last_value_overwrites(spark):
    lines = lines_df(spark, {f("clusters", "2015-01-01", 1): ["a\t9", "b\t2", "a\t1"]})
    got = [tuple(r)[1:] for r in C.last_count_per_key(lines).collect()]
    assert got == [("a", 1), ("b", 2)]


def test_partitioned_sort_keeps_clusters_whole(spark):
    rows = [f"{k}\t{n}" for k in range(30) for n in (3, 1, 2)]
    lines = lines_df(spark, {f("clusters", "2015-01-01", 1): ["h\t0"] + rows})
    out = C.partitioned_cluster_sort(lines, files=4).collect()
    by_cluster = {}
    for r in out:
        by_cluster.setdefault(r.hotel_cluster, set()).add(r.file_index)
    assert all(len(v) == 1 for v in by_cluster.values()) and len(out) == 90
    for idx in {r.file_index for r in out}:
        part = [(r.hotel_cluster, r.bookings) for r in out if r.file_index == idx]
        assert part == sorted(part)


def test_empty_input_keeps_schema(spark):
    lines = lines_df(spark, {f("clusters", "2015-01-01", 1): ["h\t0"]})
    df = C.cluster_counts_sorted(lines)
    assert df.count() == 0 and df.columns == ["hotel_cluster", "bookings"]


def test_partitioned_sort_writes_one_sorted_file_per_index(spark, sf001, tmp_out):
    import glob
    import os

    from bookingscope.plans import count_files as C

    lines = spark.read.parquet(f"{sf001}/count_files.parquet")
    out = os.path.join(tmp_out, "files")
    rows = C.run_partitioned_cluster_sort(C.partitioned_cluster_sort(lines), out).collect()
    assert len(rows) == C.cluster_counts_sorted(lines).count()
    seen = {}
    for path in glob.glob(os.path.join(out, "part-*")):
        fields = [line.rstrip("\n").split("\t") for line in open(path, encoding="utf-8") if line.strip()]
        if not fields:
            continue
        assert len({f[2] for f in fields}) == 1
        keys = [(f[0].encode(), int(f[1])) for f in fields]
        assert keys == sorted(keys)
        for f in fields:
            assert seen.setdefault(f[0], path) == path
    assert {r.file_index for r in rows} <= {0, 1, 2, 3}
