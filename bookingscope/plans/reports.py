"""All counting programs in one run: raw text logs in, tab-separated text reports out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.plans import booking_log as B
from bookingscope.plans import count_files as C
from bookingscope.plans import stay_log as S
from bookingscope.sources.sinks import write_tsv


def run_text_reports(booking_lines: DataFrame, stay_lines: DataFrame, count_lines: DataFrame, out: str) -> DataFrame:
    """Write each report to a folder of its own under ``out``; return the written lines with their report's name.

    An existing folder, or a value that one of the programs can't read, fails
    the run. The family destinations are ranked from the counts written before.
    """
    spark = booking_lines.sparkSession
    write_tsv(B.hotel_cluster_bookings(booking_lines), f"{out}/hotel_cluster_bookings")
    write_tsv(B.state_bookings(booking_lines), f"{out}/state_bookings")
    B.run_top_family_destinations(spark, booking_lines, f"{out}/family_destination_counts",
                                  f"{out}/top_family_destinations")
    write_tsv(S.monthly_weekend_bookings(stay_lines), f"{out}/monthly_weekend_bookings")
    write_tsv(C.cluster_counts_sorted(count_lines), f"{out}/cluster_counts_sorted")
    reports = ("hotel_cluster_bookings", "state_bookings", "family_destination_counts", "top_family_destinations",
               "monthly_weekend_bookings", "cluster_counts_sorted")
    return reduce(DataFrame.unionAll, [
        spark.read.text(f"{out}/{name}", lineSep="\n").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in reports])
