"""Weeks in which a hotel market's bookings move to a lasting new level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.plans.events import booked, distinct_events

#: Costs nearer than this count as equal.
TOLERANCE = 1e-6
LEVELS = "hotel_market int, first int, weeks int, bookings bigint"


def best_levels(counts: np.ndarray, least_weeks: int) -> list[list[int]]:
    """Per row of weekly counts, the first weeks of its levels in the cheapest cut.

    A level of L weeks with B bookings costs 2 ln(weeks) - 2 B ln(B / L): the
    misfit of one constant rate, and a price for each further level. The best
    cut of the first weeks is found for every length in turn, for all rows at
    once. Of equally cheap cuts, the one whose last level starts first wins,
    then the level before it.
    """
    rows, weeks = counts.shape
    sums = np.concatenate([np.zeros((rows, 1)), counts.cumsum(1)], 1)
    best, start = np.full((rows, weeks + 1), np.inf), np.zeros((rows, weeks + 1), int)
    best[:, 0] = 0
    for end in range(least_weeks, weeks + 1):
        starts = np.arange(end - least_weeks + 1)
        booked_ = sums[:, [end]] - sums[:, starts]
        fit = booked_ * np.log(np.maximum(booked_, 1) / (end - starts))
        costs = best[:, starts] + 2 * math.log(weeks) - 2 * fit
        best[:, end] = costs.min(1)
        start[:, end] = (costs < best[:, [end]] + TOLERANCE).argmax(1)
    found = []
    for row in range(rows):
        cuts, end = [], weeks
        while end:
            end = int(start[row, end])
            cuts.append(end)
        found.append(cuts[::-1])
    return found


def market_demand_shifts(searches: DataFrame, first_week: dt.date = dt.date(2014, 1, 6), weeks: int = 103, least_weeks: int = 4) -> DataFrame:
    """Levels of each hotel market's weekly bookings: first week, length, bookings and their weekly mean.

    Weeks start on ``first_week`` and every seventh day after; a market without
    bookings in them has no row. Bookings are counted per market and week
    first, so a market reaches its task as ``weeks`` numbers.
    """
    week = F.floor(F.date_diff(F.to_date("date_time"), F.lit(first_week)) / 7).cast("int")
    counts = distinct_events(searches.where(booked()), "hotel_market", "date_time").select("hotel_market", week.alias("week")).where(
        F.col("week").between(0, weeks - 1)).groupBy("hotel_market", "week").count()
    series = counts.groupBy("hotel_market").agg(F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("by_week")).select(
        "hotel_market", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0))).alias("counts"))

    def cut(batches):
        for batch in batches:
            found = np.stack(batch["counts"]) if len(batch) else np.zeros((0, weeks), int)
            rows = [(market, a, b - a, int(row[a:b].sum())) for market, row, cuts in zip(batch["hotel_market"], found, best_levels(found, least_weeks))
                    for a, b in zip(cuts, [*cuts[1:], weeks])]
            yield pd.DataFrame(rows, columns=["hotel_market", "first", "weeks", "bookings"])

    return series.mapInPandas(cut, LEVELS).select(
        "hotel_market", F.date_add(F.lit(first_week), F.col("first") * 7).alias("first_week"), "weeks", "bookings",
        (F.col("bookings") / F.col("weeks")).alias("weekly_mean"))
