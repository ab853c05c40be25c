"""Replaying past requests under other ordering rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import SERIES_KEY, finite_or_null
from shelfwatch.operators.demand import REQUEST
from shelfwatch.operators.quality import dedupe_stock_snapshots

LEAST = 1e-6  # units; less counts as nothing
CELLS = 2_000_000  # days times series that a task replays at once


def replay(opening: np.ndarray, days: np.ndarray, asked: np.ndarray, low: float, high: float, lead: int) -> tuple[np.ndarray, ...]:
    """Units lost, orders placed and mean stock of many series, each day of all of them at once.

    ``asked`` holds the units requested of each series (row) on each day (column); ``days`` is how many days
    each series has.
    """
    stock, total, lost, held = opening.copy(), np.zeros(len(opening)), np.zeros(len(opening)), np.zeros(len(opening))
    orders = np.zeros(len(opening), np.int64)
    due = np.zeros((lead, len(opening)))  # a ring: what arrives on each of the next days
    for day in range(asked.shape[1]):
        running = day < days
        arriving = due[day % lead]
        stock += arriving
        arriving[:] = 0
        served = np.minimum(stock, asked[:, day])
        lost += asked[:, day] - served
        stock -= served
        total += asked[:, day]
        rate = total / (day + 1)
        ready = stock + due.sum(axis=0)
        short = running & (low * rate - ready > LEAST)
        arriving[short] = (high * rate - ready)[short]
        orders += short
        held += np.where(running, stock, 0)
    return lost, orders, held / np.maximum(days, 1)


def replenishment_replay(stock: DataFrame, movements: DataFrame, low: float = 15.0, high: float = 45.0, lead: int = 7) -> DataFrame:
    """What past requests would have met if every series had been ordered by its cover.

    Output: ``sku, site, requested_units, actual_lost, replay_lost, order_count, mean_stock``. A series opens
    with its first known balance and is replayed to the day of its last. Whenever stock and units on order fall below ``low``
    days of the demand seen so far, an order raises them to ``high`` days; it arrives ``lead`` days
    later. Series with fewer than two balances are left out. Each day depends on the one before, so a task
    follows many series side by side; their requests are summed by day before they are gathered, so a series
    holds one number a day at most.
    """
    if lead < 1:
        raise ValueError("lead must be at least one day")
    balances = dedupe_stock_snapshots(stock).dropna(subset=SERIES_KEY).where(finite_or_null("on_hand") >= 0)
    spans = balances.groupBy(*SERIES_KEY).agg(
        F.min_by("on_hand", "stock_date").alias("opening"), F.min("stock_date").alias("first_day"), F.max("stock_date").alias("last_day"))
    requests = movements.where((F.col("kind") == REQUEST) & finite_or_null("quantity").isNotNull() & (finite_or_null("requested") > 0))
    missed = F.greatest(F.col("requested") - F.col("quantity"), F.lit(0.0))
    by_day = requests.dropna(subset=SERIES_KEY).groupBy(*SERIES_KEY, "moved_on").agg(F.sum("requested").alias("units"), F.sum(missed).alias("missed"))
    listed = by_day.groupBy(*SERIES_KEY).agg(F.collect_list(F.struct("moved_on", "units", "missed")).alias("asked"))
    both = spans.where("first_day < last_day").join(listed, SERIES_KEY, "left")
    inside = F.filter(F.coalesce("asked", F.array()), lambda a: (a["moved_on"] > F.col("first_day")) & (a["moved_on"] <= F.col("last_day")))
    series = both.withColumn("asked", inside).select(
        *SERIES_KEY, "opening", F.datediff("last_day", "first_day").alias("days"),
        F.transform("asked", lambda a: F.datediff(a["moved_on"], F.col("first_day")) - 1).alias("day"), F.col("asked.units").alias("units"),
        F.aggregate("asked", F.lit(0.0), lambda s, a: s + a["missed"]).alias("actual_lost"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("days")  # so that series of like length share a table
            for part in np.array_split(np.arange(len(batch)), 1 + len(batch) * int(batch["days"].max()) // CELLS if len(batch) else 1):
                few = batch.iloc[part]
                if few.empty:
                    continue
                asked = np.zeros((len(few), few["days"].max()))
                counts = few["day"].map(len).to_numpy()
                if counts.sum():
                    asked[np.repeat(np.arange(len(few)), counts), np.concatenate(few["day"].to_numpy()).astype(np.int64)] = np.concatenate(few["units"].to_numpy())
                lost, orders, held = replay(few["opening"].to_numpy(np.float64), few["days"].to_numpy(), asked, low, high, lead)
                actual = few["actual_lost"].to_numpy()
                yield few[SERIES_KEY].assign(
                    requested_units=asked.sum(axis=1), actual_lost=np.where(actual < LEAST, 0, actual), replay_lost=np.where(lost < LEAST, 0, lost),
                    order_count=orders, mean_stock=held)

    return series.mapInPandas(run, "sku string, site string, requested_units double, actual_lost double, replay_lost double, order_count long, mean_stock double")
