"""Transfers between sites at the least freight cost."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import finite_or_null
from shelfwatch.operators.transfers import LEAST, TARGET_DAYS, site_balances


def cheapest_flows(surplus: dict[str, float], need: dict[str, float], lanes: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    """How much to send over each lane so that as much as possible moves, at the least cost.

    Sends along the cheapest way that is left, again and again. A way may take back part of what
    a lane carries already, which is what makes the final cost the least. An item's sites are few, so
    simple relaxation finds each way.
    """
    surplus, need, sent = dict(surplus), dict(need), dict.fromkeys(lanes, 0.0)
    while True:
        cost = {("from", s): 0.0 for s, left in surplus.items() if left >= LEAST}
        came: dict[tuple[str, str], tuple[str, str]] = {}
        changed = True
        while changed:
            changed = False
            for (a, b), price in lanes.items():
                start, end = ("from", a), ("to", b)
                for here, there, step, open_ in ((start, end, price, True), (end, start, -price, sent[a, b] >= LEAST)):
                    if open_ and here in cost and cost[here] + step < cost.get(there, float("inf")) - 1e-9:
                        cost[there], came[there], changed = cost[here] + step, here, True
        ends = [("to", s) for s, left in need.items() if left >= LEAST and ("to", s) in cost]
        if not ends:
            return {lane: units for lane, units in sent.items() if units >= LEAST}
        place = last = min(ends, key=lambda e: (cost[e], e))
        way = []
        while place in came:
            way.append((came[place], place))
            place = came[place]
        back = [(b[1], a[1]) for a, b in way if a[0] == "to"]
        units = min(surplus[place[1]], need[last[1]], *(sent[lane] for lane in back))
        for a, b in way:
            lane = (a[1], b[1]) if a[0] == "from" else (b[1], a[1])
            sent[lane] += units if a[0] == "from" else -units
        surplus[place[1]] -= units
        need[last[1]] -= units


def cheapest_transfers(series: DataFrame, rates: DataFrame, target_days: float = TARGET_DAYS) -> DataFrame:
    """What to send from where to where: ``sku, from_site, to_site, quantity, cost``.

    Needs and surpluses are those of :func:`shelfwatch.operators.transfers.site_balances`. A lane costs its
    lowest known rate and joins a site with a surplus to a site with a need of the same item; without a rate
    there is no lane. Each item is settled on its own: as much as possible moves, as cheaply as possible. An
    item has at most one lane for each lane in the rates, however many series there are.
    """
    sites = site_balances(series, target_days)
    cost = finite_or_null("cost_per_unit")
    lanes = rates.dropna(subset=["from_site", "to_site"]).where((cost >= 0) & (F.col("from_site") != F.col("to_site"))).groupBy("from_site", "to_site").agg(
        F.min("cost_per_unit").alias("price"))
    donors = sites.where("donor_surplus > 0").select("sku", F.col("site").alias("from_site"), "donor_surplus")
    short = sites.where("short_need > 0").select("sku", F.col("site").alias("to_site"), "short_need")
    wanted = donors.join(short.select("sku").distinct(), "sku", "left_semi")
    arcs = wanted.join(lanes, "from_site").join(short, ["sku", "to_site"])
    items = arcs.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("from_site", "to_site", "price", "donor_surplus", "short_need"))).alias("arcs"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sku, arcs in zip(batch["sku"], batch["arcs"], strict=True):
                prices = {(a["from_site"], a["to_site"]): a["price"] for a in arcs}
                flows = cheapest_flows({a["from_site"]: a["donor_surplus"] for a in arcs}, {a["to_site"]: a["short_need"] for a in arcs}, prices)
                rows += [(sku, *lane, units, units * prices[lane]) for lane, units in flows.items()]
            yield pd.DataFrame(rows, columns=["sku", "from_site", "to_site", "quantity", "cost"])

    return items.mapInPandas(settle, "sku string, from_site string, to_site string, quantity double, cost double")


def transfer_costs(transfers: DataFrame, series: DataFrame, target_days: float = TARGET_DAYS) -> DataFrame:
    """Per item that moves anything: ``sku, moved_quantity, freight_cost, unmet_need``."""
    needs = site_balances(series, target_days).groupBy("sku").agg(F.sum("short_need").alias("_need"))
    moved = transfers.groupBy("sku").agg(F.sum("quantity").alias("moved_quantity"), F.sum("cost").alias("freight_cost"))
    rest = F.col("_need") - F.col("moved_quantity")
    return moved.join(needs, "sku").select("sku", "moved_quantity", "freight_cost", F.when(rest >= LEAST, rest).otherwise(0.0).alias("unmet_need"))
