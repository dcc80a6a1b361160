"""Estimates, histories, matchings and tests about stores, each against a plain computation on made-up rows."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import runners
from tillroll.plans import (chain_estimate, clustering, daily_summaries, forecast, name_variants, openings, register_practice,
                            restatements, return_matching, sales_changes, shifts)
from tillroll.plans.sales_base import gross_sales_lines
from tillroll.session import materialize
from tillroll.sources.tables import SCHEMAS, read_extract

from .compare import duckdb_over, normalised, spark_rows, sql_rows

DAY = datetime.date(2016, 1, 1)


def day(k: int) -> datetime.date:
    return DAY + datetime.timedelta(days=k)


def lines(spark, rows):
    """Register lines from (store, product, day or date number, quantity, amount, day received)."""
    return spark.createDataFrame([
        (store, product, int(f"{day(sold):%Y%m%d}") if isinstance(sold, int) and sold < 9999 else sold, quantity, Decimal(amount),
         datetime.datetime(2016, 1, 1, 22) + datetime.timedelta(days=received)) for store, product, sold, quantity, amount, received in rows],
        SCHEMAS["pos_trans"])


def test_returns_go_to_the_oldest_sale_left(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 2), rng.randint(1, 3), rng.randint(0, 25), *rng.choice([(1, 5), (2, 5), (3, 5), (-2, -5), (1, -5), (-4, -5), (0, -5), (-1, 5)]), 0)
            for _ in range(400)] + [(1, 1, 20160230, 5, 5, 0)]
    expected = Counter()
    for key in {row[:2] for row in rows}:
        shelf = []
        for k in range(26):
            today = [row for row in rows if row[:2] == key and row[2] == k]
            shelf.append([k, sum(row[3] for row in today if row[3] > 0 and row[4] > 0)])
            back = sum(abs(row[3]) for row in today if row[4] < 0)
            for sale in shelf:
                matched = min(back, sale[1])
                sale[1] -= matched
                back -= matched
                expected[(*key, day(k), day(sale[0]))] += matched
            expected[(*key, day(k), None)] += back
    found = return_matching.returns_matched_to_sales(return_matching.unit_days(lines(spark, rows))).collect()
    assert {tuple(row)[:4]: row.units for row in found} == {key: units for key, units in expected.items() if units}
    assert len(found) == len({tuple(row)[:4] for row in found})


def test_series_are_cut_where_it_costs_least():
    rng = np.random.default_rng(7)
    series = np.vstack([rng.normal(size=(30, 12)) * 3 + np.repeat(rng.normal(size=(30, 3)) * 10, 4, axis=1).round(), np.full((1, 12), 0.1), np.zeros((1, 12))])
    for own, found in zip(series, shifts.cut_points(series, shortest=3)):
        price, costs = 3 * math.log(12) * np.mean(np.diff(own) ** 2) / 2, {}
        for count in range(4):
            for inner in itertools.combinations(range(1, 12), count):
                parts = np.split(own, inner)
                if min(map(len, parts)) >= 3:
                    costs[(0, *inner)] = sum(((part - part.mean()) ** 2).sum() for part in parts) + count * price
        least = min(costs.values())
        assert costs[tuple(found)] == pytest.approx(least, abs=1e-6)
        assert len(found) == min(len(cut) for cut, cost in costs.items() if cost < least + 1e-9)


def test_sales_shifts_of_a_store(spark):
    # Store 1 doubles its sales in the eleventh week; store 2 sells once; store 3 only outside the weeks.
    rows = [(1, 1, 3 + 7 * week, 1, 100 + week % 2 if week < 10 else 200 + week % 2, 0) for week in range(25)]
    rows += [(2, 1, 40, 2, 25, 0), (3, 1, 0, 1, 9, 0)]
    found = {tuple(row)[:3]: row.mean_gross for row in shifts.store_sales_shifts(shifts.weekly_gross(gross_sales_lines(lines(spark, rows)))).collect()}
    assert found == {(1, day(3), 10): 100.5, (1, day(73), 15): pytest.approx(200 + 7 / 15), (2, day(3), 25): 2.0}


def test_history_extended_day_by_day_equals_one_load(spark):
    rng = random.Random(3)
    sales = gross_sales_lines(lines(spark, [(rng.randint(1, 3), 1, rng.randint(0, 60), rng.randint(0, 3), 7, rng.randint(60, 64)) for _ in range(200)]))
    whole = restatements.sales_history(restatements.receipts(sales))
    history = restatements.sales_history(restatements.receipts(sales.limit(0)))
    for received in (62, 60, 64, 61, 63):
        batch = sales.where(F.to_date("rcvd_ts") == F.lit(day(received)))
        history = materialize(restatements.extended_history(history, batch))
    assert normalised(history.collect()) == normalised(whole.collect())
    known = sales.where(F.to_date("rcvd_ts") <= F.lit(day(62)))
    then = restatements.receipts(known).groupBy("store_id", "year_month").agg(F.sum("lines"), F.sum("gross"))
    assert normalised(restatements.months_as_of(whole, str(day(62))).collect()) == normalised(then.collect())
    assert restatements.months_as_of(whole, str(day(59))).count() == 0


def test_a_change_that_hits_all_stores_is_no_effect_of_an_opening(spark):
    stores = [(1, "A", "NY", "100"), (2, "B", "NY", "100"), (3, "C", "NY", "200"), (4, "D", "NY", None), (5, "NEW", "NY", "100"), (6, "SHUT", "NY", "200")]
    dates = [(1, None, None), (3, day(-100), None), (5, day(60), None), (6, None, day(100)), (4, day(60), None)]
    rows = [(store, 1, k, 1, (10 if k < 60 else 30) * store, 0) for store in (1, 2, 3, 4, 5, 6) for k in range(0, 120, 3)]
    master, opened = spark.createDataFrame(stores, SCHEMAS["phrmcy_master"]), spark.createDataFrame(dates, "phrmcy_nbr bigint, open_dte date, close_dte date")
    row, = openings.opening_effects(gross_sales_lines(lines(spark, rows)), master, opened).collect()
    before, after = len(range(6, 60, 3)), len(range(60, 116, 3))
    assert row[:7] == ("100", day(60), 1, 30 * before, 90 * after, 30 * before, 90 * after)
    assert row.effect_pct == pytest.approx(0)


def test_opening_effects_of_a_larger_chain(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    _, found = spark_rows(runners.opening_cannibalisation(spark, folder))
    _, expected = sql_rows(duckdb_over(folder), openings.OPENING_CANNIBALISATION_SQL)
    assert found and normalised(found) == normalised(expected)


def test_clustering_agrees_with_all_possible_draws(spark):
    areas = ["NY"] * 4 + ["NJ"] * 3 + ["PA"] * 2 + [None]
    avgs = spark.createDataFrame([(float(k in (0, 1, 2, 8)), f"S{k}", area, f"{k}") for k, area in enumerate(areas)],
                                 "avg_sales double, store_name string, state string, zip3 string")
    rows = {row.area: row for row in clustering.top_store_clustering(avgs, p=0.5).collect()}

    def pairs(own):
        return sum(math.comb(n, 2) for n in Counter(own).values())

    draws = [pairs(own) for own in itertools.combinations(areas[:9], 4)]
    state = rows["state"]
    assert (state.names, state.top_names, state.pairs) == (9, 4, 3)
    assert state.expected_pairs == pytest.approx(np.mean(draws))
    assert state.p_value == pytest.approx(np.mean([n >= 3 for n in draws]), abs=0.01)
    assert rows["zip3"][1:] == (10, 4, 0, 0.0, 1.0)
    assert {tuple(row)[1:] for row in clustering.top_store_clustering(avgs.limit(0)).collect()} == {(0, 0, 0, 0.0, 1.0)}


@pytest.mark.parametrize(("first", "last"), [("2016-01-01", "2016-06-30"), ("2016-02-29", "2016-02-29")])
def test_summaries_answer_any_range(spark, sf001, first, last):
    sales, master = gross_sales_lines(read_extract(spark, sf001, "pos_trans")), read_extract(spark, sf001, "phrmcy_master")
    found = {row.state: row for row in daily_summaries.date_range_summaries(daily_summaries.daily_summaries(sales, master), first, last).collect()}
    rows = defaultdict(list)
    states = {row.phrmcy_nbr: row.st_cd for row in master.collect()}
    for row in sales.where(F.col("sale_date").between(first, last)).select("phrmcy_nbr", "prod_nbr", "gross").collect():
        if row.phrmcy_nbr in states:
            rows[states[row.phrmcy_nbr]].append(row)
    assert found.keys() == rows.keys()
    for state, own in rows.items():
        values, row = [line.gross for line in own], found[state]
        assert (row.lines, row.gross) == (len(own), sum(values)) and row.median_gross in values
        assert abs(row.products / len({line.prod_nbr for line in own}) - 1) < 0.05
        assert min(sum(value <= row.median_gross for value in values), sum(value >= row.median_gross for value in values)) >= 0.49 * len(own)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_name_variants_are_found(spark):
    rng = random.Random(6)
    names = ["Ab", "b", "", " ", "Central Drug 12", "central  drug 12 ", "Zentral Drug 12", "Central Drug 21", "Centrál Drug 12", "entral Drg 1 2", "CENTRAL DRUG"]
    names += ["".join(rng.choice("abé1 ") for _ in range(rng.randint(3, 7))) for _ in range(120)]
    stores = Counter(names)
    plain = {name: " ".join(name.lower().split()) for name in stores}
    expected = {(a, b, n, stores[a], stores[b]) for a, b in itertools.combinations(sorted(stores), 2)
                if [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()] and (n := edits(plain[a], plain[b])) <= 2}
    master = spark.createDataFrame([(k, name, None, None) for k, name in enumerate(names)], SCHEMAS["phrmcy_master"])
    found = [tuple(row) for row in name_variants.store_name_variants(master).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_shortened_names_are_never_broadcast(spark, tmp_path):
    # A file, since Spark knows how small one is and takes rows made here for a large table.
    spark.createDataFrame([(1, "Elm Drugs", None, None), (2, "Elm Drug", None, None)], SCHEMAS["phrmcy_master"]).write.parquet(f"{tmp_path}/master")
    found = name_variants.store_name_variants(spark.read.parquet(f"{tmp_path}/master"))
    assert re.findall(r"(\w+Join) \[[^]]*key#", found._jdf.queryExecution().executedPlan().toString()) == ["SortMergeJoin"]
    assert found.count() == 1


def test_states_with_few_reporting_stores_are_estimated_together(spark):
    # NY reports twice, NJ (in two spellings) three times, PA once, CT never: PA and CT join NY.
    states = {1: "NY", 2: "NY", 3: "NY", 4: "nj", 5: "NJ ", 6: "NJ", 7: "NJ", 8: "PA", 9: "CT"}
    master = spark.createDataFrame([(k, f"S{k}", state, None) for k, state in states.items()], SCHEMAS["phrmcy_master"])
    sales = gross_sales_lines(lines(spark, [(store, 1, 5, 1, store, 0) for store in (1, 2, 4, 5, 6, 8, 99)] + [(3, 1, 20170105, 1, 5, 0)]))
    months = chain_estimate.store_months(sales)
    weights = chain_estimate.reporting_weights(months, master)
    assert {row.store_id: (row.group, row.weight) for row in weights.collect()} == {
        1: ("pool", 5 / 3), 2: ("pool", 5 / 3), 8: ("pool", 5 / 3), 4: ("NJ", 4 / 3), 5: ("NJ", 4 / 3), 6: ("NJ", 4 / 3)}
    found = {row.month: row for row in chain_estimate.chain_revenue_estimate(months, weights).collect()}
    estimate, variance = 11 * 5 / 3 + 15 * 4 / 3, 25 * (1 - 3 / 5) * np.var([1, 2, 8], ddof=1) / 3 + 16 * (1 - 3 / 4) * 1 / 3
    assert found["2016-01"][1:] == pytest.approx((26, estimate, estimate - 1.96 * variance**0.5, estimate + 1.96 * variance**0.5))
    assert found["average"].estimate == pytest.approx(estimate / 6) and found["2016-06"].estimate == 0 and len(found) == 7
    alone = months.where("phrmcy_nbr = 8")
    assert chain_estimate.chain_revenue_estimate(alone, chain_estimate.reporting_weights(alone, master)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecasts_use_what_missed_least_before(spark, request, tables):
    sales = materialize(gross_sales_lines(read_extract(spark, request.getfixturevalue(tables), "pos_trans")))
    found = {(row.store_id, row.week_start): row for row in forecast.store_sales_forecast(sales).collect()}
    weeks, first = defaultdict(lambda: [Decimal(0)] * 25), datetime.date(2016, 1, 4)
    for row in sales.where("sale_date BETWEEN '2016-01-04' AND '2016-06-26'").select("phrmcy_nbr", "sale_date", "gross").collect():
        weeks[row.phrmcy_nbr][(row.sale_date - first).days // 7] += row.gross
    weeks = {store: own for store, own in weeks.items() if any(own[:21])}
    assert len(found) == 4 * len(weeks)

    def forecasts(past):
        return [guess(past[-span:]) for span in forecast.SPANS for guess in (np.mean, np.median)]

    missed, missed_by_mean = 0, 0
    for store, own in weeks.items():
        past = [float(gross) for gross in own[:21]]
        misses = sum(np.array([sum(abs(gross - guess) for gross in past[end:end + 4]) for guess in forecasts(past[:end])]) for end in (17, 15, 13, 11))
        for k in range(21, 25):
            row = found[store, first + datetime.timedelta(weeks=k)]
            assert row.gross == own[k] and row.forecast >= 0
            # Forecasts that missed equally may differ by rounding, so any of the best will do.
            assert any(row.forecast == pytest.approx(guess) for guess, miss in zip(forecasts(past), misses) if miss <= min(misses) * (1 + 1e-9) + 1e-9)
            missed += abs(float(own[k]) - row.forecast)
            missed_by_mean += abs(float(own[k]) - np.mean(past[-4:]))
    assert missed <= 1.1 * missed_by_mean


def test_later_sales_change_no_forecast(spark):
    before = [(store, 1, k, 1, 5 + k % 3 * store, 0) for store in (1, 2) for k in range(3, 149, 2)] + [(3, 1, 149, 2, 7, 0)]
    later = [(1, 1, 150, 9, 900, 0), (2, 1, 177, 1, 50, 0), (4, 1, 151, 1, 1, 0), (1, 1, 178, 1, 1, 0), (1, 1, 20160230, 1, 1, 0)]
    plain, changed = (forecast.store_sales_forecast(gross_sales_lines(lines(spark, rows))).orderBy("store_id", "week_start").collect()
                      for rows in (before, before + later))
    assert [(row.store_id, row.week_start, row.forecast) for row in plain] == [(row.store_id, row.week_start, row.forecast) for row in changed]
    assert [row.gross for row in changed] == [8100, 0, 0, 0, 0, 0, 0, 50, 0, 0, 0, 0]
    assert forecast.store_sales_forecast(gross_sales_lines(lines(spark, later))).count() == 0


def test_changes_split_into_price_volume_and_range(spark):
    # January to February: product 1 rises from 2 at 10 to 4 at 12, product 2 goes, product 3 comes. April follows no month with sales.
    rows = [(1, 1, 2, 2, 10, 0), (1, 1, 40, 3, 12, 0), (2, 1, 41, 1, 12, 0), (1, 2, 3, 1, 7, 0), (1, 3, 45, 2, 4, 0), (1, 3, 100, 2, 4, 0)]
    categories = spark.createDataFrame([(1, "A", "a"), (2, "B", "b"), (2, "C", "c")], "prod_nbr long, cat_cd string, cat_desc string")
    found = {row.category_id: tuple(row)[2:] for row in sales_changes.sales_change_drivers(gross_sales_lines(lines(spark, rows)), categories).collect()}
    assert found == {"A": (48, 20, 6.0, 22.0, 0.0), "B": (0, 7, 0.0, 0.0, -7.0), None: (8, 0, 0.0, 0.0, 8.0)}


def test_practice_is_judged_by_what_a_store_sells(spark):
    # Product 1 is voided half the time everywhere, product 2 only in store 3.
    rows = [(store, 1, 1, quantity, 5, 0) for store in (1, 2) for quantity in (1, 0)] + [(2, 2, 1, 1, 5, 0)] * 2 + [(3, 2, 1, 0, 5, 0), (3, 2, 1, 1, 5, 0)]
    categories = spark.createDataFrame([(1, "A", "a")], "prod_nbr long, cat_cd string, cat_desc string")
    found = {(row.store_id, row.type): tuple(row)[2:] for row in register_practice.register_practice_review(lines(spark, rows), categories).collect()}
    assert len(found) == 12 and found[1, "anomaly"] == (0, 0.0, None)
    assert (found[1, "void"], found[2, "void"], found[3, "void"]) == ((1, 1.0, 1.0), (1, 1.5, pytest.approx(2 / 3)), (1, 0.5, 2.0))


def test_density_trends_by_hand(spark, tmp_path):
    # Name A's lowest store number has no sales, so A belongs to ZIP prefix 100; store 9 only adds to the density of 300.
    stores = [(0, "A", "XX", "999"), (1, "A", "NY", "100"), (2, "B", "NY", "200"), (3, "C", "NY", "100"), (4, "D", "NY", "200"), (5, "E", "NY", "300"),
              (6, "F", "NY", "300"), (7, "G", "NY", "200"), (8, "H", "NY", "300"), (9, "I", "NY", "300")]
    amounts = {1: 10, 2: 30, 3: 100, 4: 200, 5: 300, 6: 310, 7: 220, 8: 320}
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()} | {
        "phrmcy_master": spark.createDataFrame(stores, SCHEMAS["phrmcy_master"]),
        "pos_trans": lines(spark, [(store, 1, 1, 1, amount, 0) for store, amount in amounts.items()])}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert {(row.store_name, row.state, row.zip3, row.density) for row in runners.density_lower_cohort(spark, folder).collect()} == {
        ("A", "NY", "100", 2), ("B", "NY", "200", 3)}
    low = sorted(runners.density_lower_trend(spark, folder).collect(), key=lambda row: row.x)
    assert (low[0].slope, low[0].intercept, low[0].n, low[0].x, low[-1].x) == pytest.approx((20, -30, 2, 2, 3))
    assert low[0].fit == pytest.approx(10) and all(row.lower is None and row.upper is None for row in low)
    # Six names at densities 2, 3, 3, 4, 4, 4: squares about the line add up to 430, and Student's t for four degrees is 2.776445.
    high = sorted(runners.density_upper_trend(spark, folder).collect(), key=lambda row: row.x)
    assert len(high) == 80 and (high[0].slope, high[0].intercept, high[0].n, high[0].x, high[-1].x) == pytest.approx((104, -105, 6, 2, 4))
    half = 2.776445 * math.sqrt(430 / 4 * (1 / 6 + (4 / 3) ** 2 / (10 / 3)))
    assert (high[0].fit, high[0].lower, high[0].upper) == pytest.approx((103, 103 - half, 103 + half), rel=1e-6)
