"""Store segments against distances worked out with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll import runners
from tillroll.operators.hierarchy import product_categories
from tillroll.plans import segments
from tillroll.plans.sales_base import gross_sales_lines

from .fixture import fixture_tables


def _profiles(spark, folder):
    t = runners._tables(spark, folder)
    return {row.phrmcy_nbr: tuple(row.profile) for row in segments.store_profiles(
        gross_sales_lines(t.pos_trans), runners._categories(t)).collect()}


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_every_store_is_in_the_segment_with_the_nearest_mean(spark, size, request):
    folder = request.getfixturevalue(size)
    profiles = _profiles(spark, folder)
    rows = runners.store_segments(spark, folder).collect()
    assert len(rows) == len({row.store_id for row in rows}) > 0
    x = np.array([profiles[row.store_id] for row in rows])
    assert np.allclose(x.sum(1), 1)
    segment = np.array([row.segment for row in rows])
    assert set(segment) == set(range(min(5, len(set(map(tuple, x))))))
    means = np.array([x[segment == k].mean(0) for k in range(segment.max() + 1)])
    away = np.linalg.norm(x[:, None] - means[None], axis=2)
    own = away[np.arange(len(x)), segment]
    assert np.allclose(own, [row.distance for row in rows], atol=1e-9)
    assert (own <= away.min(1) + 0.001).all()
    by_profile: dict = {}
    for row in rows:
        by_profile.setdefault(profiles[row.store_id], set()).add(row.segment)
    assert all(len(found) == 1 for found in by_profile.values())


def test_few_profiles_are_a_segment_each_and_no_sales_give_no_rows(spark):
    t = fixture_tables(spark)
    cats = product_categories(t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat)
    sales = gross_sales_lines(t.pos_trans)
    rows = segments.store_segments(sales, t.phrmcy_master, cats).collect()
    # Stores 2 and 4 sell only from C2; 3, 5 and 7 only from C3; store 1 from C1 and C3.
    found = {row.store_id: row.segment for row in rows}
    assert found[2] == found[4] and found[3] == found[5] == found[7] and len(set(found.values())) == 3
    assert all(row.distance == 0 for row in rows)
    assert segments.store_segments(sales.limit(0), t.phrmcy_master, cats).collect() == []


def test_a_segment_without_stores_starts_again(spark):
    points = spark.createDataFrame([([float(k), 0.0], 1) for k in range(12)], "profile array<double>, stores bigint")
    apart, means = segments.segment_means(points, 5)
    assert len(apart) == len(means) == 5
