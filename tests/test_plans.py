"""Tests that each plan with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from barlane.plans.index import PLANS
from tests.comparing import STATEMENTS, assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, hostile_dir):
    """Run the selected comparisons concurrently, since plans on small tables are mostly idle."""
    data_dirs = {"small": small_dir, "hostile": hostile_dir}

    def compare(name, tables):
        assert_matches_sql(
            PLANS[name](spark, data_dirs[tables]), data_dirs[tables], STATEMENTS[name]
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "hostile"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0)],
        [("a", 1.0), ("a", 1.001)],
        [("a", 1.0), ("b", 1.0)],
        [("a", 1.0), ("a", None)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0), ("a", 1.0)], other)
