"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from coursemart.analytics import reports, sketches
from tests.support import run_reference_query, stored_rows, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "sample": f"{data_root}/sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(set)
    for row in run_reference_query("clean_transactions", data_dir).to_pylist():
        for period in (row["mes_referencia"], row["mes_referencia"][:4], "all"):
            buyers[period].add(row["cpf_padronizado"])
    estimates = to_sorted_tuples(reports.approx_distinct_buyers(spark, data_dir))
    assert [period for period, _ in estimates] == sorted(buyers)
    for period, estimate in estimates:
        assert estimate == pytest.approx(len(buyers[period]), rel=0.05, abs=3)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in stored_rows(data_dir, "fato_vendas"):
        if row["valor"] is not None:
            amounts[row["uf"], row["mes_referencia"]].append(row["valor"])
    estimates = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        sorted_amounts = sorted(amounts[row.uf, row.mes_referencia])
        assert row.sale_count == len(sorted_amounts)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_amounts)), 1)
            assert (
                row[name]
                in sorted_amounts[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_amounts))
                ]
            )


def test_dominant_values(spark, data_dir):
    sales = run_reference_query("clean_transactions", data_dir)
    exact_counts = Counter(
        (column, value)
        for column in sketches.PROFILED_COLUMNS
        for value in sales[column].drop_null().to_pylist()
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_tuples(reports.approx_dominant_values(spark, data_dir))
    }
    assert all(
        value in estimates
        for value, count in exact_counts.items()
        if count > 0.01 * len(sales)
    )
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * len(sales)
        assert abs(estimate - exact_counts[value]) <= math.ceil(0.002 * len(sales))
