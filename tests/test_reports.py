"""Tests for reports that return approximate results."""

import numpy as np
import pytest

from shelfpulse.reports.queries import approx_qty_quantiles
from tests.comparison import rows, run_sql, to_tuples


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT line_id, year(sold_at), list(qty) FROM sale_records WHERE qty NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: np.array(row[2]) for row in to_tuples(run_sql(query, data_dir))}

    actual = rows(approx_qty_quantiles(spark, data_dir))

    assert len(actual) == len(groups)
    for line_id, year, row_count, *estimates in actual:
        values = groups[line_id, year]
        assert row_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.005
                <= quantile
                <= np.mean(values <= estimate) + 0.005
            )
