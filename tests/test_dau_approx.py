"""The approximate daily device count stays within its stated error."""

import pytest

from shoplake.plans import batch
from shoplake.plans.duckdb_checks import EXACT_DAU_PER_DAY
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimate_within_bound(spark, folder):
    root = data_dir(folder)
    exact = dict(duck(root).execute(EXACT_DAU_PER_DAY).fetchall())
    got = {r.td: r.dau_estimate for r in batch.dau_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for day, count in exact.items():
        assert abs(got[day] - count) <= max(0.05 * count, 2), (day, got[day], count)
