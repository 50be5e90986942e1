"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from compare import compare, data_dir, reference_names


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, folder):
    ours, theirs, our_cols, their_cols = compare(spark, name, data_dir(folder))
    assert our_cols == their_cols
    assert ours == theirs
