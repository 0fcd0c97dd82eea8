"""Every query that ships reference SQL returns exactly the rows of that SQL."""

import pytest
from compare import assert_same
from conftest import data_folder

from loanshelf.operators.oracle import reference_sql
from loanshelf.plans import jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]
CASES = [(name, folder) for name in sorted(reference_sql()) for folder in FOLDERS]


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, path, reference_sql()[name])


LARGER = ["title_records", "snapshot_diff", "triples_replace", "request_log_lookup", "monthly_checkouts"]
