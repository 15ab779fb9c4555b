import os

import pytest

from reelhouse.plans import jobs, passengers
from tests.oracle import assert_same

NAMES = ["upper_median_by_column", "imputation_fill_report", "impute_passenger_numbers", "impute_age_by_class"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_jobs_match_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = getattr(passengers, name.upper() + "_SQL")
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0
