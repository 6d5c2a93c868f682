"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from skyroute.plans import batch, jobs, movements, oracle
from tests import compare

# Jobs whose reference SQL describes them directly; the stream and saved-summary jobs are
# compared in their own tests, since they need landed or saved input first.
DIRECT = {
    name: getattr(module, name)
    for module in (jobs, movements)
    for name in oracle.all_sql()
    if hasattr(module, name)
}
DIRECT["route_analysis_batch"] = batch.route_analysis_batch
DIRECT["quarter_review_notebook"] = lambda spark, d: batch.quarter_review(spark, d, display=lambda t, df: None)
DIRECT["write_flights_by_quarter"] = batch.write_flights_by_quarter


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DIRECT))
def test_job_matches_sql(spark, name, table_set, tmp_path):
    from tests.conftest import DATA_DIR

    source = f"{DATA_DIR}/{table_set}"
    fn = DIRECT[name]
    kwargs = {"output_dir": str(tmp_path)} if "output_dir" in fn.__code__.co_varnames else {}
    result = fn(spark, source, **kwargs)
    d = compare.diff(result, oracle.job_sql(name), source)
    assert d["equal"], d
