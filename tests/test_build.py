"""Write-audit-publish and the scheduled build."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from audra.plans import build, reports
from audra.sources.storage import VersionedTable
from audra.sources.tables import read_bronze


@pytest.fixture(scope="module")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def test_strict_build_judges_every_rule_and_keeps_gold(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    bronze = read_bronze(spark, sf0001).by_name()
    published = build.build_tables(spark, bronze, root).current_version()
    with pytest.raises(build.QualityGateError) as stopped:
        build.run_build(spark, bronze, root, strict=True, invocation_id="run-strict")
    assert VersionedTable(spark, f"{root}/gold").current_version() == published
    assert os.listdir(f"{root}/gold/versions") == [published]
    found = {r.check_name: (r.failures, r.status) for r in stopped.value.results.collect()}
    assert len(found) == 18 and all(status == ("error" if n else "pass") for n, status in found.values())
    rules = {r.code: r.nb_anomalies for r in reports.rule_audit_dashboard(spark, sf0001).collect()}
    assert {code: n for code, (n, _) in found.items() if code in rules} == {code: rules[code] for code in found if code in rules}
    assert found["NOT_NULL"][0] == bronze["bronze_payment"].where("montant_prestation IS NULL").count()
    assert spark.read.parquet(f"{root}/access_log").count() == 1


def files_holding(folder, key):
    """Data files below ``folder`` with a row that names the person."""
    found = []
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        if os.path.isfile(path) and key in repr(pq.ParquetFile(path).read().to_pylist()).upper():
            found.append(os.path.relpath(path, folder))
    return found
