"""Every query with reference SQL returns exactly what the SQL states, on the small
table folder and on the folder of odd rows (NULLs, copies, repeated keys)."""

import os

import pytest

from hearth.plans import control_jobs, control_sql, forecast_jobs, forecast_sql, ingest_jobs, report_jobs, report_sql
from tests.helpers import duck, same_rows

JOB_MODULES = (control_jobs, forecast_jobs, report_jobs, ingest_jobs)
SQL_MODULES = (control_sql, forecast_sql, report_sql)


def _pairs():
    out = []
    for m in SQL_MODULES:
        for name, sql in vars(m).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                fn = next(getattr(j, job) for j in JOB_MODULES if hasattr(j, job))
                out.append(pytest.param(fn, sql, id=job))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {folder}")
    ok, msg = same_rows(job(spark, path), duck(path), sql)
    assert ok, msg
