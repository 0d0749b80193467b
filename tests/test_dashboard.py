"""Published dashboards: what each document holds, and where a page finds it.  Log rows are made up."""

import datetime as dt
import json

import pytest

from hearth.operators import reports as rep
from hearth.plans import report_jobs
from hearth.sources.tables import LOG_COLUMNS, heating_log
from tests.builders import table


def _rows(site, day, hours, **values):
    return [{"site_id": site, "ts": f"{day} {h:02}:00:00.5", "day": dt.date.fromisoformat(day), "ta_u": 20.0 + h, "v1u": 1,
             "wt_time": f"{day} 00:30:00.25", **values} for h in hours]


def _documents(log, today=None):
    return {(r.site_id, r.document): (str(r.day), json.loads(r.body)) for r in rep.dashboard(log, today).collect()}


@pytest.fixture(scope="module")
def log(spark):
    rows = _rows(1, "2024-12-03", range(5)) + _rows(1, "2024-12-04", [7], ta_u=None, wt_sta='say "hi",\n') + _rows(2, "2024-12-02", [1, 1])
    return table(spark, "heating_log", rows)


def test_each_site_shows_its_own_last_day(log):
    found = _documents(log)
    assert len(found) == 8
    day, home = found[1, "home"]
    assert day == "2024-12-04" and len(home) == 1
    assert sorted(home[0]) == sorted(["ts_text", *(c for c in LOG_COLUMNS if c not in ("site_id", "day", "ts"))])
    assert home[0]["ts_text"] == "2024-12-04 07:00:00" and home[0]["wt_time"] == "2024-12-04 00:30:00"
    assert home[0]["ta_u"] is None and home[0]["wt_sta"] == 'say "hi",\n'
    day, charts = found[1, "graph_yesterday"]
    assert day == "2024-12-03" and len(charts) == 18 and max(len(c["data"]) for c in charts) == 5
    assert found[1, "status"][1]["TA_U"]["currentTemperature"] is None and len(found[1, "status"][1]) == 6
    assert found[2, "graph_yesterday"] == ("2024-12-01", []) and len(found[2, "home"][1]) == 1


def test_other_days_change_nothing(log):
    found = _documents(log, "2024-12-03")
    assert [r["ts_text"][11:13] for r in found[1, "home"][1]] == ["02", "03", "04"]
    assert found[2, "home"] == ("2024-12-03", []) and found[2, "status"] == ("2024-12-03", {}) and len(found[2, "graph_yesterday"][1]) == 18
    changed = log.replace(27.0, 99.0, "ta_u")
    assert _documents(changed, "2024-12-03") == found


def test_pages_lie_by_site_and_name(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "pages")
    report_jobs.publish_dashboard(spark, folder, "2024-12-01", path)
    documents = report_jobs.publish_dashboard(spark, folder, path=path).collect()
    sites = heating_log(spark, folder).select("site_id").distinct().count()
    assert len(documents) == 4 * sites
    for r in documents:
        files = list((tmp_path / "pages" / f"site={r.site_id}" / f"document={r.document}").glob("*.txt"))
        assert [f.read_text().rstrip("\n") for f in files] == [r.body]
