import json
import os
import posixpath
import re
from datetime import datetime
from pyspark.sql import types as T
from shopsignal.runtime import has_data_files

FLAT_SQL_VALID = """
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping,
       totals.visits, totals.hits, totals.pageviews, totals.timeOnSite, totals.bounces, totals.transactions,
       totals.transactionRevenue, totals.newVisits, trafficSource.source, trafficSource.medium, trafficSource.campaign,
       device.deviceCategory, device.browser, device.isMobile, geoNetwork.continent, geoNetwork.country, geoNetwork.city,
       len(hits), CASE WHEN hits IS NULL THEN NULL ELSE COALESCE(list_sum(list_transform(hits, lambda h: COALESCE(len(h.product), 0))), 0) END, exported_at
FROM web_sessions
WHERE regexp_full_match(fullVisitorId, '[0-9]+') AND visitId IS NOT NULL AND regexp_full_match(date, '[0-9]{8}')
  AND try_strptime(date, '%Y%m%d') IS NOT NULL
"""


def _duck_rows(data_dir, sql):
    from tests.oracle import duck, _norm, _key

    return sorted((tuple(_norm(v, 9) for v in r) for r in duck(data_dir).execute(sql).fetchall()), key=_key)


def test_files_of_a_stopped_write_are_no_data(spark, tmp_path):
    root = tmp_path / "_store"
    left = root / "_temporary" / "0" / "date=20170101"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_bytes(b"x")
    assert not has_data_files(spark, str(root))
    (root / "date=20170101").mkdir()
    (root / "date=20170101" / "part-0.parquet").write_bytes(b"x")
    assert has_data_files(spark, str(root))


def _python_parse(data_dir):
    """Reference parse of the export lines with the json module."""
    import pyarrow.parquet as pq

    t = pq.read_table(os.path.join(data_dir, "session_exports.parquet")).to_pylist()
    lines = {}
    for r in t:
        lines[(r["file_name"], r["line_number"])] = r
    valid = {}
    for key, r in lines.items():
        try:
            obj = json.loads(r["payload"])
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        v, d, vid = obj.get("fullVisitorId"), obj.get("date"), obj.get("visitId")
        if not isinstance(v, str) or not re.fullmatch(r"[0-9]+", v):
            continue
        if not isinstance(vid, int) or isinstance(vid, bool):
            continue
        if not isinstance(d, str) or not re.fullmatch(r"[0-9]{8}", d):
            continue
        try:
            datetime.strptime(d, "%Y%m%d")
        except ValueError:
            continue
        if not isinstance(obj.get("totals", {}), (dict, type(None))):
            continue
        valid[key] = (obj, r["received_at"])
    return lines, valid


def _shaped(value, kind):
    """A JSON value with the fields that its declared type has."""
    if value is None:
        return None
    if isinstance(kind, T.StructType):
        return {f.name: _shaped(value.get(f.name), f.dataType) for f in kind.fields}
    return [_shaped(v, kind.elementType) for v in value] if isinstance(kind, T.ArrayType) else value
