"""The XML round trip and the monthly report of the versioned corpus."""

import datetime as dt
import re

import pytest

from conftest import assert_matches_sql, bag
from tessera.plans import versions

NOT_XML = re.compile("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")


def cleaned(value):
    if isinstance(value, str):
        return NOT_XML.sub("", value)
    if isinstance(value, dict):
        return {k: cleaned(v) for k, v in value.items()}
    return [cleaned(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_current_documents_survive_xml(spark, request, folder):
    con = request.getfixturevalue("duck" if folder == "sf001" else "duck_odd")
    want = [[cleaned(v) for v in row] for row in con.sql(versions.CORPUS_XML_EXCHANGE_SQL).fetchall()]
    assert bag(versions.corpus_xml_exchange(spark, request.getfixturevalue(folder)).collect()) == bag(want)


def test_change_report(spark, sf001, duck, odd_dir, duck_odd):
    assert_matches_sql(versions.corpus_change_report(spark, sf001), duck, versions.CORPUS_CHANGE_REPORT_SQL)
    assert_matches_sql(versions.corpus_change_report(spark, odd_dir), duck_odd, versions.CORPUS_CHANGE_REPORT_SQL)


def test_changes_within_a_month(spark):
    day = lambda month, d: dt.datetime(2026, month, d)
    feed = [(1, "a", "x", False, day(1, 5)), (1, "a", "y", False, day(2, 5)), (1, "a", "x", False, day(2, 6)),  # undone
            (2, "a", "x", False, day(1, 5)), (2, "b", "x", False, day(3, 1)), (3, "b", "x", False, day(2, 1)), (3, "b", None, True, day(2, 2)),
            (4, "b", "x", False, day(1, 31)), (4, "b", " ", False, day(2, 28)), (4, "b", "z", False, day(3, 3)), (4, "b", "zz", False, day(4, 3))]
    got = versions.monthly_changes(spark.createDataFrame(feed, "doc_id long, source string, text string, is_deleted boolean, ingested_at timestamp"))
    assert {(r.month.month, r.source): (r.added, r.removed, r.edited) for r in got.collect()} == {
        (1, "a"): (2, 0, 0), (1, "b"): (1, 0, 0), (2, "b"): (0, 1, 0), (3, "a"): (0, 1, 0), (3, "b"): (2, 0, 0), (4, "b"): (0, 0, 1)}
