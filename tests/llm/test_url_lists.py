"""Block lists joined with captures as of their fetch times, on a made-up history."""

from __future__ import annotations

from dutyflow.llm.url_lists import drop_blocked, match_lists

ENTRIES = [
    ("spam", "bad.example", 10, True), ("spam", "bad.example", 20, False), ("spam", "bad.example", 30, True),
    ("spam", "bad.example", 30, False), ("malware", "WWW.bad.example", 15, True), ("malware", None, 1, True), ("spam", "off.example", 5, False),
]
CAPTURES = [
    (1, "http://bad.example/x", 9), (2, "http://bad.example/x", 10), (3, "https://u:p@www.BAD.example.:80/", 15), (4, "//www.bad.example?q", 20),
    (5, "http://notbad.example/", 12), (6, None, 12), (7, "bad.example", 12), (8, "http://a.bad.example#f", None), (9, "http://bad.example", 99),
    (9, "http://bad.example", 99), (10, "http://off.example/http://bad.example/", 12), (11, "", 12),
]


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame(ENTRIES, "list string, domain string, listed_at int, listed boolean")
    captures = spark.createDataFrame(CAPTURES, "host int, url string, fetched_at int")
    got = match_lists(captures, entries)
    assert got.columns == ["host", "url", "fetched_at", "blocked_by"]
    want = {2: ["spam"], 3: ["malware", "spam"], 4: ["malware"], 9: ["spam"]}
    assert sorted((r.host, r.blocked_by) for r in got.collect()) == sorted((c[0], want.get(c[0], [])) for c in CAPTURES)
    assert {r.host for r in drop_blocked(captures, entries).collect()} == {1, 5, 6, 7, 8, 10, 11}
    assert match_lists(captures, entries.limit(0)).count() == len(CAPTURES)
    assert match_lists(captures.limit(0), entries).count() == 0
