"""Test the built-in queries on small inputs against hand-computed results.

All test data, including the malformed records, is synthetic.
"""

from datetime import date, datetime

import pytest

from driftload.schema import FEED_COLUMNS
from tests.feed import (
    HEADER,
    Listing,
    Upload,
    append_to_dataset,
    append_uploads,
    jan,
    key,
    line,
    storage_event,
    values,
)
from tests.queries.ready_made import QUERIES

FEB = date(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes uploads (IDs starting at 1) and datasets, then queries them."""

    def run_query(query_name, *uploads, **datasets):
        append_uploads(tmp_path, uploads)
        for dataset, rows in datasets.items():
            append_to_dataset(tmp_path, dataset, rows)
        return values(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def jan_datetime(day):
    return datetime(2024, 1, day)


def job(run_id, day, ran_on, columns=FEED_COLUMNS, state="SUCCEEDED"):
    return run_id, f"202401{day:02d}", jan_datetime(ran_on), state, columns


def written(run_id, *args, **kwargs):
    return run_id, *Listing(*args, **kwargs)[:7]


def legacy(ver_date):
    return "a", 10, "c", 100, 1, 3, "Music", "then", "job", ver_date


def test_csv_scan_permissive(run):
    lines = [
        '"a, ""b""",1,null,,-3, .5e1,x',
        "b,7.0,c,1,2,3,x",
        "c,4",
        "d,1,c,1,2,3,x,more",
        " ",
    ]
    assert run("csv_scan_permissive", Upload("any", lines, "names,are,ignored")) == [
        (1, 'a, "b"', 1, "null", None, -3, 5.0, "x", None),
        (1, "b", None, "c", 1, 2, 3.0, "x", lines[1]),
        (1, "c", 4, None, None, None, None, None, lines[2]),
        (1, "d", 1, "c", 1, 2, 3.0, "x", lines[3]),
    ]


def test_record_count(run):
    uploads = (
        Upload("a", ["x", "x", HEADER, "", " \t"]),
        Upload("a"),
        Upload("a", [""], bucket="b"),
    )
    assert run("record_count", *uploads, feed_lines=[(9, 2, "of no file")]) == [
        (1, "ads-raw", "a", False, 3, 2),
        (2, "ads-raw", "a", True, 0, 0),
        (3, "b", "a", True, 0, 1),
    ]


def test_dated_file_scan(run):
    uploads = [
        Upload(key(1), uploaded_at=jan_datetime(1)),
        Upload("_20240101.csv", ["x"]),
        Upload(f"in/{key(2)}", ["x"]),
        Upload("_20240103.csv", ["x", "", "y"]),
    ]
    assert run("dated_file_scan", *uploads) == [
        ("ads-raw", jan(1), "primary", 1, 0),
        ("ads-raw", jan(2), "missing", None, None),
        ("ads-raw", jan(3), "fallback", 4, 2),
    ]


def test_header_drift_report(run):
    reordered_header = "views,video_title," + HEADER.split(",", 2)[2]
    headers = [
        f"\ufeff{HEADER.upper()},z,,a,z",
        "video_title, Views",
        reordered_header,
        None,
    ]
    assert run(
        "header_drift_report", *(Upload("a", ["x"], header) for header in headers)
    ) == [
        (1, "", "z,a", False, True, 1),
        (2, HEADER.split(",", 2)[2], "", False, True, 1),
        (3, "", "", True, False, 1),
        (4, HEADER, "", False, False, 1),
    ]


def test_unknown_column_rescue(run):
    upload = Upload(
        "a", ['oops,"x,y",nameless,2,beyond', "1,,,"], "views,Region,,views"
    )
    assert run("unknown_column_rescue", upload) == [
        (1, 2, 2, "region", "x,y"),
        (1, 2, 3, None, "nameless"),
        (1, 2, 4, "views", "2"),
        (1, 2, 5, None, "beyond"),
    ]


def test_new_column_type_inference(run):
    lines = ["1,7,7,2024-01-31,2024-01-31,", "1,-8,.5,,2024-02-30,"]
    uploads = [
        Upload("a", lines, "views,count,rate,day,mixed,unused"),
        Upload("b", ["1,9,text"], "likes,count,count"),
        Upload("c", ["text"], "count"),
    ]
    assert run("new_column_type_inference", *uploads) == [
        ("count", 2, 3, 3, 3, 0, "LongType"),
        ("day", 1, 1, 0, 0, 1, "DateType"),
        ("mixed", 1, 2, 0, 0, 1, "StringType"),
        ("rate", 1, 2, 1, 2, 0, "DoubleType"),
        ("unused", 1, 0, 0, 0, 0, "StringType"),
    ]


def test_binding_mismatch_audit(run):
    upload = Upload("a", ["t,5,5", "t,1,2", "t,,3"], "video_title,likes,views")
    assert [row[1:] for row in run("binding_mismatch_audit", upload)] == [
        ("channel_name", 0, 0, 3),
        ("channel_subscribers", 3, 0, 0),
        ("likes", 1, 2, 0),
        ("video_category", 3, 0, 0),
        ("video_duration_minutes", 3, 0, 0),
        ("video_title", 3, 0, 0),
        ("views", 1, 1, 1),
    ]


def test_parse_failure_profile(run):
    daily_upload = Upload(
        key(1), ["t,1", "t", '"",""', " , ", "t,1.0"], "video_title,views"
    )
    rows = run("parse_failure_profile", daily_upload, Upload("not daily", ["x"]))
    assert {row[:2] for row in rows} == {("ads-raw", jan(1))}
    assert {row[2]: row[3:] for row in rows} == dict.fromkeys(
        FEED_COLUMNS, (5, 0, 0, 0, 0)
    ) | {
        "video_title": (0, 0, 1, 0, 4),
        "views": (0, 1, 1, 2, 1),
    }


def test_date_from_filename(run):
    object_keys = [
        "a/x_120240105.csv",
        None,
        "20240101.csv/",
        "20240230.csv",
        "20240101.CSV",
    ]
    event = (
        7,
        jan_datetime(9),
        storage_event(*(("b", object_key) for object_key in object_keys)),
    )
    assert run(
        "date_from_filename", trigger_events=[event, event, (8, jan_datetime(9), "{}")]
    ) == [
        (7, 1, "x_120240105.csv", "20240105", "name", jan(5)),
        (7, 3, "", "20240109", "today", jan(9)),
        (7, 4, "20240230.csv", "20240230", "name", None),
        (7, 5, "20240101.CSV", "20240109", "today", jan(9)),
    ]


def test_event_driven_load(run):
    bucket_key_pairs = [
        ("other", key(1)),
        ("latest", key(1)),
        ("b", key(2)),
        ("b", "20241301.csv"),
    ]
    payloads = ["{}", "{", *map(storage_event, bucket_key_pairs)]
    events = [
        (event_id, jan_datetime(1), payload)
        for event_id, payload in enumerate(payloads)
    ] * 2
    lines = [line("a", 5), line("b", 9), "x"]
    uploads = Upload(key(1), lines), Upload(key(1), bucket="ads-test-raw")
    assert run("event_driven_load", *uploads, trigger_events=events) == [
        ("production", "20240101", 2, "loaded", 3, 9),
        ("production", "20240102", 1, "no_file", None, None),
        ("production", "20241301", 1, "bad_date", None, None),
        ("test", "20240101", 1, "loaded", 0, None),
    ]


def test_parse_ver_date(run):
    ver_dates = [None, "", " 20240101", "20230229", "20240101", "20240101"]
    assert run("parse_ver_date", legacy_videos=list(map(legacy, ver_dates))) == [
        (None, None, "missing", 1),
        ("", None, "missing", 1),
        (" 20240101", None, "malformed", 1),
        ("20230229", None, "impossible", 1),
        ("20240101", jan(1), None, 2),
    ]


def test_read_across_type_change(run):
    legacy_rows = [legacy("20240101"), legacy("2024-01-01")]
    assert run(
        "read_across_type_change", legacy_videos=legacy_rows, video_stats=[Listing()]
    ) == [
        ("legacy", "a", 10, "c", 100, 1, 3.0, "Music", None, "then", "job"),
        ("legacy", "a", 10, "c", 100, 1, 3.0, "Music", jan(1), "then", "job"),
        ("live", *Listing(), None),
    ]


def test_table_diff(run):
    runs = [
        job(9, 1, ran_on=1),
        job(2, 1, ran_on=2),
        job(3, 2, ran_on=3, state="FAILED"),
    ]
    logged_rows = [
        written(9, "replaced"),
        *[written(2, "thrice")] * 3,
        written(2, None, None),
    ]
    listings = [
        Listing("thrice"),
        Listing(None, None),
        Listing("extra"),
        Listing("x", day=jan(2)),
    ]
    assert run(
        "table_diff", job_runs=runs, load_rows=logged_rows, video_stats=listings
    ) == [
        (*Listing("extra")[:8], "unexpected", 1),
        (*Listing("thrice")[:8], "missing", 2),
    ]


def test_load_change_feed(run):
    runs = [job(5, 1, ran_on=1), job(4, 1, ran_on=2), job(6, 2, ran_on=3)]
    initial_rows = [
        written(5, "same", None),
        written(5, "grows", 3),
        written(5, "goes"),
        written(5, None),
    ]
    rerun_rows = [
        written(4, "same", None),
        written(4, "grows", 8),
        written(4, "grows", 2, likes=6),
    ]
    logged_rows = [
        *initial_rows,
        *rerun_rows,
        written(4, "comes"),
        written(6, "other day"),
    ]
    assert run("load_change_feed", job_runs=runs, load_rows=logged_rows) == [
        (4, jan(1), "c", "comes", "insert", None, 10, None, 1),
        (4, jan(1), "c", "goes", "delete", 10, None, 1, None),
        (4, jan(1), "c", "grows", "update", 3, 8, 1, 6),
    ]


# The second run drops the `likes` column and writes no rows. The last run fails.
READDED_COLUMN_TABLES = {
    "job_runs": [
        job(3, 1, 1, ["views", "likes"]),
        job(2, 2, 2, ["views"]),
        job(1, 3, 3, ["likes", "views"]),
        job(4, 4, 4, [], "FAILED"),
    ],
    "load_rows": [written(3), written(1, views=None, likes=7), written(4)],
}


def test_evolve_readd_column(run):
    assert run("evolve_readd_column", **READDED_COLUMN_TABLES) == [
        (1, None, None, None, None, 7, None, None, jan(3)),
        (3, None, 10, None, None, None, None, None, jan(1)),
    ]


def test_column_lifetime_report(run):
    assert run("column_lifetime_report", **READDED_COLUMN_TABLES) == [
        ("likes", 1, jan_datetime(3), None, 1, 1),
        ("likes", 3, jan_datetime(1), jan_datetime(2), 1, 1),
        ("views", 3, jan_datetime(1), None, 3, 1),
    ]


def test_changeset_impact_plan(run):
    steps = [
        (1, 30, "delete", "views", None, None),
        (1, 20, "add", "likes", "StringType", "video_title"),
        (1, 10, "delete", "likes", None, None),
        (2, 5, "add", "rank", "LongType", None),
        (2, 6, "add", "rank", "LongType", None),
        (3, 1, "add", "rank", "LongType", None),
    ]
    listings = [Listing(), Listing(likes=None), Listing(views=None, likes=None)]
    expected_columns = HEADER.replace("likes,", "").replace("views", "likes")
    assert run("changeset_impact_plan", schema_changes=steps, video_stats=listings) == [
        (1, True, None, expected_columns, 3, 2),
        (2, False, 6, None, None, None),
        (3, True, None, f"{HEADER},rank", 0, 0),
    ]


def test_column_profile(run):
    listings = [
        Listing(*video, likes=None) for video in [("", -1), ("é😀", 9), ("É😀", 9)]
    ]
    rows = run("column_profile", video_stats=[*listings, Listing(day=None)])
    profile = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(profile) == 14
    assert profile[jan(1), "video_title"] == (3, 0, 3, 0.0, 2.0)
    assert profile[jan(1), "views"] == (3, 0, 2, -1.0, 9.0)
    assert profile[jan(1), "likes"] == (3, 3, 0, None, None)
    assert profile[None, "video_duration_minutes"] == (1, 0, 1, 2.5, 2.5)


def test_raw_table_reconciliation(run):
    max_long = 2**63 - 1
    uploads = [
        Upload(key(1), [str(max_long), "1", "-1", "oops"], "views"),
        Upload(key(2), [line("a", 4)]),
        Upload(key(3)),
    ]
    listings = [Listing(views=views) for views in (max_long, 0, None, None)]
    listings += [
        Listing(day=jan(2)),
        Listing(views=None, day=jan(4)),
        Listing(day=None),
    ]
    assert run("raw_table_reconciliation", *uploads, video_stats=listings) == [
        (jan(1), 4, max_long, 4, max_long, "match"),
        (jan(2), 1, 4, 1, 10, "mismatch"),
        (jan(3), 0, 0, None, None, "not_loaded"),
        (jan(4), None, None, 1, 0, "no_file"),
    ]


def test_channel_daily_summary(run):
    listings = [
        Listing("twice", 10, likes=1),
        Listing("twice", 8, likes=4, subscribers=500),
        Listing("unrated", 90, likes=-1),
        Listing("unknown", -1, "d", subscribers=-1, likes=None),
        Listing(None),
    ]
    assert run("channel_daily_summary", video_stats=listings) == [
        (jan(1), "c", 2, 100, 4, 500, 0.4),
        (jan(1), "d", 1, None, None, None, None),
    ]


def test_category_month_totals(run):
    listings = [
        Listing("a", 1),
        Listing("a", 4, day=jan(31)),
        Listing(None, -1, "d", category=None),
        Listing("b", 100, day=date(2024, 2, 9)),
        Listing(day=None),
    ]
    assert run("category_month_totals", video_stats=listings) == [
        ("all", None, None, 4, 2, 2, 4.0),
        ("category", None, None, 1, 0, 1, None),
        ("category", None, "Music", 3, 2, 1, 4.0),
        ("month", jan(1), None, 3, 1, 2, 2.5),
        ("month", FEB, None, 1, 1, 1, 100.0),
        ("month_category", jan(1), None, 1, 0, 1, None),
        ("month_category", jan(1), "Music", 2, 1, 1, 2.5),
        ("month_category", FEB, "Music", 1, 1, 1, 100.0),
    ]
