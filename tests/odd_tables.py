"""Edge-case rows for every dataset. All malformed data is synthetic."""

from datetime import date, datetime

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
)

NAN = float("nan")
INFINITY = float("inf")
# EMOJI sorts after HIGH_BMP_CHAR by code point, but before it by UTF-16 code unit.
HIGH_BMP_CHAR = "\uffee"
EMOJI = "\U0001f600"

MALFORMED_LINES = [
    line("plain"),
    line("plain"),
    line("plain", 11),
    line('"with, comma"'),
    line('"say ""hi"""'),
    line('5" disk \\'),
    line("  spaced  "),
    line("null"),
    line("#1\ttab"),
    line(EMOJI, 2**40),
    line(HIGH_BMP_CHAR, 2**40),
    '"never closed,1,c,1,1,1,Music',
    'signs,+7,c,-1,007, .5e1 ,""',
    "fractions,7.0,c, 7,1e3,7.,Music",
    'overflow,9223372036854775808,c,"1,000",x,1.2.3,Music',
    "short,5",
    line("long") + ",surplus,,more",
    ",,,,,,",
    '""',
    HEADER,
    "",
    " \t ",
]
UPLOADS = [
    Upload(key(15), [line("superseded")], uploaded_at=datetime(2024, 1, 4)),
    Upload(key(15), MALFORMED_LINES, uploaded_at=datetime(2024, 1, 15, 6, 0, 0, 500)),
    Upload("_20240115.csv", [line("beaten fallback")]),
    Upload(key(1), uploaded_at=datetime(2024, 1, 16)),
    Upload(
        key(2), ["7,c,a,8", "x,c,b,9"], '\ufeff"Views", CHANNEL_NAME ,video_title,views'
    ),
    Upload(key(3), [line("no header")], None, uploaded_at=datetime(2024, 1, 5)),
    Upload(key(4), ["a;1;c"], "video_title;views;channel_name"),
    Upload(
        key(21),
        [
            "a,1,c,2,3,4,2.5,Music,2024-01-05,x,y,z,w",
            "b,1,c,2,3,n/a,2.5,,2024-02-30,,,,",
        ],
        HEADER.replace("likes", "likes,comment_count")
        + ",first_aired,,fields,Bad Name,select",
    ),
    Upload(
        "_20240130.csv", [line("fallback") + ",x,1"], f"{HEADER},partition_date,file_id"
    ),
    Upload("sns_advertisement_20240230.csv", [line("no such day")]),
    Upload("old/sns_advertisement_120240115.csv", MALFORMED_LINES[::-1]),
    Upload("notes.txt", [line("undated")]),
    Upload(key(15), MALFORMED_LINES, bucket="ads-test-raw"),
    Upload(key(15), [line("first tie")], bucket="ads-LATEST-raw"),
    Upload(key(15), [line("second tie")], bucket="ads-LATEST-raw"),
    Upload("_00010101.csv", [line("first day")], bucket="ancient"),
    Upload("_99991231.csv", [line("last day")], bucket="distant"),
    Upload(
        key(31),
        [
            line("new") + ",3,JP",
            line("new") + ",3,JP",
            line("coded") + ",,81",
            "short,5",
            " ",
        ],
        f"{HEADER},comment_count,region_code",
        bucket="ads-latest-raw",
    ),
]

LISTINGS = [
    *[Listing()] * 3,
    Listing(views=12, likes=None, processed_at="2024-01-10T06:00:00.5"),
    Listing(day=jan(2), views=9, subscribers=200, category=None),
    Listing(day=jan(15), views=-1, subscribers=100, processed_at="2024-01-15T06:00:00"),
    Listing(day=None, category=None),
    Listing("plain", 500, likes=40, day=jan(15)),
    Listing("plain", 700, likes=-1, day=jan(15)),
    Listing("old", 30, "d", 7, 2, NAN, "music", jan(1)),
    Listing("newer", 2**40, "d", 7, 2**33, NAN, "Music ", jan(2)),
    Listing("newest", 0, "d", 8, 0, NAN, "", jan(3)),
    Listing("old", 45, "D", 9, 3, NAN, None, date(2023, 12, 31)),
    Listing("zero", 60, "D", -1, 4, -0.0, "null", jan(3)),
    Listing("zero", 61, "", 5000, 5, 0.0, "null", jan(3)),
    Listing(EMOJI, 2**40, minutes=INFINITY, day=jan(9)),
    Listing(HIGH_BMP_CHAR, 2**40, minutes=1e-300, day=jan(9)),
    Listing(' a, "b"\\\r\n\tc\r', None, day=jan(9)),
    Listing("", day=jan(9)),
    Listing(None, day=jan(9)),
    Listing("x" * 20_000, channel=None, day=jan(9)),
    *[Listing(*[None] * 8)] * 2,
]

VER_DATES = [
    "20231020",
    "20231020",
    "20240101",
    "00010101",
    "00000101",
    "20230229",
    "",
    None,
]
VER_DATES += [" 20231020", "20231020\n", "2023-10-20", "２０２３１０２０"]
LEGACY_ROWS = [
    ("a", 1, "c", 2, 3, 25, None, None, "jr_1", ver_date) for ver_date in VER_DATES
]

COLUMNS_WITHOUT_LIKES = [
    None,
    "Likes",
    *(name for name in FEED_COLUMNS if name != "likes"),
]
RUNS = [
    (9, "20240101", datetime(2023, 12, 1), "SUCCEEDED", FEED_COLUMNS),
    (1, "20240102", datetime(2023, 12, 6, 18), "SUCCEEDED", COLUMNS_WITHOUT_LIKES),
    (2, "20240101", datetime(2023, 12, 10, 12), "SUCCEEDED", FEED_COLUMNS),
    (3, "20240101", datetime(2023, 12, 10, 12), "SUCCEEDED", FEED_COLUMNS),
    (4, "20240101", datetime(2023, 12, 11), "FAILED", []),
    (5, "20240230", datetime(2023, 12, 12), "SUCCEEDED", []),
    (6, "20240103", datetime(2023, 12, 14), "SUCCEEDED", FEED_COLUMNS),
    (7, "20240101", datetime(2023, 12, 17), "SUCCEEDED", FEED_COLUMNS[:-1]),
    (8, None, datetime(2023, 12, 18), "RUNNING", FEED_COLUMNS),
]
RUNS_WITH_ROWS = (9, 1, 3, 4, 5, 6, 7, 8, 404)
LOAD_ROWS = [
    (run_id, *row[:7])
    for run_id in RUNS_WITH_ROWS
    for row in LISTINGS[run_id % 2 :: run_id % 3 + 1]
]

PAYLOADS = [
    storage_event(
        ("ads-raw", key(15)), ("ads-raw", key(15)), ("ads-raw", "in/20240101/")
    ),
    storage_event(("ads-LaTeSt", f"a/b%2F{key(15)}")),
    storage_event(("ads-raw", "x_20240230.csv")),
    storage_event(("ads-raw", "120240101.csv"), ("ads-test-raw", key(3))),
    storage_event(("ads-raw", "20240101.CSV"), ("", "20240101.csv\n")),
    storage_event((7, key(2)), ("ads-raw", None), ("ads-raw", key(15))),
    '{"Records": [3, null, {"s3": []}]}',
    '{"Records": []}',
    ' {"source": "scheduler"}',
    '{"Records": null}',
    '{"Records": {}}',
    '{"Records": [{"s3":',
    "{} and more",
    "[]",
    "null",
    "",
    None,
]
EVENTS = [
    (event_id, datetime(2024, 1, 15, 5 + event_id % 3), payload)
    for event_id, payload in enumerate(PAYLOADS)
]

STEPS = [
    (1, 5, "add", "likes", "DoubleType", "video_title"),
    (1, -2, "delete", "likes", None, None),
    (2, 1, "delete", "views", None, None),
    (2, 2, "add", "processed_at", "StringType", None),
    (3, 1, "add", "from", "DateType", None),
    (4, 1, "add", "score", "LongType", "from"),
    (5, 1, "add", "name\n", "LongType", None),
    (6, 1, "add", "price", "Decimal", None),
    (7, 1, "rename", "views", None, None),
    (8, 1, "delete", None, None, None),
    *[
        (9, step, "delete", name, None, None)
        for step, name in enumerate(FEED_COLUMNS[5:])
    ],
]

CHECK_ROWS = [
    ("plain", "10", "c", "100", "1", "2.50", "Music", "yyyy-mm-dd", "<any>"),
    ("plain", "11", "c", "100", "1", "2.5", "Music", "2024-01-15", None),
    ("null", "10", "c", "100", "1", "2.5", "Music", "2024-1-15", "<any>"),
    ("short", "5", "", "n/a", "", "", None, "yyyy-mm-dd", "<any>"),
    (None,) * 9,
]


def write_edge_case_tables(folder):
    append_uploads(folder, UPLOADS)
    append_to_dataset(folder, "feed_lines", [(404, 2, line("of no file"))])
    append_to_dataset(folder, "video_stats", LISTINGS)
    append_to_dataset(folder, "legacy_videos", LEGACY_ROWS)
    append_to_dataset(folder, "job_runs", RUNS)
    append_to_dataset(folder, "load_rows", LOAD_ROWS)
    append_to_dataset(folder, "trigger_events", EVENTS + EVENTS[:3])
    append_to_dataset(folder, "schema_changes", STEPS)
    append_to_dataset(folder, "check_rows", CHECK_ROWS)
