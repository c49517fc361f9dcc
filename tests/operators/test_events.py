from datetime import datetime

from driftload.operators.events import (
    dispatch_events,
    find_late_arrivals,
    parse_object_notifications,
    find_missed_triggers,
)
from tests.feed import make_dataset, jan, key, storage_event, values


def at(hour, second=0):
    return datetime(2024, 1, 9, hour, 0, second)


def test_dispatch_maps_payloads_to_status_environment_and_batch_date(spark):
    rejected = (500, None, None)
    expected = {
        storage_event(("latest", key(1)), ("ads-raw", key(2))): (
            200,
            "test",
            "20240101",
        ),
        storage_event(("ads-raw", "test/99999999.csv")): (
            200,
            "production",
            "99999999",
        ),
        storage_event(("ads-raw", "notes.txt")): (200, "production", "20240109"),
        '{"Records": []}': (200, "production", "20240109"),
        storage_event(("ads-raw", 5), ("ads-raw", key(2))): rejected,
        '{"Records": null}': rejected,
        '{"Records": [': rejected,
        "{} {}": rejected,
        '{},"x":1': rejected,
        '{}},{"a":{}': rejected,
        "{},{}": rejected,
        "{},1]": rejected,
        '{"a":1,"a":2}': (200, "production", "20240109"),
        storage_event(("b", key(3))).replace("{", '{"a":1,"a":2,'): (
            200,
            "production",
            "20240103",
        ),
        "[]": rejected,
        None: rejected,
    }
    events = [(event_id, at(6), payload) for event_id, payload in enumerate(expected)]
    dispatched = values(
        dispatch_events(make_dataset(spark, "trigger_events", events * 2))
    )
    assert [row[1:4] for row in dispatched] == list(expected.values())


def test_parses_notifications_only_from_valid_json(spark):
    valid_json = storage_event(("b", key(3)))
    payloads = [
        valid_json + ',"x":1',
        valid_json + "]",
        valid_json.replace("{", '{"a":1,"a":2,'),
    ]
    events_df = make_dataset(
        spark, "trigger_events", [(i, at(6), text) for i, text in enumerate(payloads)]
    )
    assert values(parse_object_notifications(events_df), "event_id") == [2]


def test_late_arrivals_use_first_notification_and_ignore_duplicate_events(spark):
    on_time_payload = storage_event(("b", key(9)))
    late_event = (3, at(6, second=1), storage_event(("b", f"in/{key(9)}")))
    events = [
        (1, at(7), on_time_payload),
        (2, at(6), on_time_payload),
        late_event,
        late_event,
    ]
    report_df = find_late_arrivals(make_dataset(spark, "trigger_events", events))
    assert values(report_df) == [("b", jan(9), 2, 1, 1, at(6), at(6, second=1))]


def test_missed_trigger_stays_pending_until_its_date_is_requested(spark):
    def make_event(hour, *days):
        return hour, at(hour), storage_event(*[("ads-raw", key(day)) for day in days])

    events_df = make_dataset(
        spark,
        "trigger_events",
        [make_event(1, 2), make_event(2, 1, 1, 2, 3, 4), make_event(3, 3)],
    )
    pending = values(find_missed_triggers(events_df), "ver_date", "last_requested_at")
    assert pending == [("20240102", at(1)), ("20240104", None)]
