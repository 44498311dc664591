"""Small worked cases, one behaviour each, on a made-up sailing club's logs that the tests write.

Records are listed in the order in which they arrive, ten seconds apart unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt

import pytest

from logtide.plans import aggregates, producers, tables, transforms
from logtide.sources.logs import EAST, SCHEMAS


def clock(text: str) -> dt.datetime:
    """A time on the day of the club's regatta."""
    return dt.datetime.fromisoformat(f"2019-07-20 {text}")


def member(number: int, name: str, **fields) -> dict:
    first, last = name.split(" ")
    return {"id": number, "first_name": first, "last_name": last, "nationality": None, "birth_date": dt.datetime(1988, 10, 3), "biography": None} | fields


@pytest.fixture
def store(spark, tmp_path):
    """Writes log tables from lists of records and returns their folder; what isn't given is filled in."""

    def write(**logs: list[dict]) -> str:
        for name, schema in SCHEMAS.items():
            rows, ends = [], {}
            for i, record in enumerate(logs.get(name, [])):
                place = record.get("topic", EAST), record.get("partition", 0)
                ends[place] = ends.get(place, -1) + 1
                arrived = record.get("received_at", clock("08:00") + dt.timedelta(seconds=10 * i))
                full = {"topic": place[0], "partition": place[1], "offset": ends[place], "timestamp": arrived, "headers": []} | record | {"received_at": arrived}
                rows.append(tuple(full.get(f.name) for f in schema.fields))
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def in_order(df, *columns):
    return [tuple(r[c] for c in columns) for r in sorted(df.collect(), key=lambda r: r["offset"])]


def test_filter_wants_both_initials(spark, store):
    crew = ["Hilde Sund", "Hilde Moor", "Ruben Sund", "hilde Sund"]
    folder = store(user_log=[{"value": member(i, name)} for i, name in enumerate(crew)])
    assert [r["id"] for r in transforms.filter_users(spark, folder).collect()] == [0]


def test_names_are_keyed_split_and_branched(spark, store):
    folder = store(user_log=[{"key": k, "value": member(i, n)} for i, (k, n) in enumerate([("x", "Runa Falk"), ("y", "Timo Berg"), ("z", "Ove Sand")])])
    assert in_order(transforms.uppercase_names_rekeyed(spark, folder), "key", "first_name") == [("FALK", "RUNA"), ("BERG", "TIMO"), ("SAND", "OVE")]
    assert in_order(transforms.rekey_by_last_name(spark, folder), "key") == [("Falk",), ("Berg",), ("Sand",)]
    halves = transforms.split_names_rekeyed(spark, folder).filter("offset = 1").collect()
    assert {(r["position"], r["key"], r["name"]) for r in halves} == {(0, "TIMO", "Timo"), (1, "BERG", "Berg")}
    assert in_order(transforms.branch_users(spark, folder), "branch") == [("B",), ("default",), ("A",)]


def test_changelogs_tell_the_state_after_each_record(spark, store):
    born = [("ES", 1971), ("ES", 1969), ("DE", 2001), ("ES", 1990), ("DE", 1999)]
    log = [{"value": member(i, "Ida Lind", nationality=n, birth_date=dt.datetime(year, 6, 15))} for i, (n, year) in enumerate(born)]
    folder = store(user_log=log)
    assert in_order(aggregates.nationality_count_changelog(spark, folder), "nationality", "user_count") == [("ES", 1), ("ES", 2), ("DE", 1), ("ES", 3), ("DE", 2)]
    assert in_order(aggregates.oldest_user_changelog(spark, folder), "oldest_id") == [(0,), (1,), (2,), (1,), (4,)]


def test_of_two_born_on_one_day_the_first_to_arrive_is_the_oldest(spark, store):
    day = [member(5, "Per Aas", nationality="IT", birth_date=dt.datetime(1960, 2, 29, 17)), member(3, "Liv Aas", nationality="IT", birth_date=dt.datetime(1960, 2, 29, 4))]
    out = aggregates.oldest_user_by_nationality(spark, store(user_log=[{"value": v} for v in day])).collect()
    assert [r["id"] for r in out] == [5]


def test_average_age_drops_the_fraction(spark, store):
    births = [dt.datetime(1996, 5, 1), dt.datetime(1996, 5, 2), dt.datetime(1985, 1, 1)]
    folder = store(user_log=[{"value": member(i, "Jon Dahl", nationality="GB", birth_date=b)} for i, b in enumerate(births)])
    out = aggregates.average_age_by_nationality(spark, folder, as_of=dt.date(2020, 5, 1)).collect()
    assert [(r["user_count"], r["age_sum"], r["average_age"]) for r in out] == [(3, 24 + 23 + 35, 27)]


def test_lists_keep_repeats_in_arrival_order(spark, store):
    crew = ["Tor Vik", "Eva Vik", "Eva Vik", "Tor Vik", "Ada Vik"]
    out = aggregates.users_by_last_name(spark, store(user_log=[{"value": member(i, n)} for i, n in enumerate(crew)])).collect()
    assert [[u["first_name"] for u in r["users"]] for r in out] == [["Tor", "Eva", "Eva", "Tor", "Ada"]]


def _seen_at(*times: str) -> list[dict]:
    """A record for each time, arriving in this order, with the time's place as id."""
    return [{"value": member(i, "Kim Holt"), "timestamp": clock(t)} for i, t in enumerate(times)]


def _members_by_start(df) -> dict[str, list[int]]:
    return {r["window_start"].strftime("%H:%M:%S.%f")[:-3]: [u["id"] for u in r["users"]] for r in df.collect()}


def _purchase(number: int, buyer: int) -> dict:
    return {"key": str(number), "topic": "orders", "value": {"id": number, "items": ["rope", "winch"], "total_amount": 58.5, "customer_id": buyer}}


def test_orders_that_abort_reach_neither_topic(spark, store):
    out = producers.atomic_publish_orders(spark, store(order_log=[_purchase(n, 1) for n in (9, 10, 11)])).collect()
    assert {(r["out_topic"], r["order_id"]) for r in out} == {(t, n) for t in ("orders-accepted", "orders-audit") for n in (10, 11)}


def test_the_last_arrival_is_the_latest_value_however_old_its_timestamp(spark, store):
    log = [{"key": "8", "value": member(8, f"{name} Ness"), "timestamp": clock(t)} for name, t in [("Una", "18:00"), ("Uma", "17:00")]]
    out = tables.latest_user_with_timestamp(spark, store(user_log=log)).collect()
    assert [(r["first_name"], r["value_timestamp"]) for r in out] == [("Uma", clock("17:00"))]


def test_records_without_a_key_also_end_the_retained_history(spark, store):
    log = [{"key": k, "value": member(i, "Leif Bru"), "timestamp": clock(t)} for i, (k, t) in enumerate([("4", "15:00"), ("4", "15:06"), (None, "15:12")])]
    out = tables.user_history_window(spark, store(user_log=log)).collect()
    assert [r["window_start"] for r in out] == [clock("15:06")]
