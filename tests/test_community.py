"""Visits and the event calendar on hand-written rows, and the conditions of JDBC reads."""

from __future__ import annotations

import datetime as dt

from starmart.operators import community
from starmart.schemas import SOURCE_SCHEMAS
from starmart.sources.jdbc import jdbc_sources, time_ranges

UTC = dt.timezone.utc


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_visits_cross_midnight_and_end_after_half_an_hour(spark):
    views = [(1, 5, at(1, 23, 40)), (1, 5, at(1, 23, 40)), (2, 5, at(2, 0, 30)), (2, 5, at(2, 1, 1)),
             (1, None, at(1, 1)), (1, 5, None), (3, 6, at(1, 9))]
    posts = [(7, 5, at(2, 0, 10)), (7, 5, at(4, 8))]
    orders = [(1, 5, at(2, 0, 35))]
    frame = lambda rows, table: spark.createDataFrame(rows, SOURCE_SCHEMAS[table])
    found = community.browsing_visits(frame(views, "product_views"), frame(posts, "post_views"),
                                      frame(orders, "order_history"))
    naive = lambda t: t.astimezone(UTC).replace(tzinfo=None)
    assert {(r[0], naive(r[1]), naive(r[2]), *r[3:]) for r in found.collect()} == {
        (u, naive(a), naive(b), *n) for u, a, b, *n in [
            # Ten past twelve comes exactly half an hour after twenty to.
            (5, at(1, 23, 40), at(2, 1, 1), 4, 1, 1), (5, at(4, 8), at(4, 8), 0, 1, 0),
            (6, at(1, 9), at(1, 9), 1, 0, 0)]}


def test_calendar_reads_what_people_write(spark):
    texts = [("2024-03-05", "18:00", 18 * 60), (" 05/03/2024 ", "6:30 pm", 18 * 60 + 30),
             ("05/03/2024", "12:30AM", 30), ("05/03/2024", "12:05 pm", 725),
             ("2024-03-05", "0:00 am", None), ("2024-03-05", "24:00", None),
             ("2024-03-05", "7:5", None), ("2024-03-05", "TBC", None), ("2024-03-05", None, None)]
    lost = ["2024-02-30", "5/3/2024", "", None, "31/02/2024"]
    posts = [(i, 1, "t", day, time, "hall", "d", True, at(1, 1))
             for i, (day, time, _) in enumerate(texts)]
    posts += [(100 + i, 1, "t", day, "18:00", "hall", "d", True, at(1, 1)) for i, day in enumerate(lost)]
    posts += [(200, 1, "t", "2024-03-05", "18:00", "hall", "d", False, at(1, 1))]
    views = [(0, 1, at(4, 23, 59)), (0, 1, at(4, 2)), (0, 2, at(5, 0)), (0, None, at(1, 1)),
             (0, 3, None), (0, 4, at(1, 1)), (999, 1, at(1, 1))]
    posts = spark.createDataFrame(posts, SOURCE_SCHEMAS["posts"])
    rows = {r["post_id"]: r for r in community.event_calendar(
        posts, spark.createDataFrame(views, SOURCE_SCHEMAS["post_views"])).selectExpr(
            "*", "unix_seconds(starts_at) AS s").collect()}
    midnight = int(at(5, 0).timestamp())
    assert {i: r["s"] for i, r in rows.items()} == {
        i: None if m is None else midnight + 60 * m for i, (_, _, m) in enumerate(texts)}
    assert all(r["event_day"] == dt.date(2024, 3, 5) for r in rows.values())
    assert {i: r["viewers"] for i, r in rows.items() if r["viewers"]} == {0: 2}
    assert community.unreadable_events(posts).count() == len(lost)


def test_time_ranges_meet_every_row_once(spark):
    parts = time_ranges("t", dt.date(2024, 1, 1), dt.date(2024, 12, 31), 5)
    assert len(parts) == 5
    days = [None, "2020-01-01", "2030-01-01"] + [f"2024-{m:02}-{d:02}" for m in range(1, 13)
                                               for d in (1, 13, 14, 15, 28)]
    frame = spark.createDataFrame([(d,) for d in days], "d string").selectExpr("timestamp(d) AS t")
    assert sum(frame.where(p).count() for p in parts) == len(days)
    assert time_ranges("t", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 5) == ["1 = 1"]


def test_tables_without_a_number_are_read_by_conditions(spark):
    asked = []

    class Reader:
        """Stands in for a database connection, which tests don't have."""
        read = property(lambda self: self)

        def jdbc(self, url, table, predicates, properties):
            asked.append((url, table, predicates, properties))
            return spark.createDataFrame([], SOURCE_SCHEMAS[table])

    parts = time_ranges("view_begin", dt.date(2024, 1, 1), dt.date(2025, 1, 1), 3)
    src = jdbc_sources(Reader(), ["post_views"], {"post_views": parts}, {"url": "u", "user": "me"})
    assert list(src) == ["post_views"]
    assert asked == [("u", "post_views", parts, {"user": "me"})]
