"""Bulk sign-ups and room joins against one-request-at-a-time models.

Random batches are packed into one DataFrame: each case uses its own keys, so
cases cannot interact and one Spark job checks them all. Addresses, names and
passwords are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators import accounts, rooms
from starmart.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _players(spark, data):
    return spark.createDataFrame([(i, u, n, None, T0, T0) for i, u, n in data],
                                 SOURCE_SCHEMAS["players"])


def register_model(existing, requests):
    emails, names = {u for u, _ in existing}, {n for _, n in existing}
    out = {}
    for seq, u, n, pw in sorted(requests):
        if not u or not n or not pw:
            out[seq] = "missing_fields"
            continue
        e, m = u in emails, n in names
        if e and m:
            out[seq] = "email_and_name_taken"
        elif e:
            out[seq] = "email_taken"
        elif m:
            out[seq] = "name_taken"
        else:
            out[seq] = "accepted"
            emails.add(u)
            names.add(n)
    return out


def test_in_batch_conflicts_follow_arrival_order(spark):
    reqs = spark.createDataFrame([(1, "a@example.com", "x", "pass"), (2, "a@example.com", "y", "pass"),
                                  (3, "b@example.com", "y", "pass")],
                                 "seq bigint, username string, player_name string, password string")
    statuses, new = accounts.account_register(_players(spark, [(1, "z@example.com", "z")]), reqs)
    got = {r["seq"]: r["status"] for r in statuses.collect()}
    assert got == {1: "accepted", 2: "email_taken", 3: "accepted"}
    assert new.count() == 2
    assert new.agg({"id": "min"}).first()[0] > 1


case = st.tuples(
    st.lists(st.tuples(st.sampled_from("ab"), st.sampled_from("xy")), max_size=2),
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", "", None]),
                       st.sampled_from(["x", "y", "z", ""]),
                       st.sampled_from(["pw12", "", None])), min_size=1, max_size=7))


@settings(max_examples=3, deadline=None)
@given(st.lists(case, min_size=20, max_size=30))
def test_register_matches_sequential_model(spark, cases):
    existing, requests = [], []
    pid = 0
    for c, (players, reqs) in enumerate(cases):
        pre = f"c{c}-"
        for u, n in dict.fromkeys(players):
            pid += 1
            existing.append((pid, pre + u, pre + n))
        requests += [(c * 100 + i, (pre + u) if u else u, (pre + n) if n else n, pw)
                     for i, (u, n, pw) in enumerate(reqs)]
    # Each case's existing accounts must themselves be unique on both keys.
    seen_u, seen_n, clean = set(), set(), []
    for i, u, n in existing:
        if u not in seen_u and n not in seen_n:
            clean.append((i, u, n))
            seen_u.add(u)
            seen_n.add(n)
    expected = {}
    for c, (players, reqs) in enumerate(cases):
        pre = f"c{c}-"
        ex = [(u, n) for _, u, n in clean if u.startswith(pre)]
        batch = [r for r in requests if r[0] // 100 == c]
        expected.update(register_model(ex, batch))
    reqs_df = spark.createDataFrame(
        requests, "seq bigint, username string, player_name string, password string")
    statuses, _ = accounts.account_register(_players(spark, clean or [(0, "-", "-")]), reqs_df)
    assert {r["seq"]: r["status"] for r in statuses.collect()} == expected


def test_validate_email_pattern(spark):
    reqs = spark.createDataFrame(
        [(1, "kim_9.x-y@mail.example.com", "n", "abcd"), (2, "kim@example.c", "n", "abc"),
         (3, "kim@example.com\n", "", None), (4, "kim@@example.com", None, "abcdef"),
         (5, "kim@example.museum", "n", "abcd")],
        "seq bigint, username string, player_name string, password string")
    got = {r["seq"]: (r["email_ok"], r["name_ok"], r["password_ok"])
           for r in accounts.account_validate(reqs).collect()}
    assert got == {1: (True, True, True), 2: (False, True, False), 3: (False, False, False),
                   4: (False, False, True), 5: (True, True, True)}


def test_lookup_is_exact(spark):
    pl = _players(spark, [(1, "kira@example.com", "Kira"), (2, "lee@example.com", "Lee")])
    keys = spark.createDataFrame([("Kira@example.com",), ("kira@example.com",),
                                  ("kira@example.com",), (None,)], "key string")
    assert [r["id"] for r in accounts.account_lookup(pl, keys).collect()] == [1]
    ids = spark.createDataFrame([("2",), ("x",)], "key string")
    assert [r["id"] for r in accounts.account_lookup(pl, ids, by="id").collect()] == [2]


def join_model(room_list, players, requests):
    seated = {h: j for h, j in room_list}
    guests = {j for j in seated.values() if j is not None}
    out = {}
    for seq, user, target in sorted(requests):
        if target is None or not target.lstrip("-").isdigit() or int(target) not in players:
            out[seq] = "unknown_host"
        elif str(user) == target:
            out[seq] = "self_join"
        elif target not in seated:
            out[seq] = "no_room"
        elif seated[target] is not None:
            out[seq] = "room_full"
        elif str(user) in guests:
            out[seq] = "already_guest"
        else:
            out[seq] = "joined"
            seated[target] = str(user)
            guests.add(str(user))
    return out


def test_two_guests_one_room_and_self_join(spark):
    pl = _players(spark, [(1, "a@example.com", "A"), (2, "b@example.com", "B"),
                          (3, "c@example.com", "C")])
    room_df = spark.createDataFrame([(1, "1", None)], "id bigint, host_id string, join_id string")
    reqs = spark.createDataFrame([(1, 2, "1"), (2, 3, "1"), (3, 1, "1"), (4, 3, "99")],
                                 "seq bigint, user_id bigint, target_host_id string")
    statuses, after = rooms.room_join(room_df, reqs, pl)
    got = {r["seq"]: (r["status"], r["host_name"]) for r in statuses.collect()}
    assert got == {1: ("joined", "A"), 2: ("room_full", "A"), 3: ("self_join", "A"),
                   4: ("unknown_host", None)}
    assert [tuple(r) for r in after.collect()] == [(1, "1", "2")]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(
    st.lists(st.tuples(st.integers(1, 4), st.sampled_from([None, 1, 2, 3, 4, 5])), max_size=3),
    st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["1", "2", "3", "4", "9", "x"])),
             min_size=1, max_size=6)), min_size=20, max_size=30))
def test_join_matches_sequential_model(spark, cases):
    players, room_rows, requests, expected = [], [], [], {}
    for c, (rooms_spec, reqs) in enumerate(cases):
        base = (c + 1) * 1000
        ids = {base + k for k in range(1, 6)}
        players += [(i, f"{i}@example.com", f"p{i}") for i in sorted(ids)]
        hosts, used = {}, set()
        for h, g in rooms_spec:
            host = str(base + h)
            guest = None if g is None else str(base + g)
            if host in hosts or (guest is not None and (guest in used or guest == host)):
                continue
            hosts[host] = guest
            if guest is not None:
                used.add(guest)
        case_rooms = list(hosts.items())
        room_rows += [(int(h), h, j) for h, j in case_rooms]
        batch = [(base + i, base + u, str(base + int(t)) if t.isdigit() else t)
                 for i, (u, t) in enumerate(reqs)]
        requests += batch
        expected.update(join_model(case_rooms, ids, batch))
    statuses, _ = rooms.room_join(
        spark.createDataFrame(room_rows or [(0, "0", None)], "id bigint, host_id string, join_id string"),
        spark.createDataFrame(requests, "seq bigint, user_id bigint, target_host_id string"),
        _players(spark, players))
    assert {r["seq"]: r["status"] for r in statuses.collect()} == expected


def test_open_and_close(spark):
    room_df = spark.createDataFrame([(1, "1", "2"), (3, "3", None), (4, "4", "5")],
                                    "id bigint, host_id string, join_id string")
    reqs = spark.createDataFrame([(1, 1), (2, 6), (3, 6), (4, 2)], "seq bigint, user_id bigint")
    opened = sorted(r["host_id"] for r in rooms.room_open(room_df, reqs).collect())
    # 1 already hosts; 6 asks twice; being a guest (2) is no bar.
    assert opened == ["1", "2", "3", "4", "6"]
    users = spark.createDataFrame([(2,), (4,)], "user_id bigint")
    left = sorted(r["host_id"] for r in rooms.room_close(room_df, users).collect())
    assert left == ["3"]
