"""Motion scoring against frame-by-frame models of the games' own logic."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from starmart.operators import motion
from tests.conftest import rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HAND = "array<array<struct<x:double,y:double,z:double>>>"


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def _lm(x, y, z=0.0):
    return (float(x), float(y), float(z))


def test_palm_pointer_and_carry(spark):
    hand = [_lm(0.5, 0.5)] * 21
    hand[0] = _lm(0 / 1742, 0 / 980)
    hand[5] = _lm(30.5 / 1742, 0.2 / 980)
    hand[17] = _lm(0.3 / 1742, 40.6 / 980)
    frames = spark.createDataFrame(
        [(1, 1, at(0), "bubble", None, [hand]), (1, 2, at(100), "bubble", None, []),
         (1, 3, at(200), "bubble", None, None), (2, 1, at(0), "bubble", "palm", None),
         (3, 1, at(0), "button", None, None), (3, 2, at(100), "button", "thumb", [hand])],
        f"session_id bigint, frame_no bigint, ts timestamp, game string, mode string, hands {HAND}")
    got = rows(motion.hand_pointer_track(frames), "session_id", "frame_no", "px", "py", "tested")
    assert got == [(1, 1, 10, 10, True), (1, 2, 10, 10, True), (1, 3, 10, 10, True),
                   (2, 1, 300, 300, True), (3, 1, None, None, False),
                   (3, 2, 871, 490, True)]


def _feature(session, frame, phase, zone="floor", ankle=500.0):
    elbows, shoulders = {"up": (170, 90), "down": (100, 170), "neither": (170, 170),
                         "nan": (None, None)}[phase]
    return (session, frame, at(frame * 100), 0, zone, float(elbows) if elbows else None,
            float(elbows) if elbows else None, float(shoulders) if shoulders else None,
            float(shoulders) if shoulders else None, 100.0, ankle)


FEATURES = ("session_id bigint, frame_no bigint, ts timestamp, zone_id int, zone_kind string, "
            "right_elbow double, left_elbow double, right_shoulder double, left_shoulder double, "
            "shoulder_distance double, ankle_distance double")


def pushup_model(phases):
    stage, count = None, 0
    for p in phases:
        if p == "up":
            stage = "up"
        if stage == "up" and p == "down":
            stage = "down"
            count += 1
    return count


def test_pushups_match_the_game_logic(spark):
    rng = random.Random(7)
    sessions = {s: [rng.choice(["up", "down", "neither", "nan"]) for _ in range(rng.randint(1, 40))]
                for s in range(60)}
    sessions[999] = ["down", "up", "neither", "down", "down", "up", "down"]
    data = [_feature(s, f * 3 + 1, p) for s, ps in sessions.items() for f, p in enumerate(ps)]
    events = motion.pushup_reps(spark.createDataFrame(data, FEATURES))
    got = {r["session_id"]: r["n"] for r in events.groupBy("session_id").count()
           .withColumnRenamed("count", "n").collect()}
    for s, ps in sessions.items():
        assert got.get(s, 0) == pushup_model(ps), s
    assert got[999] == 2


def test_jumps_score_every_near_frame(spark):
    data = [_feature(1, 1, "neither", "jump", 249.0), _feature(1, 2, "neither", "jump", 250.0),
            _feature(1, 3, "neither", "jump", 100.0), _feature(1, 4, "neither", "floor", 10.0)]
    assert motion.jump_hits(spark.createDataFrame(data, FEATURES)).count() == 2


def button_model(touches):
    counter, points = 0, []
    for t in touches:
        if t:
            counter = 1
        scored = False
        if counter:
            counter += 1
            if counter == 3:
                counter, scored = 0, True
        points.append(scored)
    return points


def _pointer_rows(frames):
    return [(s, f, at(f * 100), "button", 0, 0, tested) for s, f, tested in frames]


POINTERS = ("session_id bigint, frame_no bigint, ts timestamp, game string, px bigint, "
            "py bigint, tested boolean")
TARGETS = "session_id bigint, frame_no bigint, target_id int, x int, y int"


def test_buttons_match_the_game_counter(spark):
    rng = random.Random(11)
    cases = {s: [(rng.random() < 0.5, rng.random() < 0.85) for _ in range(rng.randint(1, 30))]
             for s in range(50)}
    cases[999] = [(True, True), (True, True), (False, True), (False, True), (True, True)]
    pointers, targets = [], []
    for s, seq in cases.items():
        for f, (touch, tested) in enumerate(seq):
            pointers.append((s, f, tested))
            targets.append((s, f, 1, 0 if touch else 500, 0))
    events = motion.button_hits(spark.createDataFrame(_pointer_rows(pointers), POINTERS),
                                spark.createDataFrame(targets, TARGETS))
    got = {}
    for r in events.collect():
        got.setdefault(r["session_id"], []).append((r["frame_no"], r["points"]))
    for s, seq in cases.items():
        tested = [(f, t) for f, (t, ok) in enumerate(seq) if ok]
        expect = [(f, 2) for (f, _), hit in zip(tested, button_model([t for _, t in tested])) if hit]
        assert sorted(got.get(s, [])) == expect, s
    assert got[999] == [(2, 2)]


def bubble_model(touches):
    hit, points = 0, []
    for t in touches:
        scored = False
        if t and hit == 0:
            hit, scored = 1, True
        elif t and hit == 1:
            hit = 0
        points.append(scored)
    return points


def test_bubbles_score_odd_touches(spark):
    rng = random.Random(5)
    cases = {s: [rng.random() < 0.5 for _ in range(rng.randint(1, 30))] for s in range(50)}
    cases[999] = [True, True, True]
    pointers = [(s, f, True) for s, seq in cases.items() for f in range(len(seq))]
    targets = [(s, f, 3, 0 if t else 49 if f % 2 else 50, 0)
               for s, seq in cases.items() for f, t in enumerate(seq)]
    events = motion.bubble_hits(spark.createDataFrame(_pointer_rows(pointers), POINTERS),
                                spark.createDataFrame(targets, TARGETS))
    got = {}
    for r in events.collect():
        got[r["session_id"]] = got.get(r["session_id"], 0) + r["points"]
    for s, seq in cases.items():
        touches = [t or (f % 2 == 1) for f, t in enumerate(seq)]
        assert got.get(s, 0) == sum(bubble_model(touches)), s
    assert got[999] == 2


def test_round_window_includes_one_extra_tick(spark):
    rounds = spark.createDataFrame([(1, 5, 7, "button", False, T0), (2, 6, 8, "bubble", True, T0)],
                                   "round_id bigint, session_id bigint, user_id bigint, "
                                   "game string, two_player boolean, started_at timestamp")
    events = spark.createDataFrame([(5, 1, at(20_500), 2), (5, 2, at(21_000), 1),
                                    (6, 1, at(60_900), 1), (9, 1, at(1), 5)],
                                   "session_id bigint, frame_no bigint, ts timestamp, points int")
    got = rows(motion.round_scores(rounds, events), "round_id", "point")
    assert got == [(1, 2), (2, 1)]


def _exploded(spark, rows, columns):
    """Rows that Spark takes for a small table, as they stem from one, but that are many."""
    return spark.range(10).select(F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("n"),
                                  "id").selectExpr(*columns)


@pytest.mark.parametrize("hits", [motion.bubble_hits, motion.button_hits])
def test_targets_of_every_frame_are_never_sent_to_every_task(spark, hits, monkeypatch):
    joined = []
    with_targets = motion._with_targets

    def kept(*args):
        joined.append(with_targets(*args))
        return joined[-1]

    monkeypatch.setattr(motion, "_with_targets", kept)
    pointers = _exploded(spark, 50, ["id session_id", "cast(n as bigint) frame_no",
                                     "timestamp_seconds(n) ts", "n px", "n py", "true tested"])
    targets = _exploded(spark, 50, ["id session_id", "cast(n as bigint) frame_no",
                                    "1 target_id", "if(n % 4 < 2, n, 900) x", "n y"])
    # Touched on frames 0, 1, 4, 5, ..., 48, 49: every other touch of a bubble scores, and a
    # button scores after each touch but the last.
    expected = 130 if hits is motion.bubble_hits else 120
    assert hits(pointers, targets).count() == expected
    assert "Broadcast" not in joined[0]._jdf.queryExecution().executedPlan().toString()


def test_rounds_of_every_session_are_never_sent_to_every_task(spark):
    rounds = _exploded(spark, 3, ["id * 3 + n round_id", "id session_id", "id user_id",
                                  "'button' game", "false two_player",
                                  "timestamp_seconds(n * 100) started_at"])
    events = _exploded(spark, 300, ["id session_id", "timestamp_seconds(n) ts", "1 points"])
    windows = motion.round_windows(rounds)
    joined = motion._in_window(events, windows, "inner")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {r["point"] for r in motion.round_scores(rounds, events).collect()} == {21}
