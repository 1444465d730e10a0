"""Scoring the webcam games from recorded landmark frames.

The games apply their rules to one live camera; these jobs apply the same rules
to tables of many recorded sessions (a session is one page load). Target
positions are inputs, recorded per frame. Every frame is scored.

Per-session state (the push-up phase, a button's pending release, a bubble's
toggle, the pointer between hands) is expressed as ordered scans per session,
run block by block (``starmart.functions.sequence``) so a long session is
spread over many tasks.

Rules:

- Pointer: the last hand of a frame wins; thumb tip (4), index tip (8), middle
  knuckle (10), middle tip (12) or the palm incentre, in floored pixels. A frame
  without a hand keeps the previous pointer, which starts unset for the button
  game and at (300, 300) for the bubble game. A frame with no hand list at all
  is skipped by the button game but still tested by the bubble game.
- Push-ups: in a floor zone with the shoulder midpoint within 250 px of the zone
  centre, *up* is both elbows over 160 and both shoulders under 120 degrees,
  *down* the reverse; one point per down that follows an up.
- Jumps: one point for every frame in a jump zone with the ankle midpoint
  within 250 px of the zone centre.
- Buttons: target one is touched within 40 px (2 points), target two within
  70 px (1 point); points come on the first tested frame after a touch ends.
- Bubbles: a touch is within 50 px; each touch toggles the bubble and only the
  odd-numbered touches score, 1 point each.
- Rounds: push-up 60 s, button 20 s, bubble 40 s solo or 60 s with two players;
  the timer stops one tick after zero, so a round spans [start, start + N + 1 s).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import geometry as g
from starmart.functions.sequence import carry_forward, previous_value, running_count

# Landmark of each pointer mode; "palm" is the incentre of landmarks 0, 5 and 17.
MODE_LANDMARK = {"thumb": 4, "index": 8, "boxing": 10, "kungfu": 12}
START_POINTER = {"bubble": (300, 300)}

# The six zones of the push-up game: three floor zones, three jump zones.
ZONES = (
    (0, "floor", 20, 510, 800, 450),
    (1, "floor", 470, 510, 800, 450),
    (2, "floor", 920, 510, 800, 450),
    (3, "jump", 20, 200, 800, 600),
    (4, "jump", 470, 200, 800, 600),
    (5, "jump", 920, 200, 800, 600),
)
NEAR_ZONE = 250
UP_ELBOW, UP_SHOULDER = 160, 120

# Touch radius and points of the two button targets; bubble touch radius.
BUTTON_TARGETS = {1: (40, 2), 2: (70, 1)}
BUBBLE_RADIUS = 50

# Round length in seconds per game; the two-player bubble round is longer.
ROUND_SECONDS = {"pushup": 60, "button": 20, "bubble": 40}
TWO_PLAYER_BUBBLE_SECONDS = 60

EVENT_COLUMNS = ("session_id", "frame_no", "ts", "points")


def zones_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(ZONES), "zone_id int, kind string, x int, y int, "
                                              "width int, height int")


def _has_items(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)) > 0


def _hand_pointer(hand: Column, mode: Column) -> Column:
    pointer = g.palm_centre(hand)
    for name, index in MODE_LANDMARK.items():
        lm = g.point(hand, index)
        own = F.struct(g.pixel_x(lm).cast("bigint").alias("px"),
                       g.pixel_y(lm).cast("bigint").alias("py"))
        pointer = F.when(mode == name, own).otherwise(pointer)
    return pointer


def hand_pointer_track(hand_frames: DataFrame) -> DataFrame:
    """Pointer pixel position for every frame: (session_id, frame_no, ts, game, px, py, tested)."""
    # Without a chosen mode, the button game follows the index tip and the
    # bubble game the palm.
    mode = F.coalesce(F.col("mode"), F.when(F.col("game") == "button", "index")
                      .otherwise("palm"))
    last_hand = F.try_element_at(F.col("hands"), F.lit(-1))
    own = F.when(_has_items(F.col("hands")), _hand_pointer(last_hand, mode))
    # The button game skips a frame without a hand list; the bubble game tests it.
    tested = (F.col("game") == "bubble") | F.col("hands").isNotNull()
    frames = hand_frames.select("session_id", "frame_no", "ts", "game", own.alias("_own"),
                                tested.alias("tested"))
    start = F.when(F.col("game") == "bubble",
                   F.struct(F.lit(START_POINTER["bubble"][0]).cast("bigint").alias("px"),
                            F.lit(START_POINTER["bubble"][1]).cast("bigint").alias("py")))
    tracked = carry_forward(frames, ["session_id"], "frame_no", "_own", "_pointer", initial=start)
    return tracked.select("session_id", "frame_no", "ts", "game",
                          F.col("_pointer.px").alias("px"), F.col("_pointer.py").alias("py"),
                          "tested")


def pose_features(pose_frames: DataFrame, zones: DataFrame) -> DataFrame:
    """Elbow and shoulder angles and zone distances for every frame with a pose."""
    lm = F.col("landmarks")
    frames = pose_frames.filter(F.coalesce(F.size(lm), F.lit(0)) >= 33)
    z = zones.select("zone_id", F.col("kind").alias("zone_kind"),
                     ((2 * F.col("x") + F.col("width")) / 2).alias("_cx"),
                     ((2 * F.col("y") + F.col("height")) / 2).alias("_cy"))

    def p(i: int) -> Column:
        return g.point(lm, i)

    shoulder_x = (p(12).x * g.WIDTH + p(11).x * g.WIDTH) / 2
    shoulder_y = (p(12).y * g.HEIGHT + p(11).y * g.HEIGHT) / 2
    ankle_x = (p(27).x * g.WIDTH + p(28).x * g.WIDTH) / 2
    ankle_y = (p(27).y * g.HEIGHT + p(28).y * g.HEIGHT) / 2
    # The zone list is a fixed handful of rows.
    joined = frames.join(F.broadcast(z), "zone_id", "inner")
    return joined.select(
        "session_id", "frame_no", "ts", "zone_id", "zone_kind",
        g.angle(p(12), p(14), p(16)).alias("right_elbow"),
        g.angle(p(11), p(13), p(15)).alias("left_elbow"),
        g.angle(p(11), p(12), p(14)).alias("right_shoulder"),
        g.angle(p(12), p(11), p(13)).alias("left_shoulder"),
        g.dist2(shoulder_x, shoulder_y, F.col("_cx"), F.col("_cy")).alias("shoulder_distance"),
        g.dist2(ankle_x, ankle_y, F.col("_cx"), F.col("_cy")).alias("ankle_distance"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def pushup_phase() -> Column:
    """'up' or 'down' where a frame's pose is in that position inside a floor zone, else NULL."""
    in_zone = (F.col("zone_kind") == "floor") & (F.col("shoulder_distance") < NEAR_ZONE)
    elbows, shoulders = ("right_elbow", "left_elbow"), ("right_shoulder", "left_shoulder")
    up = in_zone & (F.col(elbows[0]) > UP_ELBOW) & (F.col(elbows[1]) > UP_ELBOW) & \
        (F.col(shoulders[0]) < UP_SHOULDER) & (F.col(shoulders[1]) < UP_SHOULDER)
    down = in_zone & (F.col(elbows[0]) < UP_ELBOW) & (F.col(elbows[1]) < UP_ELBOW) & \
        (F.col(shoulders[0]) > UP_SHOULDER) & (F.col(shoulders[1]) > UP_SHOULDER)
    return F.when(_true(up), "up").when(_true(down), "down")


def reps_of_phases(phases: DataFrame) -> DataFrame:
    """One scoring event per ``phase`` down whose last up-or-down phase before it is up."""
    phases = phases.filter(F.col("phase").isNotNull())
    ordered = previous_value(phases, ["session_id"], "frame_no", "phase", "_before")
    return (ordered.filter((F.col("phase") == "down") & (F.col("_before") == "up"))
            .select("session_id", "frame_no", "ts", F.lit(1).alias("points")))


def pushup_reps(features: DataFrame) -> DataFrame:
    """One scoring event per down position that follows an up position."""
    return reps_of_phases(features.select("session_id", "frame_no", "ts",
                                          pushup_phase().alias("phase")))


def jump_hits(features: DataFrame) -> DataFrame:
    """One scoring event per frame in a jump zone with the ankles near its centre."""
    hit = (F.col("zone_kind") == "jump") & (F.col("ankle_distance") < NEAR_ZONE)
    return features.filter(_true(hit)).select("session_id", "frame_no", "ts",
                                              F.lit(1).alias("points"))


def _touch_distance() -> Column:
    return g.dist2(F.col("px"), F.col("py"), F.col("x"), F.col("y"))


def _with_targets(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Every pointer position with the targets of its frame."""
    # Both sides have rows for every frame, however small the table they were made from:
    # neither may be sent whole to every task.
    return pointers.join(targets.select("session_id", "frame_no", "target_id", "x", "y")
                         .hint("merge"), ["session_id", "frame_no"], "inner")


def button_hits(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Scoring events of the button game: points on the first tested frame after a touch."""
    tested = pointers.filter(F.col("tested")).select("session_id", "frame_no", "ts", "px", "py")
    joined = _with_targets(tested, targets)
    radius = F.lit(None).cast("int")
    points = F.lit(0)
    for target, (r, pts) in BUTTON_TARGETS.items():
        radius = F.when(F.col("target_id") == target, F.lit(r)).otherwise(radius)
        points = F.when(F.col("target_id") == target, F.lit(pts)).otherwise(points)
    touched = joined.select("session_id", "frame_no", "ts", "target_id",
                            _true(_touch_distance() < radius).alias("touch"),
                            points.alias("points"))
    ordered = previous_value(touched, ["session_id", "target_id"], "frame_no", "touch",
                             "_before")
    released = F.coalesce(F.col("_before"), F.lit(False)) & ~F.col("touch")
    return ordered.filter(released).select("session_id", "frame_no", "ts", "target_id",
                                           "points")


def bubble_hits(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Scoring events of the bubble game: each odd-numbered touch of a bubble scores 1."""
    tested = pointers.filter(F.col("tested")).select("session_id", "frame_no", "ts", "px", "py")
    joined = _with_targets(tested, targets)
    touches = joined.filter(_true(_touch_distance() < BUBBLE_RADIUS)).select(
        "session_id", "frame_no", "ts", "target_id")
    counted = running_count(touches, ["session_id", "target_id"], "frame_no", "_touch_no")
    return (counted.filter(F.col("_touch_no") % 2 == 1)
            .select("session_id", "frame_no", "ts", "target_id", F.lit(1).alias("points")))


def round_windows(rounds: DataFrame) -> DataFrame:
    """Rounds with the end of their scoring window: start + length + one tick."""
    seconds = F.lit(None).cast("int")
    for game, n in ROUND_SECONDS.items():
        seconds = F.when(F.col("game") == game, F.lit(n)).otherwise(seconds)
    seconds = F.when((F.col("game") == "bubble") & _true(F.col("two_player")),
                     F.lit(TWO_PLAYER_BUBBLE_SECONDS)).otherwise(seconds)
    end = F.timestamp_micros(F.unix_micros("started_at") + (seconds + 1) * F.lit(1_000_000))
    return rounds.select("round_id", "session_id", "user_id", "game", "two_player",
                         "started_at", end.alias("ends_at"))


def _in_window(rows: DataFrame, windows: DataFrame, how: str) -> DataFrame:
    """Join rows with the rounds they fall in, by session and minute.

    A round is listed under each minute it touches, so a row meets only the rounds of its
    own minute, and a long session is spread over tasks by time.
    """
    minute = lambda ts: F.floor(F.unix_micros(ts) / 60_000_000)
    w = windows.select(F.col("session_id").alias("_s"), "round_id", "started_at", "ends_at",
                       F.explode(F.sequence(minute("started_at"), minute("ends_at"))).alias("_m"))
    cond = ((rows.session_id == w._s) & (minute(rows.ts) == w._m)
            & (rows.ts >= w.started_at) & (rows.ts < w.ends_at))
    return rows.join(w.hint("merge"), cond, how)


def in_rounds(frames: DataFrame, rounds: DataFrame) -> DataFrame:
    """The frames recorded while one of the session's rounds was running."""
    return _in_window(frames, round_windows(rounds), "left_semi")


def round_scores(rounds: DataFrame, events: DataFrame) -> DataFrame:
    """The sum of scoring events inside each round's window; 0 for a round without any."""
    windows = round_windows(rounds)
    # Inner range join first, so a long session's events can be split across
    # tasks; then the small per-round totals are attached to every round.
    totals = (_in_window(events.select("session_id", "ts", "points"), windows, "inner")
              .groupBy("round_id").agg(F.sum("points").alias("_points")))
    return (windows.join(totals, "round_id", "left")
            .select("round_id", "user_id", "game",
                    F.coalesce("_points", F.lit(0)).cast("int").alias("point"),
                    F.col("ends_at").alias("ended_at")))


def pushup_round_scores(pose_frames: DataFrame, zones: DataFrame,
                        rounds: DataFrame) -> DataFrame:
    """Push-ups plus jumps counted inside each push-up round."""
    pushup = rounds.filter(F.col("game") == "pushup")
    # Two scorers read the features: compute them once.
    features = pose_features(in_rounds(pose_frames, pushup), zones).checkpoint(eager=True)
    events = pushup_reps(features).unionByName(jump_hits(features))
    return round_scores(pushup, events)


def button_round_scores(hand_frames: DataFrame, targets: DataFrame,
                        rounds: DataFrame) -> DataFrame:
    """Button-game points inside each button round."""
    button = rounds.filter(F.col("game") == "button")
    pointers = hand_pointer_track(hand_frames.filter(F.col("game") == "button"))
    events = button_hits(in_rounds(pointers, button), targets)
    return round_scores(button, events.select(*EVENT_COLUMNS))


def bubble_round_scores(hand_frames: DataFrame, targets: DataFrame,
                        rounds: DataFrame) -> DataFrame:
    """Bubble-game points inside each bubble round, solo or two-player."""
    bubble = rounds.filter(F.col("game") == "bubble")
    pointers = hand_pointer_track(hand_frames.filter(F.col("game") == "bubble"))
    events = bubble_hits(in_rounds(pointers, bubble), targets)
    return round_scores(bubble, events.select(*EVENT_COLUMNS))


def round_submissions(round_totals: DataFrame) -> DataFrame:
    """Round scores as end-of-round score submissions, as the game client posts them."""
    return round_totals.select(F.col("round_id").alias("seq"), F.col("ended_at").alias("ts"),
                               F.col("user_id").alias("users_id"), "game",
                               F.col("point").cast("string").alias("raw_point"))
