"""Stored frame tables and score audits, compared with frame-by-frame loops over the recordings."""

import math
from collections import defaultdict

import pytest

from starmart.plans import recordings
from tests.conftest import data_dir

CENTRES = {0: (420, 735), 1: (870, 735), 2: (1320, 735), 3: (420, 500), 4: (870, 500),
           5: (1320, 500)}


def _whole(points, count):
    return len(points) == count and all(
        p is not None and all(v is not None and math.isfinite(v) for v in p) for p in points)


def _usable_hand_frame(r):
    return all(h is not None and _whole(h, 21) for h in r.hands or []) and all(
        t is not None and None not in t for t in r.targets or [])


def _usable_pose_frame(r):
    return r.zone_id in CENTRES and (r.landmarks is None or _whole(r.landmarks, 33))


def _frames(spark, folder, table, usable):
    kept = {}
    for r in sorted(spark.read.parquet(f"{folder}/{table}.parquet").collect(), key=lambda r: r.seq):
        if usable(r):
            kept.setdefault((r.session_id, r.frame_no), r)
    return [kept[k] for k in sorted(kept)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, usable", [("hand_frames", _usable_hand_frame),
                                           ("pose_frames", _usable_pose_frame)])
def test_first_usable_recording_of_each_frame(spark, scale, table, usable):
    got = getattr(recordings, f"{table}_table")(spark, data_dir(scale)).collect()
    want = _frames(spark, data_dir(scale), table, usable)
    shared = [c for c in want[0].asDict() if c != "seq"]
    assert sorted(got, key=lambda r: (r.session_id, r.frame_no)) and len(got) == len(want)
    for a, b in zip(sorted(got, key=lambda r: (r.session_id, r.frame_no)), want):
        assert [a[c] for c in shared] == [b[c] for c in shared]
        if table == "pose_frames":
            assert (a.zone_x, a.zone_y) == CENTRES[a.zone_id]
            assert a.zone_kind == ("floor" if a.zone_id < 3 else "jump")


def _pointer(game, mode, hand):
    px = lambda i: (math.floor(hand[i].x * 1742), math.floor(hand[i].y * 980))
    if game == "button":
        return px(4 if mode == "thumb" else 8)
    if mode in ("boxing", "kungfu"):
        return px(10 if mode == "boxing" else 12)
    wrist, index, pinky = px(0), px(5), px(17)
    sides = math.dist(index, pinky), math.dist(wrist, pinky), math.dist(wrist, index)
    if not sum(sides):
        return None
    return tuple(math.floor(sum(s * p[i] for s, p in zip(sides, (wrist, index, pinky)))
                            / sum(sides)) for i in (0, 1))


def _hand_scores(frames, game):
    scores, pointer, touching, touches = defaultdict(int), {}, {}, defaultdict(int)
    for f in frames:
        if f.game != game:
            continue
        s = f.session_id
        at = pointer.setdefault(s, (300, 300) if game == "bubble" else None)
        if f.hands:
            at = pointer[s] = _pointer(game, f.mode, f.hands[-1])
        if f.submission_seq is None:
            continue
        scores[s, f.submission_seq] += 0
        if game == "button" and f.hands is None:
            continue
        near = lambda r: {t.target_id for t in f.targets or [] if at and math.dist(at, t[1:]) < r}
        if game == "bubble":
            for t in near(50):
                touches[s, t] += 1
                scores[s, f.submission_seq] += touches[s, t] % 2
        else:
            for t, radius, points in ((1, 40, 2), (2, 70, 1)):
                now = t in near(radius)
                scores[s, f.submission_seq] += points * (touching.get((s, t), False) and not now)
                touching[s, t] = now
    return scores


def _angle(a, b, c):
    u, v = [p - q for p, q in zip(a, b)], [p - q for p, q in zip(c, b)]
    size = math.hypot(*u) * math.hypot(*v)
    return math.degrees(math.acos(max(-1, min(1, sum(map(math.prod, zip(u, v))) / size)))) \
        if size else math.nan


def _pose_scores(frames):
    scores, phase = defaultdict(int), {}
    for f in frames:
        if f.submission_seq is None:
            continue
        scores[f.session_id, f.submission_seq] += 0
        if f.landmarks is None:
            continue
        p = f.landmarks
        away = lambda a, b: math.dist(CENTRES[f.zone_id], ((p[a].x + p[b].x) * 871,
                                                           (p[a].y + p[b].y) * 490))
        if f.zone_id > 2:
            scores[f.session_id, f.submission_seq] += away(27, 28) < 250
        elif away(11, 12) < 250:
            elbows = _angle(p[12], p[14], p[16]), _angle(p[11], p[13], p[15])
            shoulders = _angle(p[11], p[12], p[14]), _angle(p[12], p[11], p[13])
            if min(elbows) > 160 and max(shoulders) < 120:
                phase[f.session_id] = "up"
            elif max(elbows) < 160 and min(shoulders) > 120:
                scores[f.session_id, f.submission_seq] += phase.get(f.session_id) == "up"
                phase[f.session_id] = "down"
    return scores


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audits_replay_every_round(spark, scale):
    folder = data_dir(scale)
    hands = _frames(spark, folder, "hand_frames", _usable_hand_frame)
    poses = _frames(spark, folder, "pose_frames", _usable_pose_frame)
    for job, want in ((recordings.button_score_audit, _hand_scores(hands, "button")),
                      (recordings.bubble_score_audit, _hand_scores(hands, "bubble")),
                      (recordings.pushup_score_audit, _pose_scores(poses))):
        rows = job(spark, folder).collect()
        assert {(r.session_id, r.submission_seq): r.replayed for r in rows} == want
        assert all(r.agrees == (None if r.submitted is None else r.submitted == r.replayed)
                   for r in rows)
