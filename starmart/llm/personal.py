"""Find personal data in texts: email addresses, IP addresses, card and phone numbers.

Exact patterns give the base spans. A character-level bidirectional LSTM with CRF
transitions adds spans that the patterns miss, such as phone numbers in national
format. It is trained in numpy from labelled spans and reads the text around every
digit and @ sign in overlapping windows, without which none of the four kinds can
be written. Each character takes its label from the window that shows most of what
surrounds it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end (exclusive), kind

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """An address is the longest run of local characters before an @ and the domain after it."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done, 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """The spans that the exact patterns find, by start and kind."""
    found = list(_emails(text)) if "@" in text else []
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text)
                      if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


# The sequence model. Labels: 0 outside, then a first and a further character of each kind.
LABELS = 1 + 2 * len(KINDS)
HIDDEN = 16
WINDOW = 64
STRIDE = 32
_CLASSES = 16


def _classes() -> np.ndarray:
    """What the model sees of an ASCII character; others count as letters."""
    table = np.zeros(128, dtype=np.int64)
    for number, chars in enumerate(["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " ", "\t\r\n", "@",
                                    ".", "-", "+", "(", ")", "_", ",;:!?", "=/\\", "\"'<>[]{}"], 1):
        table[[ord(c) for c in chars]] = number
    table[[c for c in range(33, 127) if not table[c] and not chr(c).isalpha()]] = _CLASSES - 1
    return table


_CLASS_OF = _classes()


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """A bidirectional LSTM over character classes with CRF transitions between labels."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = lambda *s: (rng.standard_normal(s) / np.sqrt(s[0])).astype(np.float32)
        self.weights = {}
        for way in "fb":
            self.weights[f"in_{way}"] = shape(_CLASSES, 4 * HIDDEN)
            self.weights[f"own_{way}"] = shape(HIDDEN, 4 * HIDDEN)
        self.weights["out"] = shape(2 * HIDDEN, LABELS)
        self.weights["bias"] = np.zeros(LABELS, dtype=np.float32)
        self.weights["change"] = np.zeros((LABELS, LABELS), dtype=np.float32)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, unit) of one direction, and what its gradient needs."""
        own, given = self.weights[f"own_{way}"], self.weights[f"in_{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        out, kept = np.empty((len(x), *h.shape), dtype=np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = given[x[t]] + h @ own
            sig = _sigmoid(gates[:, :3 * HIDDEN])
            i, f, o = np.split(sig, 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, held = h, c
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            out[t] = h
            kept.append((t, i, f, o, g, tc, before, held))
        return out, kept

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[list, list]]:
        forward, a = self._read(x, "f")
        backward, b = self._read(x, "b")
        states = np.concatenate([forward, backward], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, (a, b)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the labels' log-likelihood, by back-propagation through time."""
        emit, states, kept = self.scores(x)
        change, steps, rows = self.weights["change"], len(x), np.arange(x.shape[1])
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        total = lambda v, axis: (m := v.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(
            np.exp(v - m).sum(axis=axis))
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = emit[t] + total(alpha[t - 1][:, :, None] + change, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = total(change + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        norm = total(alpha[-1], 1)[:, None]
        slope = -np.exp(alpha + beta - norm)
        moves = np.zeros_like(change)
        for t in range(1, steps):
            pair = alpha[t - 1][:, :, None] + change + (emit[t] + beta[t])[:, None, :]
            moves -= np.exp(pair - norm[:, :, None]).sum(axis=0)
            moves += np.bincount(y[t - 1] * LABELS + y[t], minlength=LABELS ** 2).reshape(moves.shape)
        for t in range(steps):
            slope[t, rows, y[t]] += 1
        flat = slope.reshape(-1, LABELS)
        out = {"change": moves, "bias": flat.sum(axis=0),
               "out": states.reshape(-1, 2 * HIDDEN).T @ flat}
        back = slope @ self.weights["out"].T
        for way, part, trace in zip("fb", (back[..., :HIDDEN], back[..., HIDDEN:]), kept):
            own = self.weights[f"own_{way}"]
            given_slope, own_slope = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(own)
            dh = dc = np.zeros_like(part[0])
            for t, i, f, o, g, tc, before, held in reversed(trace):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - tc * tc)
                gates = np.concatenate([dc * g * i * (1 - i), dc * held * f * (1 - f),
                                        dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                given_slope += np.eye(_CLASSES, dtype=np.float32)[x[t]].T @ gates
                own_slope += before.T @ gates
                dh, dc = gates @ own.T, dc * f
            out[f"in_{way}"], out[f"own_{way}"] = given_slope, own_slope
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 128) -> None:
        """``x`` and ``y`` hold a window's classes and labels per row."""
        rng, step = np.random.default_rng(11), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at:at + batch], step + 1
                for key, slope in self.gradient(x[rows].T, y[rows].T).items():
                    slope = slope / len(rows)
                    mean[key] = 0.9 * mean[key] + 0.1 * slope
                    spread[key] = 0.99 * spread[key] + 0.01 * slope ** 2
                    self.weights[key] = (self.weights[key] + 0.02 * mean[key] / (1 - 0.9 ** step)
                                         / (np.sqrt(spread[key] / (1 - 0.99 ** step)) + 1e-6)
                                         ).astype(np.float32)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest labels of each window (a row of ``x``)."""
        emit = self.scores(x.T)[0]
        change, rows = self.weights["change"], np.arange(len(x))
        best, back = emit[0], np.zeros((len(emit), len(x), LABELS), dtype=np.int64)
        for t in range(1, len(emit)):
            paths = best[:, :, None] + change
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + emit[t]
        labels = np.empty((len(emit), len(x)), dtype=np.int64)
        labels[-1] = best.argmax(axis=1)
        for t in range(len(emit) - 1, 0, -1):
            labels[t - 1] = back[t][rows, labels[t]]
        return labels.T


def window_starts(text: str) -> list[int]:
    """Multiples of STRIDE where a window begins that a digit or @ lies in."""
    near = {m.start() // STRIDE for m in _SEED.finditer(text)}
    return sorted({s * STRIDE for n in near for s in (n - 1, n) if s >= 0})


def _windows(classes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([classes, np.full(WINDOW, 3)])
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def _span_labels(length: int, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(length, dtype=np.int64)
    for start, end, kind in spans:
        labels[start:end] = 2 + 2 * kind
        labels[start] = 1 + 2 * kind
    return labels


def variants(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The text as it is, and with every phone number in national format."""
    yield text, spans
    if any(kind == 3 for _, _, kind in spans):
        out, moved, at = "", [], 0
        for start, end, kind in spans:
            if start < at:
                continue
            own = text[start:end]
            out += text[at:start]
            own = re.sub(r"^\+[0-9]{1,3}[ .-]*(?=[(0-9])", "", own) if kind == 3 else own
            moved.append((len(out), len(out) + len(own), kind))
            out, at = out + own, end
        yield out + text[at:], moved


def train(texts: list[str], max_windows: int = 1500) -> Tagger:
    """Fit a tagger on the pattern spans of ``texts`` and their variants.

    At most ``max_windows`` windows are used. Without any, the tagger is untrained
    and :func:`all_spans` should be called with None instead.
    """
    xs, ys, count = [], [], 0
    for text in texts:
        for changed, spans in variants(text, pattern_spans(text)):
            starts = window_starts(changed)
            if starts and count < max_windows:
                labels = np.concatenate([_span_labels(len(changed), spans), np.zeros(WINDOW, int)])
                xs.append(_windows(character_classes(changed), starts))
                ys.append(labels[np.array(starts)[:, None] + np.arange(WINDOW)])
                count += len(starts)
    tagger = Tagger()
    if xs:
        tagger.fit(np.concatenate(xs), np.concatenate(ys))
    return tagger


def _plausible(text: str, kind: int) -> bool:
    """Whether a span that the tagger proposes can be of its kind at all."""
    digits = len(_digits(text))
    if kind == 0:
        return bool(re.fullmatch(r"\S+@\S+\.\S+", text))
    if kind == 1:
        return text.count(".") == 3 and digits >= 4
    return 12 <= digits <= 19 and passes_luhn(_digits(text)) if kind == 2 else 9 <= digits <= 15


def _tagged_spans(text: str, starts: list[int], labels: np.ndarray) -> Iterator[Span]:
    """Spans from the windows' labels; a character follows the window it is most central in."""
    merged: dict[int, tuple[int, int]] = {}
    middle = np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2)
    for start, own in zip(starts, labels):
        for i in np.flatnonzero(own):
            merged.setdefault(start + int(i), (99, 0))
    for start, own in zip(starts, labels):
        for i in range(WINDOW):
            if (at := start + i) in merged and middle[i] < merged[at][0]:
                merged[at] = (middle[i], int(own[i]))
    open_at, kind, last = None, 0, -2
    for at in [*sorted(merged), len(text) + 2]:
        label = merged.get(at, (0, 0))[1]
        follows = open_at is not None and at == last + 1 and label == 2 + 2 * kind
        if open_at is not None and not follows:
            yield open_at, last + 1, kind
            open_at = None
        if label and open_at is None:
            open_at, kind = at, (label - 1) // 2
        last = at


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text its pattern spans, and those together with what the tagger adds.

    Added spans touch no pattern span and must be plausible for their kind.
    """
    base = [pattern_spans(t) for t in texts]
    starts = [window_starts(t) if tagger else [] for t in texts]
    flat = [_windows(character_classes(t), s) for t, s in zip(texts, starts) if s]
    out = [(b, b) for b in base]
    if not flat:
        return out
    windows = np.concatenate(flat)
    labels = np.concatenate([tagger.decode(windows[i:i + 1024])
                             for i in range(0, len(windows), 1024)])
    at = 0
    for number, (text, own) in enumerate(zip(texts, starts)):
        if own:
            found = _tagged_spans(text, own, labels[at:at + len(own)])
            at += len(own)
            taken = np.zeros(len(text) + 1, dtype=bool)
            for a, b, _ in base[number]:
                taken[a:b] = True
            added = []
            for a, b, kind in found:
                b = min(b, len(text))
                a, b = a + len(text[a:b]) - len(text[a:b].lstrip()), a + len(text[a:b].rstrip())
                if a < b and not taken[a:b].any() and _plausible(text[a:b], kind):
                    added.append((a, b, kind))
            out[number] = (base[number], sorted(base[number] + added,
                                                key=lambda s: (s[0], s[2])))
    return out


def learn_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample: int = 300, longest: int = 20_000) -> Tagger | None:
    """Train on up to ``sample`` texts that hold an @ or digit, chosen by a hash of their id.

    Texts over ``longest`` characters are not learnt from. None if there are no such texts.
    """
    usable = (docs.select(F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"))
              .where(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest)))
    # Numbers first, so that only the chosen texts are sent to the driver.
    last = usable.select("place").orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    rows = (usable.where(F.col("place") <= last).orderBy("place", "text").limit(sample).collect()
            if last is not None else [])
    return train([r["text"] for r in rows]) if rows else None


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become the first's kind."""
    out, done = [], 0
    for start, end, kind in spans:
        if end > done:
            if start >= done:
                out += [text[done:start], f"<{KINDS[kind]}>"]
            done = end
    return "".join(out) + text[done:]


SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                 ("end", pa.int64())]))


def personal_data(tagger: Tagger | None) -> Callable[[Column], Column]:
    """A column function: ``base`` (pattern spans), ``spans`` (all) and the ``redacted`` text.

    Positions count characters, ends are exclusive, spans go by start and then by
    kind in the order of KINDS. NULL counts as an empty text.
    """
    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in spans]

    @F.arrow_udf(f"base {SPANS}, spans {SPANS}, redacted string")
    def find(texts: pa.Array) -> pa.Array:
        base, spans, redacted = [], [], []
        for at in range(0, len(texts), 1000):
            part = [t or "" for t in texts.slice(at, 1000).to_pylist()]
            for text, (first, every) in zip(part, all_spans(part, tagger)):
                base.append(named(first))
                spans.append(named(every))
                redacted.append(redact(text, every))
        return pa.StructArray.from_arrays(
            [pa.array(base, _SPAN_TYPE), pa.array(spans, _SPAN_TYPE),
             pa.array(redacted, pa.string())], ["base", "spans", "redacted"])

    return find
