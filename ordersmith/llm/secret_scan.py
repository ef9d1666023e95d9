"""Secrets in texts: known patterns, and a small convolutional network for what they miss.

The patterns find assignments to a password or token, access keys and long hexadecimal runs.
Every other long run of key characters is a candidate.  A network over windows of its characters
and those around them, fitted on windows that the patterns label, says how likely it holds a
secret.  Scores are calibrated on all held-out findings of the corpus, and the threshold is the
highest that still finds a given share of them.
"""

from __future__ import annotations

import bisect
import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.staging import stage

KINDS = ("assign", "access", "hex", "model")
#: For each kind, its pattern, the group whose length counts, and the least length.
PATTERNS = (
    (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
ASSIGNED = ("passw", "secret", "token", "key")
KEY_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

AROUND, HEAD = 16, 32
WINDOW = 2 * AROUND + HEAD
SYMBOLS, WIDTH, FILTERS = 96, 5, 24

Span = tuple[int, int, str]


def may_assign(text: str) -> bool:
    lower = text.lower()
    return any(x in lower for x in ASSIGNED)


def known_secrets(text: str, runs: list[tuple[int, int]] | None = None) -> list[Span]:
    """Start, end and kind of each pattern's matches, by start, then kind.

    ``runs`` are the text's ``candidates``, if already found.  Access keys and hexadecimal runs are
    long enough to lie within one, so only assignments are looked for in the whole text.
    """
    runs = candidates(text) if runs is None else runs
    assigned = [(0, len(text))] if may_assign(text) else []
    spans = []
    for kind, (pattern, group, least) in zip(KINDS, PATTERNS, strict=False):
        for place in assigned if kind == "assign" else runs:
            spans += [(*m.span(), kind) for m in pattern.finditer(text, *place) if len(m[group]) >= least]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in KEY_RUN.finditer(text)]


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping parts of a candidate, each of at most HEAD characters, that cover all of it."""
    last = max(start, end - HEAD)
    return [(at, min(at + HEAD, end)) for at in (*range(start, last, HEAD // 2), last)]


def overlapping(spans: list[tuple[int, int]], known: list[Span]) -> list[bool]:
    """Whether each span shares a character with a known one; both lists are sorted by start."""
    reach = list(itertools.accumulate((end for _, end, _ in known), max, initial=0))
    starts = [start for start, _, _ in known]
    return [reach[bisect.bisect_left(starts, end)] > start for start, end in spans]


def window(text: str, start: int, end: int) -> str:
    """A piece of a candidate between the characters before and after it, in fixed places."""
    before = text[max(0, start - AROUND) : start].rjust(AROUND)
    return before + text[start : min(end, start + HEAD)].ljust(HEAD) + text[end : end + AROUND].ljust(AROUND)


def as_symbols(windows: list[str]) -> np.ndarray:
    """Printable ASCII as 1 to 95, all else as 0."""
    codes = np.array(windows, f"U{WINDOW}").view(np.uint32).reshape(len(windows), WINDOW)
    return np.where((codes >= 32) & (codes < 127), codes.astype(np.int64) - 31, 0)


def blank_surroundings(symbols: np.ndarray, rows: np.ndarray) -> None:
    symbols[rows, :AROUND] = symbols[rows, -AROUND:] = 1


class SecretModel(NamedTuple):
    """Character filters with their greatest responses weighed, a scale, and a threshold."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: tuple[float, float]
    threshold: float

    def filtered(self, symbols: np.ndarray) -> np.ndarray:
        """Each filter's response, without its bias, at each place of a window."""
        places = symbols.shape[1] - WIDTH + 1
        total = self.filters[0].take(symbols[:, :places], axis=0)
        for i in range(1, WIDTH):
            total += self.filters[i].take(symbols[:, i : i + places], axis=0)
        return total

    def responses(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response in a window, and where it is."""
        total = self.filtered(symbols)
        at = total.argmax(axis=1)
        return np.take_along_axis(total, at[:, None], axis=1)[:, 0] + self.bias, at

    def raw(self, symbols: np.ndarray) -> np.ndarray:
        greatest = self.filtered(symbols).max(axis=1) + self.bias
        return np.maximum(greatest, 0) @ self.weights[:-1] + self.weights[-1]

    def scores(self, windows: list[str]) -> np.ndarray:
        """Scores with the surroundings or without them, whichever is higher: a path before a key
        may look harmless."""
        parts = [np.zeros(0)]
        for at in range(0, len(windows), 512):
            symbols = as_symbols(windows[at : at + 512])
            # one filter's width of blanks on each side gives the same greatest responses as more of them
            alone = symbols[:, AROUND - WIDTH : WIDTH - AROUND].copy()
            alone[:, :WIDTH] = alone[:, -WIDTH:] = 1
            parts.append(np.maximum(self.raw(symbols), self.raw(alone)))
        return np.concatenate(parts)

    def probability(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        return sigmoid(self.scale[0] * self.scores(windows) + self.scale[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_model(windows: list[str], labels: np.ndarray, epochs: int = 12, seed: int = 3) -> SecretModel:
    """Fit the network; ``calibrated`` then gives its scale and threshold.

    Half of the windows are shown with their surroundings blanked, so that the network learns
    what secrets look like, not only the words before them.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(windows))
    train, target = as_symbols(windows)[order], np.asarray(labels, float)[order]
    share = np.array([1 / max((target == y).sum(), 1) for y in (0, 1)])
    model = SecretModel(
        draw.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        draw.normal(0, 0.1, FILTERS + 1),
        (1.0, 0.0),
        0.5,
    )
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in model[:3]]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(len(train)), max(1, len(train) // 64)):
            x, y = train[batch].copy(), target[batch]
            blank = draw.random(len(x)) < 0.5
            blank_surroundings(x, blank)
            response, at = model.responses(x)
            active = np.maximum(response, 0)
            error = sigmoid(active @ model.weights[:-1] + model.weights[-1]) - y
            error *= share[y.astype(int)] * len(train) / 2 / len(x)
            back = np.outer(error, model.weights[:-1]) * (response > 0)
            to_filters = np.zeros_like(model.filters)
            for i in range(WIDTH):
                np.add.at(to_filters[i], (np.take_along_axis(x, at + i, axis=1), np.arange(FILTERS)), back)
            step += 1
            changes = (to_filters, back.sum(axis=0), np.append(active.T @ error, error.sum()))
            for value, change, (mean, square) in zip(model[:3], changes, state, strict=True):
                mean += 0.1 * (change - mean)
                square += 0.01 * (change**2 - square)
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                value -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(value.dtype)
    return model


def calibrated(
    model: SecretModel, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float
) -> SecretModel:
    """Fit scale and shift of the scores to the labels; then the highest threshold with ``recall``.

    ``raw`` holds different scores and ``counts`` how many findings have each.
    """
    share = counts / counts.sum()
    a, b = 1.0, 0.0
    for _ in range(500):
        error = (sigmoid(a * raw + b) - labels) * share
        a = max(a - 0.05 * (float((error * raw).sum()) + 0.01 * a), 0.01)
        b -= 0.05 * float(error.sum())
    order = np.argsort(-raw)
    found = np.cumsum((counts * labels)[order])
    lowest = raw[order][np.searchsorted(found, recall * found[-1])]
    return model._replace(scale=(a, b), threshold=float(sigmoid(a * lowest + b)))


def without_names(text: str) -> str:
    """The text with blanks for the words that give away an assigned secret, as those are known already."""
    pattern, value, least = PATTERNS[0]
    if not may_assign(text):
        return text
    return pattern.sub(
        lambda m: " " * (m.start(value) - m.start()) + m[value] if len(m[value]) >= least else m[0], text
    )


def labelled_windows(texts: pa.Array) -> pa.Array:
    """Windows of all candidates, and whether a pattern finds them; the network learns the secrets' looks."""
    rows = []
    for x in texts:
        whole = x.as_py() or ""
        text = without_names(whole)
        spans = candidates(text)
        parts = [part for span in spans for part in pieces(*span)]
        known = known_secrets(whole, spans if text == whole else candidates(whole)) if parts else []
        marks = zip(parts, overlapping(parts, known), strict=True)
        rows.append([{"window": window(text, *s), "secret": secret} for s, secret in marks])
    return pa.array(rows, pa.list_(pa.struct([("window", pa.string()), ("secret", pa.bool_())])))


def train_on(
    documents: DataFrame, text: str = "text", most: int = 4000, recall: float = 0.98
) -> SecretModel | None:
    """Fit a model on at most ``most`` findings of each label, chosen by hash from all texts.

    A fifth of the distinct findings, however many there are, is held out; all of it sets scale and
    threshold, so that at least ``recall`` of the held-out secrets pass.  None if either label has
    fewer than 10 findings to learn from, or none held out.
    """
    label = F.arrow_udf(labelled_windows, "array<struct<window string, secret boolean>>")
    found = stage(documents.select(F.explode(label(F.col(text))).alias("x")).select("x.*").distinct(), "findings")
    place = F.xxhash64("window")
    held_out = F.pmod(place, F.lit(5)) == 0
    sample = [
        found.where(~held_out & (F.col("secret") == secret)).orderBy(place, "window").limit(most).collect()
        for secret in (False, True)
    ]
    if min(map(len, sample)) < 10:
        return None
    rows = sample[0] + sample[1]
    model = fit_model([r["window"] for r in rows], np.array([r["secret"] for r in rows]))

    def score(windows: pa.Array) -> pa.Array:
        # hundredths within fixed bounds, so that a histogram of any number of findings is small
        return pa.array(np.floor(np.clip(model.scores(windows.to_pylist()), -50, 50) * 100).astype(np.int64))

    scored = found.where(held_out).select(F.arrow_udf(score, "long")("window").alias("score"), "secret")
    cells = scored.groupBy("score", "secret").count().collect()
    if len({x["secret"] for x in cells}) < 2:
        return None
    raw, labels, counts = np.array([(x["score"] / 100, x["secret"], x["count"]) for x in cells], float).T
    return calibrated(model, raw, labels, counts, recall)


def secret_spans(text: str, model: SecretModel | None) -> list[Span]:
    """Known secrets, and the candidates of which any piece is likely to be one."""
    spans = candidates(text)
    known = known_secrets(text, spans)
    if model is None:
        return known
    others = [s for s, secret in zip(spans, overlapping(spans, known), strict=True) if not secret]
    parts = [(span, part) for span in others for part in pieces(*span)]
    chances = model.probability([window(text, *part) for _, part in parts])
    likely = dict.fromkeys(span for (span, _), p in zip(parts, chances, strict=True) if p >= model.threshold)
    return sorted(known + [(*s, "model") for s in likely], key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(
    documents: DataFrame, model: SecretModel | None, text: str = "text", out: str = "secrets"
) -> DataFrame:
    """Add ``out``: all secrets of each whole text by start, as (kind, start, end) in characters.

    ``model`` comes from ``train_on``; with None only the patterns look.  A null or empty text has
    no secrets, repeated rows have equal ones, and an input column named ``out`` is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": kind, "start": a, "end": b} for a, b, kind in secret_spans(x.as_py() or "", model)]
            for x in texts
        ]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(span))

    found = F.arrow_udf(scan, "array<struct<kind string, start int, end int>>")
    return documents.withColumn(out, found(F.col(text)))


def redact_secrets(
    documents: DataFrame, model: SecretModel | None, text: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """The documents with each secret of their text replaced by ``mark``; null texts stay null."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else without(x, model, mark) for x in texts.to_pylist()], pa.string())

    return documents.withColumn(text, F.arrow_udf(redact, "string")(F.col(text)))


def without(text: str, model: SecretModel | None, mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in secret_spans(text, model):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]
