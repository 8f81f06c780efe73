"""Personal data in texts: exact patterns, and a character-level BiLSTM-CRF for what they miss.

Two LSTMs read a window of characters forwards and backwards, and a conditional random field
over their outputs labels each character. The network is fitted to spans in a
bounded sample of texts. It reads only windows with a digit or an @, without which none of the
four kinds can occur.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Windows of characters overlap by half; each character takes its label from where it is most central.
WINDOW, STRIDE, HIDDEN, STEPS = 64, 32, 16, 60
#: Texts and windows that the network is fitted to at most.
TRAINING_DOCS, TRAINING_WINDOWS = 2000, 400
SHORTEST = 7
#: Windows that one text gives at most, and the mark of characters that nobody has labelled.
TEXT_WINDOWS, DOUBTFUL = 12, 255

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_DOUBT = re.compile(r"@|[0-9](?:[ ()./-]{0,2}[0-9]){8,}")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of a local part, @ and a domain; looking around each @ keeps long words cheap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the exact patterns, by kind and start."""
    if not _CLUE.search(text):
        return []
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                out.append((kind, *m.span()))
    return out


def _codes(text: str) -> np.ndarray:
    """Characters as 0 to 127; those beyond ASCII count as one letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, points, 97).astype(np.uint8)


def windows_of(codes: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a digit or an @, or stand next to them."""
    clues = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // STRIDE
    near = np.unique(clues[:, None] + np.arange(-2, 2))  # two on the left, where the name before an @ stands
    return near[near >= -1] * STRIDE


def cut(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows' characters; 0 stands before and after the text."""
    padded = np.concatenate([np.zeros(STRIDE, np.uint8), codes, np.zeros(2 * WINDOW, np.uint8)])
    return padded[np.minimum(starts[:, None] + STRIDE, len(padded) - WINDOW) + np.arange(WINDOW)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, table: np.ndarray, recurrent: np.ndarray):
    """Outputs of one direction [time, row, unit], and what its gradient needs."""
    n, h, c, kept = len(x), np.zeros((len(x), HIDDEN), np.float32), np.zeros((len(x), HIDDEN), np.float32), []
    out = np.empty((WINDOW, n, HIDDEN), np.float32)
    for t in range(WINDOW):
        z = table[x[:, t]] + h @ recurrent
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, c_before = h, c
        c = f * c + i * new
        wide = np.tanh(c)
        h = out[t] = o * wide
        kept.append((before, c_before, i, f, o, new, wide))
    return out, kept


def _lstm_gradient(x, recurrent, kept, slope):
    table, weights = np.zeros((128, 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(WINDOW - 1, -1, -1):
        before, c_before, i, f, o, new, wide = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - wide**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        np.add.at(table, x[:, t], dz)
        weights += before.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    return table, weights


def _scores(x: np.ndarray, net: list[np.ndarray]):
    ahead, kept = _lstm(x, net[0], net[1])
    back, kept_back = _lstm(x[:, ::-1], net[2], net[3])
    hidden = np.concatenate([ahead, back[::-1]], axis=2)
    return hidden @ net[4] + net[5], hidden, kept, kept_back


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = STEPS) -> list[np.ndarray]:
    """Fit the network to windows ``x`` with character labels ``y`` (0: none, else kind + 1)."""
    rng, labels = np.random.default_rng(7), len(KINDS) + 1
    shapes = [(128, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, labels), (labels,), (labels, labels)]
    net = [rng.normal(0, 0.2, s).astype(np.float32) for s in shapes]
    if not len(x):
        return [p * 0 for p in net]
    first, second = [p * 0 for p in net], [p * 0 for p in net]
    truth = np.eye(labels, dtype=np.float32)[y.T]
    log_sum = lambda v, axis: (lambda top: np.log(np.exp(v - top).sum(axis)) + top.squeeze(axis))(v.max(axis, keepdims=True))
    for step in range(1, steps + 1):
        pace = 0.03 * min(1, 2 * (1 - (step - 1) / steps))  # smaller steps at the end, so that the last one is no outlier
        score, hidden, kept, kept_back = _scores(x, net)
        moves, ahead, back = net[6], np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, WINDOW):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + moves, 1) + score[t]
        for t in range(WINDOW - 2, -1, -1):
            back[t] = log_sum(moves + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        slope = (np.exp(ahead + back - total[:, None]) - truth) / len(x)
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        moved = (pairs.sum((0, 1)) - np.einsum("tni,tnj->ij", truth[:-1], truth[1:])) / len(x)
        dh = slope @ net[4].T
        grad = [*_lstm_gradient(x, net[1], kept, dh[:, :, :HIDDEN]), *_lstm_gradient(x[:, ::-1], net[3], kept_back, dh[::-1, :, HIDDEN:])]
        grad += [np.einsum("tnh,tnl->hl", hidden, slope), slope.sum((0, 1)), moved]
        for k, g in enumerate(grad):
            first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
            net[k] = (net[k] - pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def best_labels(x: np.ndarray, net: list[np.ndarray]) -> np.ndarray:
    """Viterbi decoding of each window."""
    score = _scores(x, net)[0]
    best, came = score[0], []
    for t in range(1, WINDOW):
        ways = best[:, :, None] + net[6]
        came.append(ways.argmax(1))
        best = ways.max(1) + score[t]
    out = np.empty((WINDOW, len(x)), dtype=np.int64)
    out[-1] = best.argmax(1)
    for t in range(WINDOW - 2, -1, -1):
        out[t] = came[t][np.arange(len(x)), out[t + 1]]
    return out.T


def _joined(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def _more_spans(labels: np.ndarray, starts: np.ndarray, codes: np.ndarray, base: list) -> list[tuple[int, int, int]]:
    """Spans of one text that the windows' labels add to the exact ones."""
    marks = np.zeros(len(codes) + 2 * WINDOW, dtype=np.int64)
    inner = slice(STRIDE // 2, STRIDE // 2 + STRIDE)  # the most central half of each window
    if len(starts):
        places = starts[:, None] + np.arange(WINDOW)[inner]
        marks[places[places >= 0]] = labels[:, inner][places >= 0]
    marks = marks[: len(codes)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks, [0]])))
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if marks[a] and b - a >= SHORTEST and all(b <= s or a >= e for _, s, e in base):
            if ((codes[a:b] == 64).any() if marks[a] == 1 else ((codes[a:b] >= 48) & (codes[a:b] <= 57)).sum() >= 4):
                out.append((int(marks[a]) - 1, a, b))
    return out


def _loosened(span: str, kind: int, rng: random.Random) -> str:
    """The same data in a form that the exact patterns miss: other separators, no +, spaces around an @."""
    if kind == 0:
        return span.replace("@", rng.choice([" @ ", " @", "@ "]))
    if kind == 1:
        return span.replace(".", rng.choice([" . ", ". ", " ."]))
    if kind == 2:
        return rng.choice([".", "/", "  ", "_"]).join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", span)))
    mark = rng.choice(["-", ".", " ", "/", ""])
    return re.sub(r"[^0-9]+", mark, span.lstrip("+")) if rng.random() < 0.7 else span.lstrip("+")


def training_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text and of a copy with loosened spans, with their labels.

    Windows with other data that may be personal are left out, as nobody has labelled it.
    """
    spans, rng, xs, ys = [], random.Random(text), [], []
    for kind, a, b in sorted(base_spans(text), key=lambda s: s[1]):
        if not spans or a >= spans[-1][2]:
            spans.append((kind, a, b))
    for loosen in (False, True) if spans else (False,):
        parts, labels, end = [], [], 0
        for kind, a, b in spans:
            span = _loosened(text[a:b], kind, rng) if loosen else text[a:b]
            between = text[end:a]
            parts += [between, span]
            labels += [_unlabelled(between), np.full(len(span), kind + 1, np.uint8)]
            end = b
        codes, marks = _codes("".join([*parts, text[end:]])), np.concatenate([*labels, _unlabelled(text[end:])])
        starts = windows_of(codes)
        x, y = cut(codes, starts), cut(marks, starts)
        sure = (y != DOUBTFUL).all(axis=1)
        xs.append(x[sure])
        ys.append(y[sure])
    x, y = np.concatenate(xs), np.concatenate(ys)
    # spans come first, so that a long text full of years still gives its few
    order = np.argsort(~y.any(axis=1), kind="stable")[:TEXT_WINDOWS]
    return x[order], y[order]


def _unlabelled(text: str) -> np.ndarray:
    """Labels of text between the exact spans: none, or doubtful for an @ and for as many digits as a phone number has."""
    labels = np.zeros(len(text), np.uint8)
    for m in _DOUBT.finditer(text):
        labels[m.start() : m.end()] = DOUBTFUL
    return labels


def balanced(y: np.ndarray) -> np.ndarray:
    """Places of at most ``TRAINING_WINDOWS`` windows, in equal shares for each kind and for none, as far as there are any."""
    kinds, rank = y.max(axis=1), np.zeros(len(y), np.int64)
    for kind in range(len(KINDS) + 1):
        rank[kinds == kind] = np.arange((kinds == kind).sum())
    return np.argsort(rank, kind="stable")[:TRAINING_WINDOWS]


def fitted_network(docs: DataFrame) -> list[np.ndarray]:
    """Fit the network to windows of at most ``TRAINING_DOCS`` texts, picked by a hash; most have what looks like a span."""
    chosen = docs.where(r"text rlike '[0-9@]'").select("doc_id", "text", F.xxhash64("text").alias("h"))
    likely = F.col("text").rlike(r"@|[0-9](?:[ ().-]{0,2}[0-9]){7}|[0-9]+(?:\.[0-9]+){3}")
    first = lambda rows, n: rows.select("doc_id", "h").orderBy("h", "doc_id").limit(n)
    ids = first(chosen.where(likely), TRAINING_DOCS * 3 // 4).union(first(chosen.where(~likely), TRAINING_DOCS // 4))

    def run(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                x, y = training_windows(text)
                yield pa.RecordBatch.from_pydict({"x": [r.tobytes() for r in x], "y": [r.tobytes() for r in y]}, pa.schema([("x", pa.binary()), ("y", pa.binary())]))

    rows = chosen.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi").select("text").mapInArrow(run, "x binary, y binary")
    rows = rows.distinct().orderBy(F.xxhash64("x"), "x", "y").collect()
    x, y = (np.array([np.frombuffer(r[k], np.uint8) for r in rows], np.uint8).reshape(-1, WINDOW) for k in (0, 1))
    places = balanced(y)
    return fit_network(x[places], y[places])


def personal_spans(docs: DataFrame) -> DataFrame:
    """E-mail and IP addresses, payment cards and phone numbers in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``base`` and ``spans``:
    ``kind:start:end`` in code points, end exclusive, by kind and start, comma-joined. ``base``
    has the exact patterns; ``spans`` also has what the network adds beside them. A NULL or
    empty text has none. Long texts are read whole, window by window.
    """
    net = fitted_network(docs)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                base = [base_spans(t) for t in texts]
                codes = [_codes(t) if _CLUE.search(t) else np.zeros(0, np.uint8) for t in texts]
                starts = [windows_of(c) for c in codes]
                x = np.concatenate([cut(c, s) for c, s in zip(codes, starts)])
                labels = np.concatenate([np.zeros((0, WINDOW), np.int64), *(best_labels(x[k : k + 2000], net) for k in range(0, len(x), 2000))])
                ends = np.cumsum([0, *map(len, starts)])
                more = [_more_spans(labels[ends[k] : ends[k + 1]], starts[k], codes[k], base[k]) for k in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(_joined, base), pa.string()), pa.array([_joined(b + m) for b, m in zip(base, more)], pa.string())],
                    ["doc_id", "base", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, base string, spans string")
