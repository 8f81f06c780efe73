"""Quality rules on a text's lines: a conditional random field marks content and boilerplate.

The field is a linear chain over the lines of a document with two labels. Its
weights are fitted by maximum likelihood to documents of known quality, whose lines
all carry their document's label. Viterbi decoding then labels whole new documents,
and the share of their bytes in content lines decides whether they are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import SPACE, mix, segment_hashes, text_chunks, windows, words

#: Documents, and lines of each, that the field is fitted to at most.
TRAINING_DOCS, TRAINING_LINES = 600, 32
CONTENT_SHARE = 0.5
#: Counts of the base rules.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
N_FEATURES = 9


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.int64)
    out[list(chars)] = 1
    return out


SYMBOLS, UPPER, DIGITS, MARKS = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b"0123456789"), _table(b"!?|_=~^")


def line_features(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, counts of each text, text of each line, bytes of each line, features of each line).

    Only lines with a word are listed.
    """
    for rows, data, offsets in text_chunks(batch):
        n = rows.stop - rows.start
        hashes, at = words(data, offsets)
        if not len(hashes):
            yield rows, np.zeros((n, len(COUNTS)), dtype=np.int64), *(np.zeros(0, dtype=np.int64),) * 2, np.zeros((0, N_FEATURES))
            continue
        sums = lambda x: np.concatenate([[0], np.cumsum(x)])
        of_word = np.repeat(np.arange(n), np.diff(at))
        spaces = SPACE[data]
        chars = sums(~spaces & ((data & 0xC0) != 0x80))
        symbols = sums(SYMBOLS[data])

        repeated = np.zeros(len(hashes) + 1, dtype=np.int64)
        if len(hashes) >= 5:
            same_text = of_word[4:] == of_word[:-4]
            spots = np.flatnonzero(same_text)
            keys = windows(hashes, 5)[spots] ^ mix(of_word[spots])
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            again = spots[times[which] > 1]
            np.add.at(repeated, again, 1)
            np.add.at(repeated, again + 5, -1)
        repeated = np.cumsum(repeated[:-1]) > 0

        starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        starts = starts[starts < len(data)]
        ends = np.append(starts[1:], len(data))
        first_words = spaces.copy()
        first_words[0] = True
        first_words[1:] = spaces[:-1]
        first_words[offsets[:-1][offsets[:-1] < len(data)]] = True
        word_sums = sums(first_words & ~spaces)
        line_hashes = segment_hashes(data, starts, data != 10)
        full = word_sums[ends] > word_sums[starts]
        starts, ends, line_hashes = starts[full], ends[full], line_hashes[full]
        of_line = np.searchsorted(offsets, starts, side="right") - 1
        _, first = np.unique(line_hashes ^ mix(of_line), return_index=True)
        copy = np.ones(len(starts), dtype=bool)
        copy[first] = False

        counts = np.stack(
            [np.diff(at), np.diff(chars[offsets]), np.diff(symbols[offsets]), np.bincount(of_line[copy], minlength=n),
             np.bincount(of_word[repeated], minlength=n)], axis=1,
        )
        size, n_words = (ends - starts).astype(float), (word_sums[ends] - word_sums[starts]).astype(float)
        twice = np.zeros(len(hashes) + 1)
        twice[1:-1] = hashes[1:] == hashes[:-1]
        twice, said = sums(twice[:-1]), sums(repeated)
        a, b = word_sums[starts], word_sums[ends]
        share = lambda table: (lambda s: (s[ends] - s[starts]) / size)(sums(table[data]))
        features = np.stack(
            [np.ones(len(size)), 10 * share(SYMBOLS), 2 * share(UPPER), 10 * share(MARKS), 4 * share(DIGITS),
             size / n_words / 10, np.log1p(n_words) / 4, (twice[b] - twice[a]) / n_words, (said[b] - said[a]) / n_words], axis=1,
        )
        yield rows, counts, of_line, ends - starts, np.minimum(features, 5)


def fit_field(lines: list[np.ndarray], labels: list[int], steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the content label, and transition scores [from, to], by gradient ascent.

    Without both labels in the sample, every line counts as content.
    """
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    if len(set(labels)) < 2:
        weights[0] = 1.0
        return weights, moves
    n, longest = len(lines), max(map(len, lines))
    x, held = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), dtype=bool)
    for k, rows in enumerate(lines):
        x[k, : len(rows)], held[k, : len(rows)] = rows, True
    y = np.array(labels)
    balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    first, second = [np.zeros(N_FEATURES + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = x @ weights
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + score[:, t]
            ahead[:, t] = np.where(held[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = score[:, t + 1] + back[:, t + 1]
            new = np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:])
            back[:, t] = np.where(held[:, t + 1, None], new, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        content = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None])
        off = (y[:, None] - content) * held * balance[:, None]
        grad = [np.einsum("nt,ntf->f", off, x) - 1e-3 * weights]
        for i in range(2):
            for j in range(2):
                both = np.exp(ahead[:, :-1, i] + moves[i, j] + score[:, 1:, j] + back[:, 1:, j] - total[:, None])
                grad.append([(((y == i) & (i == j))[:, None] * 1.0 - both)[held[:, 1:]] @ np.repeat(balance, held[:, 1:].sum(1)) - 1e-2 * moves[i, j]])
        grad = np.concatenate(grad)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + change[:N_FEATURES], moves + change[N_FEATURES:].reshape(2, 2)
    return weights, moves


def best_labels(scores: list[float], moves: list[list[float]]) -> list[int]:
    """Viterbi decoding: the likeliest labels, given each line's score of being content."""
    (a, b), (c, d) = moves
    zero, one, came = 0.0, scores[0] if scores else 0.0, []
    for s in scores[1:]:
        from_zero, from_one = zero + a < one + c, zero + b < one + d
        zero, one = max(zero + a, one + c), max(zero + b, one + d) + s
        came.append((from_zero, from_one))
    label = int(one > zero)
    out = [label] if scores else []
    for step in reversed(came):
        label = int(step[label])
        out.append(label)
    return out[::-1]


def fitted_field(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to at most ``TRAINING_DOCS`` labelled documents, picked by a hash of their id."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCS)

    def run(batches):
        for batch in batches:
            quality = batch.column(1).to_pylist()
            for rows, _, of_line, _, features in line_features(batch):
                for k in range(rows.start, rows.stop):
                    own = features[of_line == k - rows.start][:TRAINING_LINES]
                    yield pa.RecordBatch.from_pydict({"quality": [quality[k]], "lines": [own.astype(np.float32).tobytes()]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = sorted(map(tuple, sample.mapInArrow(run, "quality long, lines binary").collect()))
    rows = [(q, np.frombuffer(x, dtype=np.float32).reshape(-1, N_FEATURES)) for q, x in rows if x]
    return fit_field([x for _, x in rows], [int(q > 0) for q, _ in rows])


def quality_verdicts(docs: DataFrame, labels: DataFrame, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Counts of the base rules and the verdict on each document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad); other columns are ignored. Returns ``doc_id``, the counts, ``base_failed``
    (under 10 words, or over a fifth of them in repeated runs of five), ``kept`` and
    ``content_share`` (of the bytes of lines with words). NULL, empty and blank texts
    have no words and fail the base rules. Without labels all lines are content.
    """
    weights, moves = fitted_field(docs, labels)
    moves = moves.tolist()

    def run(batches):
        for batch in batches:
            for rows, counts, of_line, sizes, features in line_features(batch):
                scores, at = (features @ weights).tolist(), np.searchsorted(of_line, np.arange(len(counts) + 1))
                marks = [m for k in range(len(counts)) for m in best_labels(scores[at[k] : at[k + 1]], moves)]
                content = np.bincount(of_line, sizes * np.array(marks, dtype=float), len(counts))
                share = content / np.maximum(np.bincount(of_line, sizes, len(counts)), 1)
                failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, len(counts)), *map(pa.array, counts.T.copy()), pa.array(failed),
                     pa.array(~failed & (share >= content_share)), pa.array(share)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "content_share"],
                )

    schema = "doc_id long, " + "".join(f"{c} long, " for c in COUNTS) + "base_failed boolean, kept boolean, content_share double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
