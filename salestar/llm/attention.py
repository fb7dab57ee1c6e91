"""A small causal self-attention model over classes of subword ids, trained and run in numpy.

The probability of an id is that of its class given the ids before it, times the
id's share of its class.  Classes group ids that follow similar ids.
"""

from __future__ import annotations

import numpy as np

CLASSES = 64
WIDTH = 16
WINDOW, CONTEXT = 32, 8
BATCH = 128
RATE, SLOWING = 0.02, 100


def windows(classes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and target positions of overlapping windows over many texts.

    Each window repeats CONTEXT positions of the one before as context only, so
    every position is a target once.  CLASSES stands for the text's start, and a
    position of -1 for none.
    """
    step = WINDOW - CONTEXT
    lengths = np.diff(ends)
    n = -(-lengths // step)
    text = np.repeat(np.arange(len(lengths)), n)
    first = ends[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * step - CONTEXT
    at = first[:, None] + np.arange(WINDOW)
    before, start, end = at - 1, ends[text][:, None], ends[text + 1][:, None]
    inputs = np.where((before >= start) & (before < end), classes[np.clip(before, 0, len(classes) - 1)], CLASSES)
    valid = (at >= start) & (at < end) & (np.arange(WINDOW) >= CONTEXT)
    return inputs, classes[np.clip(at, 0, len(classes) - 1)], np.where(valid, at, -1)


def new_weights(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {
        "symbol": (CLASSES + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "after": (CLASSES + 1, CLASSES),
    }
    return {k: rng.normal(0, 0 if k == "after" else 0.2, s).astype(np.float32) for k, s in shapes.items()}


SEEN = np.tri(WINDOW, dtype=np.float32)[CONTEXT:]
LIMIT = 60.0


_kept: dict[tuple, np.ndarray] = {}


def _room(name: str, shape: tuple[int, ...], dtype=np.float32) -> np.ndarray:
    """An array for one layer of a batch, with any content; the next batch gets the same memory.

    Fresh memory for every layer would first have to be handed out page by page.
    """
    size = int(np.prod(shape))
    if len(_kept.get((name, dtype), ())) < size:
        _kept[name, dtype] = np.empty(size, dtype)
    return _kept[name, dtype][:size].reshape(shape)


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """e^x, written over x, and its sums over the last axis; x is held within LIMIT, so neither overflows nor vanishes."""
    np.exp(np.clip(x, -LIMIT, LIMIT, out=x), out=x)
    return x, x @ np.ones(x.shape[-1], np.float32)


def _projection(w: dict) -> np.ndarray:
    """Query, key and value weights side by side."""
    return np.concatenate([w["query"], w["key"], w["value"]], axis=1)


def _forward(w: dict, inputs: np.ndarray) -> tuple:
    """Layers for windows of inputs; queries and what follows them start after the context, which predicts nothing.

    An input is its symbol's vector plus its place's, so both are projected once instead of in every window.
    The layers hold until the next call.
    """
    projection = _projection(w)
    kind, targets = projection.dtype, (len(inputs), WINDOW - CONTEXT)
    projected = _room("projected", (*inputs.shape, 3 * WIDTH), kind)
    np.take(w["symbol"] @ projection, inputs, axis=0, out=projected, mode="clip")
    projected += w["place"] @ projection
    q, k, v = projected[:, CONTEXT:, :WIDTH], projected[:, :, WIDTH : 2 * WIDTH], projected[:, :, 2 * WIDTH :]
    q *= np.float32(WIDTH**-0.5)
    share = np.matmul(q, k.transpose(0, 2, 1), out=_room("share", (*targets, WINDOW), kind))
    np.exp(np.clip(share, -LIMIT, LIMIT, out=share), out=share)
    share *= SEEN
    share *= (1 / (share @ np.ones(WINDOW, np.float32)))[:, :, None]
    mixed = np.matmul(share, v, out=_room("mixed", (*targets, WIDTH), kind))
    logits = np.matmul(mixed, w["out"], out=_room("logits", (*targets, CLASSES), kind))
    logits += np.take(w["after"], inputs[:, CONTEXT:], axis=0, out=_room("after", logits.shape, kind), mode="clip")
    return q, k, v, share, mixed, logits


def log_probabilities(w: dict, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target class given the inputs up to its place; 0 within the context."""
    result = np.zeros(inputs.shape, np.float32)
    for i in range(0, len(inputs), BATCH):
        e, total = _exponentials(_forward(w, inputs[i : i + BATCH])[-1])
        own = np.take_along_axis(e, targets[i : i + BATCH, CONTEXT:, None], 2)[:, :, 0]
        result[i : i + BATCH, CONTEXT:] = np.log(own) - np.log(total)
    return result


class Learner:
    """Weights that follow the gradients of one batch of windows after another by Adam, in ever smaller steps."""

    def __init__(self, weights: dict, rate: float = RATE):
        self.all = np.concatenate([x.ravel() for x in weights.values()])
        parts = np.split(self.all, np.cumsum([x.size for x in weights.values()])[:-1])
        self.weights = {k: part.reshape(x.shape) for (k, x), part in zip(weights.items(), parts)}
        self.mean, self.square = np.zeros_like(self.all), np.zeros_like(self.all)
        self.rate, self.steps = rate, 0

    def learn(self, inputs: np.ndarray, targets: np.ndarray, valid: np.ndarray) -> None:
        for i in range(0, len(inputs), BATCH):
            self.steps += 1
            rate = self.rate / (1 + self.steps / SLOWING) ** 0.5
            slopes = gradients(self.weights, inputs[i : i + BATCH], targets[i : i + BATCH], valid[i : i + BATCH])
            g = np.concatenate([slopes[k].ravel() for k in self.weights])
            self.mean += 0.1 * (g - self.mean)
            self.square += 0.01 * (g * g - self.square)
            step = rate * (self.mean / (1 - 0.9**self.steps))
            self.all -= step / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def _sums(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each symbol."""
    order = np.argsort(symbols.astype(np.uint8), kind="stable")
    found, first = np.unique(symbols[order], return_index=True)
    sums = np.zeros((CLASSES + 1, rows.shape[1]), np.float32)
    sums[found] = np.add.reduceat(np.take(rows, order, axis=0, out=_room("sorted", rows.shape, rows.dtype), mode="clip"), first, axis=0)
    return sums


def gradients(w: dict, inputs: np.ndarray, targets: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability of the valid targets.

    The error of a logit is its probability, less 1 for the target, times the
    target's part in the mean.  It is kept as exponentials and one scale per
    target, since scaling what it is multiplied with takes fewer steps.
    """
    q, k, v, share, mixed, logits = _forward(w, inputs)
    part = (valid[:, CONTEXT:] / max(1, valid[:, CONTEXT:].sum())).astype(np.float32)
    error, total = _exponentials(logits)
    error, scale = error.reshape(-1, CLASSES), (part / total).reshape(-1, 1)
    row = np.arange(len(error))
    error[row, targets[:, CONTEXT:].ravel()] -= total.ravel()
    # The logits are the product of these rows with the weights "out" above "after".
    before = _room("before", (len(error), WIDTH + CLASSES + 1))
    before[:, WIDTH:] = 0
    np.multiply(mixed.reshape(-1, WIDTH), scale, out=before[:, :WIDTH])
    before[row, WIDTH + inputs[:, CONTEXT:].ravel()] = scale[:, 0]
    to_weights = before.T @ error
    to_mixed = np.matmul(error, w["out"].T, out=_room("to_mixed", (len(error), WIDTH), error.dtype))
    to_mixed *= scale
    to_mixed = to_mixed.reshape(mixed.shape)
    to_score = np.matmul(to_mixed, v.transpose(0, 2, 1), out=_room("to_score", share.shape, error.dtype))
    to_score -= np.einsum("btw,btw->bt", to_mixed, mixed)[:, :, None]
    to_score *= share
    to_projected = _room("to_projected", (*inputs.shape, 3 * WIDTH))
    to_projected[:, :CONTEXT, :WIDTH] = 0
    np.matmul(to_score, k, out=to_projected[:, CONTEXT:, :WIDTH])
    np.matmul(to_score.transpose(0, 2, 1), q, out=to_projected[:, :, WIDTH : 2 * WIDTH])
    np.matmul(share.transpose(0, 2, 1), to_mixed, out=to_projected[:, :, 2 * WIDTH :])
    by_symbol = _sums(inputs.ravel(), to_projected.reshape(-1, 3 * WIDTH))
    by_place = to_projected.sum(axis=0)
    for sums in (by_symbol, by_place):
        sums[:, :WIDTH] *= np.float32(WIDTH**-0.5)
    back = _projection(w).T
    query, key, value = np.split(w["symbol"].T @ by_symbol + w["place"].T @ by_place, 3, axis=1)
    return {
        "out": to_weights[:WIDTH], "after": to_weights[WIDTH:], "query": query, "key": key, "value": value,
        "place": by_place @ back, "symbol": by_symbol @ back,
    }
