"""A small gated recurrent network that predicts the next word, in numpy.

Many documents are read side by side, one lane each, lane after lane of them
where there are more. The output is factored: first the class of the word, then
the word within its class. Training sees a window of words at a time; the state
is carried from window to window until a document ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HIDDEN, CLASSES, MEMBERS = 16, 32, 32
#: Number of word ids. The last one stands for all words without an id of their own and is a class by itself.
SIZE = CLASSES * MEMBERS + 1
WINDOW, LANES = 32, 512


class Weights(NamedTuple):
    """The last row of all but ``inputs`` is the bias."""

    inputs: np.ndarray  # per word: what it adds to the update, reset and new-state gates
    carry: np.ndarray
    classes: np.ndarray
    members: np.ndarray


def fresh_weights(shares: np.ndarray) -> Weights:
    """Starting weights whose predictions are the given shares of all word ids."""
    random = np.random.default_rng(7)
    rest = np.log(shares[-1] + 1e-7)
    shares = np.log(shares[:-1] + 1e-7).reshape(CLASSES, MEMBERS)
    whole = np.log(np.exp(shares).sum(axis=1))
    w = Weights(
        random.normal(0, 0.3, (SIZE, 3 * HIDDEN)),
        random.normal(0, 0.2, (HIDDEN + 1, 3 * HIDDEN)),
        np.vstack([np.zeros((HIDDEN, CLASSES + 1)), [*whole, rest]]),
        np.concatenate([np.zeros((CLASSES, HIDDEN, MEMBERS)), (shares - whole[:, None])[:, None]], axis=1),
    )
    return Weights(*(x.astype(np.float32) for x in w))


class Lanes:
    """Whole documents laid out for reading side by side.

    A document that is much longer than the others leaves most lanes empty, so there
    are only as many lanes as keep the layout within a few times the documents' length.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, start: int):
        before = np.concatenate([[start], ids[:-1]])
        before[bounds[:-1]] = start
        lengths = np.diff(bounds)
        worth = 4 * len(ids) // max(int(lengths.max(initial=0)), 1)
        count = max(min(LANES, len(lengths), worth), 1)
        open_ = [(0, lane) for lane in range(count)]
        lane, first = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for doc in np.argsort(-lengths, kind="stable").tolist():  # the longest to the emptiest lane
            filled, own = heapq.heappop(open_)
            lane[doc], first[doc] = own, filled
            heapq.heappush(open_, (filled + int(lengths[doc]), own))
        ends = np.zeros(count, np.int64)
        for filled, own in open_:
            ends[own] = filled
        rank = np.empty(count, np.int64)
        rank[np.argsort(-ends, kind="stable")] = np.arange(count)  # finished lanes come last
        self.ends = np.sort(ends)[::-1]
        step = np.arange(len(ids)) - np.repeat(bounds[:-1], lengths)
        #: Where each word of the documents stands in the layout.
        self.places = (np.repeat(first, lengths) + step) * count + np.repeat(rank[lane], lengths)
        shape = (int(self.ends[0]), count)
        self.targets, self.inputs = np.full(shape, -1, np.int16), np.zeros(shape, np.int16)
        self.kept = np.ones(shape, np.float32)  # 0 where a document begins
        self.targets.ravel()[self.places] = ids
        self.inputs.ravel()[self.places] = before
        self.kept.ravel()[self.places[bounds[:-1]]] = 0

    def windows(self) -> Iterator[tuple[slice, slice]]:
        """Steps and lanes of each window, without finished lanes."""
        for at in range(0, len(self.targets), WINDOW):
            yield slice(at, at + WINDOW), slice(0, int((self.ends > at).sum()))


def _flat(x: np.ndarray) -> np.ndarray:
    """One row per step and lane, of values kept as steps x values x lanes."""
    return x.transpose(0, 2, 1).reshape(-1, x.shape[1])


def _read(w: Weights, inputs: np.ndarray, kept: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States before and after each step, and the gates and new states in between.

    Lanes come last everywhere, so that each gate of all lanes is one stretch of memory.
    """
    steps, lanes = kept.shape
    x = np.ascontiguousarray(w.inputs[inputs].transpose(0, 2, 1))
    before = np.ones((steps, HIDDEN + 1, lanes), np.float32)
    after = np.ones((steps, HIDDEN + 1, lanes), np.float32)
    gates = np.empty((steps, 2 * HIDDEN, lanes), np.float32)
    fresh, drawn = (np.empty((steps, HIDDEN, lanes), np.float32) for _ in range(2))
    # The gates are 0.5 * tanh(0.5 * x) + 0.5; the inner halves are taken once for all steps.
    carry, carried = w.carry.T.copy(), np.empty((3 * HIDDEN, lanes), np.float32)
    carry[: 2 * HIDDEN] *= 0.5
    x[:, : 2 * HIDDEN] *= 0.5
    for t in range(steps):
        old, gate, new = before[t, :HIDDEN], gates[t], fresh[t]
        np.multiply(state, kept[t], out=old)
        np.matmul(carry, before[t], out=carried)
        np.add(x[t, : 2 * HIDDEN], carried[: 2 * HIDDEN], out=gate)
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        drawn[t] = carried[2 * HIDDEN :]
        np.multiply(gate[HIDDEN:], drawn[t], out=new)
        new += x[t, 2 * HIDDEN :]
        np.tanh(new, out=new)
        state = after[t, :HIDDEN]
        np.subtract(old, new, out=state)
        state *= gate[:HIDDEN]
        state += new
    return before, after, gates, fresh, drawn


def _odds(states: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled probabilities, and what to divide each row by."""
    p = states @ weights
    np.clip(p, -30, 30, out=p)
    np.exp(p, out=p)
    return p, p @ np.ones(p.shape[1], np.float32)


def _predict(
    w: Weights, states: np.ndarray, targets: np.ndarray, learn: bool
) -> tuple[np.ndarray, Weights | None, np.ndarray | None]:
    """Log-probability of each target; with ``learn`` also slopes of the output weights and states."""
    order = np.argsort(targets, kind="stable")
    order = order[np.searchsorted(targets[order], 0) :]  # without padding
    states, wanted = states[order], targets[order].astype(np.int64)
    group, member = wanted // MEMBERS, wanted % MEMBERS
    edges = np.searchsorted(group, np.arange(CLASSES + 1))
    logs = np.zeros(len(targets), np.float32)
    p, whole = _odds(states, w.classes)
    rows = np.arange(len(wanted))
    found = p[rows, group] / whole
    slopes = pull = None
    if learn:
        p /= whole[:, None]
        p[rows, group] -= 1
        slopes = Weights(None, None, states.T @ p, np.zeros_like(w.members))
        pull = p @ w.classes.T
    for c in np.flatnonzero(np.diff(edges)):
        own = slice(edges[c], edges[c + 1])
        q, total = _odds(states[own], w.members[c])
        at = rows[: len(q)], member[own]
        found[own] *= q[at] / total
        if learn:
            q /= total[:, None]
            q[at] -= 1
            slopes.members[c] = states[own].T @ q
            pull[own] += q @ w.members[c].T
    logs[order] = np.log(found + 1e-30)
    if not learn:
        return logs, None, None
    back = np.zeros((len(targets), HIDDEN + 1), np.float32)
    back[order] = pull
    return logs, slopes, back


def log_probabilities(w: Weights, lanes: Lanes) -> np.ndarray:
    """The natural log-probability of every word, in the documents' own order."""
    out = np.zeros(lanes.targets.shape, np.float32)
    state = np.zeros((HIDDEN, lanes.targets.shape[1]), np.float32)
    for steps, own in lanes.windows():
        kept, targets = lanes.kept[steps, own], lanes.targets[steps, own]
        after = _read(w, lanes.inputs[steps, own], kept, state[:, own])[1]
        logs = _predict(w, _flat(after), targets.ravel(), False)[0]
        out[steps, own] = logs.reshape(targets.shape)
        state = after[-1, :HIDDEN]
    return out.ravel()[lanes.places]


class Trainer:
    """Improves weights window by window, with steps scaled to each weight's own slopes."""

    def __init__(self, start: Weights, rate: float = 0.01):
        self.weights = Weights(*(x.copy() for x in start))
        self.slope, self.speed = ([np.zeros_like(x) for x in start] for _ in range(2))
        self.rate, self.step, self.words = rate, 0, 0

    def learn(self, lanes: Lanes) -> None:
        state = np.zeros((HIDDEN, lanes.targets.shape[1]), np.float32)
        for steps, own in lanes.windows():
            state = self._window(lanes.inputs[steps, own], lanes.targets[steps, own], lanes.kept[steps, own], state[:, own])

    def _window(self, inputs: np.ndarray, targets: np.ndarray, kept: np.ndarray, state: np.ndarray) -> np.ndarray:
        w = self.weights
        before, after, gates, fresh, drawn = _read(w, inputs, kept, state)
        _, slopes, pull = _predict(w, _flat(after), targets.ravel(), True)
        pull = np.ascontiguousarray(pull.reshape(*targets.shape, -1)[:, :, :HIDDEN].transpose(0, 2, 1))
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        of_new = (1 - update) * (1 - fresh * fresh)
        of_update = (before[:, :HIDDEN] - fresh) * update * (1 - update)
        of_reset = drawn * reset * (1 - reset)
        passed = np.empty((len(targets), 3 * HIDDEN, targets.shape[1]), np.float32)
        new, back = np.empty_like(fresh), np.zeros_like(state)
        for t in range(len(targets) - 1, -1, -1):
            here = pull[t] + back
            np.multiply(here, of_new[t], out=new[t])
            np.multiply(here, of_update[t], out=passed[t, :HIDDEN])
            np.multiply(new[t], of_reset[t], out=passed[t, HIDDEN : 2 * HIDDEN])
            np.multiply(new[t], reset[t], out=passed[t, 2 * HIDDEN :])
            back = (here * update[t] + w.carry[:HIDDEN] @ passed[t]) * kept[t]
        of_carry = np.matmul(before, passed.transpose(0, 2, 1)).sum(axis=0)
        passed[:, 2 * HIDDEN :] = new
        order = np.argsort(inputs.ravel(), kind="stable")
        word, heads = np.unique(inputs.ravel()[order], return_index=True)
        of_inputs = np.zeros_like(w.inputs)
        of_inputs[word] = np.add.reduceat(_flat(passed)[order], heads)
        n = int((targets >= 0).sum())
        self._move(slopes._replace(inputs=of_inputs, carry=of_carry), max(n, 1))
        self.words += n
        return after[-1, :HIDDEN]

    def _move(self, slopes: Weights, n: int) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        for x, g, slope, speed in zip(self.weights, slopes, self.slope, self.speed):
            g = g / np.float32(n)
            slope += 0.1 * (g - slope)
            speed += 0.01 * (g * g - speed)
            x -= np.float32(scale) * slope / (np.sqrt(speed) + 1e-7)
