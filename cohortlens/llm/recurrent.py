"""A small gated recurrent language model in numpy, over codes of frequent words and groups of rare ones."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

HIDDEN = 16
#: Frequent words come in classes of equal size; the output is a softmax over classes, then one within the class.
CLASSES, WORDS = 16, 32
#: Further classes hold the rarer words; within them a word's chance is its share of the counts.
RARE = 5
END = 0
CODES = CLASSES * WORDS + RARE
STEPS, LANES = 16, 256
#: Steps times lanes to which short documents beside a long one may grow a layout.
CELLS = 4_000_000
RATE = 0.01
SHAPES = {
    "inputs": (CODES, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
    "to_class": (HIDDEN, CLASSES + RARE), "class_bias": (CLASSES + RARE,),
    "to_word": (CLASSES, HIDDEN, WORDS), "word_bias": (CLASSES, WORDS),
}
_ENDS = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of ``SHAPES`` as parts of one flat array."""
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, _ENDS[:-1]))}


def start_weights(counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Random small weights, with biases such that the model starts from the word counts."""
    flat = np.random.default_rng(seed).normal(0, 0.1, _ENDS[-1]).astype(np.float32)
    own, counts = views(flat), counts.astype(np.float64) + 1e-3
    words = counts[:CLASSES * WORDS].reshape(CLASSES, WORDS)
    own["class_bias"][:] = np.log(np.concatenate([words.sum(axis=1), counts[CLASSES * WORDS:]]) / counts.sum())
    own["word_bias"][:] = np.log(words / words.sum(axis=1, keepdims=True))
    return flat


class Lanes(NamedTuple):
    """Documents laid end to end in parallel lanes, the longest lane first.

    ``codes[t, lane]`` is the token at step t; ``open_lanes[t]`` lanes have one.
    ``places`` holds the lane, first step and last step of each document.
    """

    codes: np.ndarray
    open_lanes: np.ndarray
    places: np.ndarray


def lay_out(documents: list[np.ndarray], lanes: int = LANES) -> Lanes:
    """Give each document, longest first, to the lane that is shortest so far.

    The lanes are as long as the longest document, so a very long one gets few beside it.
    """
    longest, total = max(map(len, documents)), sum(map(len, documents))
    lanes = max(1, min(lanes, len(documents), min(64, CELLS // longest), total // longest))
    heap = [(0, lane) for lane in range(lanes)]
    places = np.zeros((len(documents), 3), np.int64)
    for d in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
        length, lane = heapq.heappop(heap)
        places[d] = lane, length, length + len(documents[d]) - 1
        heapq.heappush(heap, (length + len(documents[d]), lane))
    lengths = np.zeros(lanes, np.int64)
    for length, lane in heap:
        lengths[lane] = length
    order = np.argsort(-lengths, kind="stable")
    rank = np.argsort(order)
    places[:, 0] = rank[places[:, 0]]
    codes = np.zeros((int(lengths.max()), lanes), np.int16)
    for (lane, first, last), document in zip(places, documents):
        codes[first:last + 1, lane] = document
    open_lanes = np.searchsorted(-lengths[order], -np.arange(len(codes)), side="left")
    return Lanes(codes, open_lanes, places)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Chances down each column, in place. Logits stay far from where exp overflows."""
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _flat(states: np.ndarray) -> np.ndarray:
    """(step, unit, lane) as units by tokens."""
    return states.transpose(1, 0, 2).reshape(HIDDEN, -1)


class Model:
    def __init__(self, flat: np.ndarray) -> None:
        self.flat = np.array(flat, np.float32)
        self.own = views(self.flat)

    def windows(self, lanes: Lanes) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray, np.ndarray]]:
        """(steps, lanes, inputs, targets, live) of ``STEPS`` steps at most; a target past its lane's end isn't live."""
        for at in range(0, len(lanes.codes), STEPS):
            steps, width = slice(at, min(at + STEPS, len(lanes.codes))), int(lanes.open_lanes[at])
            target = lanes.codes[steps, :width]
            first = lanes.codes[at - 1:at, :width] if at else np.full((1, width), END, np.int16)
            live = np.arange(width) < lanes.open_lanes[steps, None]
            yield steps, width, np.concatenate([first, target[:-1]]), target, live

    def run(self, before: np.ndarray, state: np.ndarray) -> list[np.ndarray]:
        """States, old states, update and reset gates, candidates and their recurrent part, as (step, unit, lane).

        A document starts from a state of zero: its first input is the end before it.
        """
        steps, lanes = before.shape
        kept = [np.empty((steps, HIDDEN, lanes), np.float32) for _ in range(6)]
        states, old, update, reset, fresh, carried = kept
        into = np.ascontiguousarray(self.own["inputs"][before].transpose(0, 2, 1))
        mix, h = np.ascontiguousarray(self.own["state"].T), HIDDEN
        for t in range(steps):
            np.multiply(state, before[t] != END, out=old[t])
            inner = mix @ old[t]
            gates = into[t, :2 * h] + inner[:2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update[t], reset[t], carried[t] = gates[:h], gates[h:], inner[2 * h:]
            np.tanh(into[t, 2 * h:] + reset[t] * carried[t], out=fresh[t])
            state = np.add(fresh[t], update[t] * (old[t] - fresh[t]), out=states[t])
        return kept

    def score(self, lanes: Lanes) -> np.ndarray:
        """log10 of the chance of each document's codes, the end included."""
        found = np.zeros(lanes.codes.shape, np.float32)
        state = np.zeros((HIDDEN, lanes.codes.shape[1]), np.float32)
        for steps, width, before, target, _ in self.windows(lanes):
            states = self.run(before, state[:, :width])[0]
            state = states[-1]
            found[steps, :width] = self.outputs(_flat(states), target.ravel())[0].reshape(target.shape)
        total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)])
        lane, first, last = lanes.places.T
        return (total[last + 1, lane] - total[first, lane]) / np.log(10)

    def outputs(self, states: np.ndarray, target: np.ndarray, slopes: np.ndarray | None = None,
                live: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The log chance of each target; with ``slopes``, also adds the gradients of the live ones to them."""
        classes = np.where(target < CLASSES * WORDS, target // WORDS, target - CLASSES * WORDS + CLASSES)
        order = np.argsort(classes.astype(np.int8), kind="stable")
        if slopes is not None:
            order = order[live[order]]
        classes, target, states = classes[order], target[order], states[:, order]
        rows = np.arange(len(order))
        logs, back = np.zeros(len(live) if live is not None else len(order), np.float32), None
        chance = _softmax(self.own["to_class"].T @ states + self.own["class_bias"][:, None])
        found = chance[classes, rows]
        if slopes is not None:
            own = views(slopes)
            chance[classes, rows] -= 1
            own["to_class"] += states @ chance.T
            own["class_bias"] += chance.sum(axis=1)
            back = self.own["to_class"] @ chance
        ends = np.searchsorted(classes, np.arange(CLASSES + 1))
        for c in range(CLASSES):
            some = slice(ends[c], ends[c + 1])
            if some.stop > some.start:
                word, near, each = target[some] - c * WORDS, states[:, some], rows[:some.stop - some.start]
                chance = _softmax(self.own["to_word"][c].T @ near + self.own["word_bias"][c][:, None])
                found[some] *= chance[word, each]
                if slopes is not None:
                    chance[word, each] -= 1
                    own["to_word"][c] += near @ chance.T
                    own["word_bias"][c] += chance.sum(axis=1)
                    back[:, some] += self.own["to_word"][c] @ chance
        logs[order] = np.log(np.maximum(found, 1e-30))
        if slopes is None:
            return logs, None
        gradient = np.zeros((HIDDEN, len(live)), np.float32)
        gradient[:, order] = back
        return logs, gradient

    def learn(self, lanes: Lanes) -> None:
        """One pass with Adam; gradients go back to the start of a window, states go on."""
        state = np.zeros((HIDDEN, lanes.codes.shape[1]), np.float32)
        mean, square, steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0
        for _, width, before, target, live in self.windows(lanes):
            slopes = np.zeros_like(self.flat)
            kept = self.run(before, state[:, :width])
            state = kept[0][-1]
            _, back = self.outputs(_flat(kept[0]), target.ravel(), slopes, live.ravel())
            self.back_through_time(before, kept, back, slopes)
            slopes /= live.sum()
            steps += 1
            mean += 0.1 * (slopes - mean)
            square += 0.01 * (slopes * slopes - square)
            scale = RATE * min(1.0, live.sum() / (STEPS * LANES)) / (1 - 0.9 ** steps)
            self.flat -= scale * mean / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)

    def back_through_time(self, before: np.ndarray, kept: list[np.ndarray], back: np.ndarray,
                          slopes: np.ndarray) -> None:
        _, old, update, reset, fresh, carried = kept
        own, mix, h = views(slopes), self.own["state"], HIDDEN
        steps, lanes = before.shape
        back = back.reshape(h, steps, lanes)
        into = np.empty((3 * h, steps, lanes), np.float32)
        later = np.zeros((h, lanes), np.float32)
        for t in range(steps - 1, -1, -1):
            slope = back[:, t] + later
            keep = slope * update[t]
            candidate = (slope - keep) * (1 - fresh[t] * fresh[t])
            inner = np.empty((3 * h, lanes), np.float32)
            inner[:h] = keep * (1 - update[t]) * (old[t] - fresh[t])
            inner[2 * h:] = candidate * reset[t]
            inner[h:2 * h] = inner[2 * h:] * carried[t] * (1 - reset[t])
            into[:2 * h, t], into[2 * h:, t] = inner[:2 * h], candidate
            own["state"] += old[t] @ inner.T
            later = (keep + mix @ inner) * (before[t] != END)
        codes = before.ravel()
        order = np.argsort(codes, kind="stable")
        starts = np.nonzero(np.diff(codes[order], prepend=-1))[0]
        by_token = into.reshape(3 * h, -1).T[order]
        own["inputs"][codes[order[starts]]] += np.add.reduceat(by_token, starts)
