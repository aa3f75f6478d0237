"""A small gated recurrent language model over token ids, in numpy.

Many texts run side by side in lanes, one after another in each, so that a step
is a few array operations; a lane's state starts anew with each text and is
carried over window borders within it.  The output is factored: a class first,
then one of the class's tokens.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

CLASSES = MEMBERS = 64
VOCABULARY = CLASSES * MEMBERS
HIDDEN = 24
LANES = 256
#: Steps that an error is traced back through while all lanes are in use, and more when fewer are.
WINDOW = 16
#: Steps dealt out together, and the most in a window.
STEPS = 256
#: Scores are held between this and its negative, so that their exponentials fit single precision.
LARGEST = np.float32(40)
#: The id that ends each text, and so also stands before it.
END = 0

Weights = dict[str, np.ndarray]
#: Of each part of the weights, the rows that a window touched and their slopes.  All other slopes are zero.
Slopes = dict[str, tuple[np.ndarray | slice, np.ndarray]]


_ROOM: dict[str, np.ndarray] = {}


def _room(name: str, *shape: int) -> np.ndarray:
    """Space for passing results, with any numbers in it.  The next window uses it again, which spares asking for memory each time."""
    size = math.prod(shape)
    if name not in _ROOM or _ROOM[name].size < size:
        _ROOM[name] = np.empty(size, np.float32)
    return _ROOM[name][:size].reshape(shape)


def new_weights(seed: int = 1) -> Weights:
    draw = lambda *shape: np.random.default_rng(seed + len(shape) * 7 + shape[-1]).normal(0, 0.1, shape).astype(np.float32)
    return {"input": draw(VOCABULARY, 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN), "class": draw(HIDDEN, CLASSES),
            "class_bias": np.zeros(CLASSES, np.float32), "member": draw(CLASSES, HIDDEN, MEMBERS),
            "member_bias": np.zeros((CLASSES, MEMBERS), np.float32)}


class Block(NamedTuple):
    """Steps of all lanes in use: each step's token, the one before it, its text's number (-1: none) and whether the text goes on."""

    ids: np.ndarray
    before: np.ndarray
    texts: np.ndarray
    goes_on: np.ndarray
    #: which lanes of the block before are still in use
    lanes: np.ndarray


def blocks(texts: Iterable[np.ndarray]) -> Iterator[Block]:
    """Deal texts into lanes as they come: a lane takes the next text when its last one ends.

    Only the texts in the lanes are held, so neither their number nor a long
    one among short ones costs memory.
    """
    waiting = enumerate(texts)
    own: list[tuple[int, np.ndarray]] = [(-1, np.empty(0, np.int32))] * LANES
    last_text, last_id = np.full(LANES, -1), np.zeros(LANES, np.int32)
    while True:
        ids, numbers = np.full((len(own), STEPS), END, np.int32), np.full((len(own), STEPS), -1)
        free = [(0, lane) for lane in range(len(own))]  # the lane that is free first takes the next text
        while free:
            at, lane = heapq.heappop(free)
            number, rest = own[lane] if len(own[lane][1]) else next(waiting, (-1, own[lane][1]))
            if number < 0:
                own[lane] = number, rest
                continue
            n = min(len(rest), STEPS - at)
            ids[lane, at:at + n], numbers[lane, at:at + n] = rest[:n], number
            own[lane] = number, rest[n:]
            if at + n < STEPS:
                heapq.heappush(free, (at + n, lane))
        lanes = np.flatnonzero(numbers[:, 0] >= 0)  # the others are done, and no text is waiting
        if not len(lanes):
            return
        own = [own[lane] for lane in lanes]
        used = (numbers >= 0).sum(axis=1).max()
        ids, numbers = ids[lanes, :used].T, numbers[lanes, :used].T
        goes_on = numbers == np.vstack((last_text[lanes], numbers[:-1]))
        before = np.where(goes_on, np.vstack((last_id[lanes], ids[:-1])), END)
        last_text, last_id = numbers[-1], ids[-1]
        yield Block(ids, before, numbers, goes_on[:, :, None].astype(np.float32), lanes)


def _windows(block: Block) -> Iterator[slice]:
    """The block's steps in windows of about as many tokens each, however few lanes are in use."""
    size = min(STEPS, WINDOW * LANES // len(block.lanes))
    return (slice(at, at + size) for at in range(0, len(block.ids), size))


def _forward(weights: Weights, before: np.ndarray, goes_on: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """The states after each of a window's steps, and what tracing them back takes."""
    h, states, trace = state, np.empty((*before.shape, HIDDEN), np.float32), []
    # each gate's numbers lie together; a gate is (1 + tanh(x / 2)) / 2, so its share of the weights is halved beforehand
    inputs = _room("inputs", len(before), 3, before.shape[1], HIDDEN)
    weights["input"].reshape(-1, HIDDEN).take(3 * before[:, None] + np.arange(3)[:, None], axis=0, out=inputs, mode="clip")
    own_weights = weights["state"].copy()
    inputs[:, :2] *= 0.5
    own_weights[:, :2 * HIDDEN] *= 0.5
    for given, goes, after in zip(inputs, goes_on, states):
        h = h * goes
        own = (h @ own_weights).reshape(-1, 3, HIDDEN).transpose(1, 0, 2).copy()
        gates = given[:2]
        gates += own[:2]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates
        new = reset * own[2]
        new += given[2]
        np.tanh(new, out=new)
        trace.append((h, keep, reset, new, own[2]))
        np.subtract(h, new, out=after)
        after *= keep
        after += new
        h = after
    return states, trace


def _softmax(scores: np.ndarray, wanted: np.ndarray, shares: bool) -> np.ndarray:
    """Natural log probability of the wanted columns.  With ``shares``, ``scores`` become all probabilities, less 1 where wanted."""
    if scores.max() > LARGEST or scores.min() < -LARGEST:
        np.clip(scores, -LARGEST, LARGEST, out=scores)
    flat = np.arange(0, scores.size, scores.shape[1]) + wanted
    own = scores.reshape(-1).take(flat)
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    if shares:
        scores *= (1 / total)[:, None]
        scores.reshape(-1)[flat] -= 1
    return own - np.log(total)


def _output(weights: Weights, h: np.ndarray, ids: np.ndarray, slopes: Slopes | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probabilities of ``ids`` after states ``h``; with ``slopes``, sets its output part and gives the slopes of ``h``."""
    classes, members = np.divmod(ids, MEMBERS)
    order = np.argsort(classes.astype(np.uint8), kind="stable")  # each class's rows lie together
    edges = np.concatenate(([0], np.cumsum(np.bincount(classes, minlength=CLASSES))))
    found = np.flatnonzero(np.diff(edges))
    own = [slice(a, b) for a, b in zip(edges[found].tolist(), edges[found + 1].tolist())]
    # the scores of the classes and those of a class's members come from one product; a last 1 in each state takes in the biases
    joined = _room("joined", len(found), HIDDEN + 1, 2, MEMBERS)
    joined[:, :-1, 0], joined[:, -1, 0] = weights["class"], weights["class_bias"]
    joined[:, :-1, 1], joined[:, -1, 1] = weights["member"][found], weights["member_bias"][found]
    joined = joined.reshape(len(found), HIDDEN + 1, 2 * MEMBERS)
    states, scores = _room("states", len(h), HIDDEN + 1), _room("scores", len(h), 2 * MEMBERS)
    states[:, :-1], states[:, -1] = h.take(order, axis=0), 1
    for rows, both in zip(own, joined):
        np.matmul(states[rows], both, out=scores[rows])
    wanted = np.stack((classes, members), axis=1).take(order, axis=0).ravel()
    sorted_logs = _softmax(scores.reshape(-1, MEMBERS), wanted, slopes is not None).reshape(-1, 2).sum(axis=1)
    logs = np.empty_like(sorted_logs)
    logs[order] = sorted_logs
    if slopes is None:
        return logs, None
    sorted_back, of_both = _room("back", len(h), HIDDEN), _room("of_both", *joined.shape)
    for rows, both, slope in zip(own, joined, of_both):
        np.matmul(states[rows].T, scores[rows], out=slope)
        np.matmul(scores[rows], both[:-1].T, out=sorted_back[rows])
    of_classes, of_members = of_both[:, :, :MEMBERS].sum(axis=0), of_both[:, :, MEMBERS:]
    slopes["class"], slopes["class_bias"] = (slice(None), of_classes[:-1]), (slice(None), of_classes[-1])
    slopes["member"], slopes["member_bias"] = (found, of_members[:, :-1]), (found, of_members[:, -1])
    back = np.empty_like(sorted_back)
    back[order] = sorted_back
    return logs, back


def _backward(weights: Weights, before: np.ndarray, goes_on: np.ndarray, trace: list, back: np.ndarray, slopes: Slopes) -> None:
    """Trace the states' slopes back through the window's steps, and set the slopes of the inputs and of the states' weights."""
    later, states = np.zeros_like(back[0]), np.stack([h for h, *_ in trace])
    # side by side: the slopes of new, keep and reset, as the inputs take them, and that of new as the state's weights take it
    given = _room("given", *before.shape, 4 * HIDDEN)
    of_new, of_keep, of_reset, through_reset = (given[:, :, i * HIDDEN:(i + 1) * HIDDEN] for i in range(4))
    from_state = weights["state"].T.copy()
    for t in range(len(before) - 1, -1, -1):
        h, keep, reset, new, own = trace[t]
        later += back[t]
        kept = later * keep
        fresh = later - kept
        slope = new * new
        np.subtract(1, slope, out=slope)
        fresh *= slope
        of_new[t] = fresh
        np.subtract(h, new, out=slope)
        slope *= kept
        np.subtract(1, keep, out=keep)
        np.multiply(slope, keep, out=of_keep[t])
        fresh *= reset
        through_reset[t] = fresh
        fresh *= own
        np.subtract(1, reset, out=reset)
        np.multiply(fresh, reset, out=of_reset[t])
        np.matmul(given[t, :, HIDDEN:], from_state, out=later)
        later += kept
        later *= goes_on[t]
    given = given.reshape(-1, 4 * HIDDEN)
    slopes["state"] = slice(None), states.reshape(-1, HIDDEN).T @ given[:, HIDDEN:]
    flat = before.ravel().astype(np.uint16)
    order = np.argsort(flat, kind="stable")
    tokens = flat[order]
    firsts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    # pairs of numbers are added as one complex number, in half the time
    ordered = given.take(order, axis=0, out=_room("ordered", *given.shape), mode="clip")
    inputs = np.add.reduceat(ordered[:, :3 * HIDDEN].view(np.complex64), firsts).view(np.float32)
    slopes["input"] = tokens[firsts], np.roll(inputs, -HIDDEN, axis=1)


def train(weights: Weights, sums: Weights, texts: Iterable[np.ndarray], rate: float) -> None:
    """One pass over ``texts``, changing ``weights`` after each window; ``sums`` are the squared slopes so far (Adagrad)."""
    state = np.zeros((LANES, HIDDEN), np.float32)
    for block in blocks(texts):
        state = state[block.lanes]
        for steps in _windows(block):
            before, goes_on, used = block.before[steps], block.goes_on[steps], np.flatnonzero(block.texts[steps] >= 0)
            states, trace = _forward(weights, before, goes_on, state)
            state = states[-1]
            slopes: Slopes = {}
            back = np.zeros_like(states)
            _, back.reshape(-1, HIDDEN)[used] = _output(weights, states.reshape(-1, HIDDEN).take(used, axis=0), block.ids[steps].take(used), slopes)
            _backward(weights, before, goes_on, trace, back, slopes)
            for name, (rows, slope) in slopes.items():
                if len(slope) == len(weights[name]):
                    rows = slice(None)  # all of them, in order
                slope *= np.float32(1 / np.sqrt(len(used)))
                squares = np.multiply(slope, slope, out=_room("squares", *slope.shape))
                squares += sums[name][rows]
                sums[name][rows] = squares
                squares += np.float32(1e-6)
                slope /= np.sqrt(squares, out=squares)
                slope *= np.float32(rate)
                weights[name][rows] -= slope


def log_probabilities(weights: Weights, texts: Iterable[np.ndarray]) -> Iterator[tuple[int, float]]:
    """The number and natural log probability of each whole text, as soon as it ends; none of them may be empty."""
    state, found = np.zeros((LANES, HIDDEN), np.float32), defaultdict(float)
    for block in blocks(texts):
        state, logs, used = state[block.lanes], [], block.texts >= 0
        for steps in _windows(block):
            states, _ = _forward(weights, block.before[steps], block.goes_on[steps], state)
            state = states[-1]
            logs.append(_output(weights, states[used[steps]], block.ids[steps][used[steps]])[0])
        numbers, place = np.unique(block.texts[used], return_inverse=True)
        for number, log in zip(numbers.tolist(), np.bincount(place, np.concatenate(logs)).tolist()):
            found[number] += log
        going_on = set(block.texts[-1].tolist())
        for number in [n for n in found if n not in going_on]:
            yield number, found.pop(number)
    yield from found.items()
