"""A linear-chain conditional random field: training, and Viterbi decoding of many sequences at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights by feature and label, and scores of moving from label to label; the first row holds the start."""
    emit: np.ndarray
    move: np.ndarray


def _steps(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the non-empty sequences, longest first, and how many reach each step."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    reach = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
    return first[:-1][order], reach


def decode(chain: Chain, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best label of each item; sequence i has the items from ``first[i]`` to ``first[i + 1]``."""
    scores = features @ chain.emit
    starts, reach = _steps(first)
    back = np.zeros(scores.shape, np.int8)
    labels = np.zeros(len(scores), np.int8)
    best = chain.move[0] + scores[starts]
    last = best.argmax(axis=1) if len(starts) else np.zeros(0, int)
    for t, n in enumerate(reach[1:], 1):
        ways = best[:n, :, None] + chain.move[1:]
        back[starts[:n] + t] = ways.argmax(axis=1)
        best[:n] = ways.max(axis=1) + scores[starts[:n] + t]
        last[:n] = best[:n].argmax(axis=1)
    for t in range(len(reach) - 1, -1, -1):
        at = starts[:reach[t]] + t
        labels[at] = last[:reach[t]]
        if t:
            last[:reach[t]] = back[at, last[:reach[t]]]
    return labels


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(chain: Chain, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each item's labels, and expected numbers of moves, by the forward-backward algorithm."""
    scores = features @ chain.emit
    starts, reach = _steps(first)
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[starts] = chain.move[0] + scores[starts]
    for t, n in enumerate(reach[1:], 1):
        at = starts[:n] + t
        forward[at] = _total(forward[at - 1][:, :, None] + chain.move[1:], 1) + scores[at]
    moves = np.zeros_like(chain.move)
    for t in range(len(reach) - 1, 0, -1):
        at = starts[:reach[t]] + t
        onward = chain.move[1:] + (scores[at] + backward[at])[:, None, :]
        backward[at - 1] = _total(onward, 2)
        joint = forward[at - 1][:, :, None] + onward
        moves[1:] += np.exp(joint - _total(joint.reshape(len(at), -1), 1)[:, None, None]).sum(axis=0)
    chances = forward + backward
    chances = np.exp(chances - _total(chances, 1)[:, None])
    moves[0] = chances[starts].sum(axis=0)
    return chances, moves


def train(features: np.ndarray, labels: np.ndarray, first: np.ndarray, count: int, *, rounds: int = 150,
          rate: float = 0.1, decay: float = 1e-3) -> Chain:
    """Raise the likelihood of ``labels`` (0 to ``count`` - 1) by gradient steps with momentum; equal input gives equal weights."""
    weights = [np.zeros((features.shape[1], count)), np.zeros((count + 1, count))]
    starts = first[:-1][np.diff(first) > 0]
    inner = np.setdiff1d(np.arange(len(labels)), starts)
    truth = np.eye(count)[labels]
    seen = np.zeros((count + 1, count))
    np.add.at(seen, (labels[inner - 1] + 1, labels[inner]), 1)
    seen[0] = truth[starts].sum(axis=0)
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, rounds + 1 if len(labels) else 1):
        chances, moves = _expected(Chain(*weights), features, first)
        slopes = features.T @ (truth - chances), seen - moves
        for w, slope, m, v in zip(weights, slopes, mean, spread, strict=True):
            slope = slope / len(labels) - decay * w
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            w += rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
    return Chain(*weights)
