"""A linear-chain conditional random field over tokens with sparse features.

A token has a fixed number of active features, each a row of one weight table;
its tag scores are the sum of those rows.  Chains are decoded by Viterbi and
learned by gradient steps on the likelihood of whole chains.
"""

from __future__ import annotations

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
TAGS = 3
NEVER = -1e4
# Longer chains are decoded in stretches of this many tokens, each with so many
# of its neighbours' tokens on either side.
STRETCH, OVERLAP = 1024, 64


def _barred() -> np.ndarray:
    """No token is inside a span that has not begun."""
    barred = np.zeros((TAGS, TAGS))
    barred[OUTSIDE, INSIDE] = NEVER
    return barred


class Crf:
    def __init__(self, features: int):
        self.weights = np.zeros((features, TAGS))
        self.moves = np.zeros((TAGS, TAGS))

    def scores(self, active: np.ndarray) -> np.ndarray:
        """Tag scores of tokens, of which ``active`` has the features on its last axis."""
        return sum(np.take(self.weights, active[..., k], axis=0) for k in range(active.shape[-1]))

    def decode(self, scores: np.ndarray, chain: np.ndarray) -> np.ndarray:
        """Best tags of tokens in order; ``chain`` numbers the chain of each.

        The token before a chain is outside.  Chains run side by side, one
        step per token position.
        """
        tags = np.zeros(len(chain), dtype=np.int64)
        if not len(chain):
            return tags
        moves = self.moves + _barred()
        begin = np.flatnonzero(np.diff(chain, prepend=chain[0] - 1))
        end = np.append(begin[1:], len(chain))
        parts = np.where(end - begin > STRETCH + 2 * OVERLAP, -(-(end - begin) // STRETCH), 1)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin, end, whole = (np.repeat(v, parts) for v in (begin, end, parts == 1))
        # Each stretch settles the tags from ``own`` to ``last`` and reads those from ``first`` on.
        own = begin + number * STRETCH
        last = np.where(whole, end, np.minimum(own + STRETCH, end))
        first = np.maximum(own - OVERLAP, begin)
        sizes = np.minimum(last + OVERLAP, end) - first
        order = np.argsort(-sizes, kind="stable")
        own, last, first, sizes, inner = (v[order] for v in (own, last, first, sizes, first > begin))
        lives = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        back = []
        best = np.where(inner[:, None] | (np.arange(TAGS) == OUTSIDE), 0.0, NEVER)
        for step, live in enumerate(lives):
            paths = best[:live, :, None] + moves
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:live] = paths.max(axis=1) + scores[first[:live] + step]
        now = best.argmax(axis=1)
        for step in range(sizes[0] - 1, -1, -1):
            live = lives[step]
            at = first[:live] + step
            settled = (at >= own[:live]) & (at < last[:live])
            tags[at[settled]] = now[:live][settled]
            now[:live] = back[step][np.arange(live), now[:live]]
        return tags

    def fit(self, active: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.2,
            penalty: float = 1e-3) -> Crf:
        """Learn from chains of one length: ``active`` (chains, tokens, features) and their ``tags``."""
        n, length, width = active.shape
        gold = np.eye(TAGS)[tags]
        gold_moves = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.moves)]
        flat = active.ravel()
        for step in range(1, steps + 1):
            scores, moves = self.scores(active), self.moves + _barred()
            ahead, behind = np.empty((n, length, TAGS)), np.zeros((n, length, TAGS))
            ahead[:, 0] = scores[:, 0] + np.where(np.arange(TAGS) == INSIDE, NEVER, 0)
            for t in range(1, length):
                ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                behind[:, t] = np.logaddexp.reduce(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            share = np.exp(ahead + behind - total[:, None, None])
            pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None]
                           - total[:, None, None, None]).sum(axis=(0, 1))
            wrong = np.repeat((gold - share).reshape(-1, TAGS), width, axis=0)
            slopes = [np.stack([np.bincount(flat, wrong[:, k], len(self.weights)) for k in range(TAGS)], axis=1) / n
                      - penalty * self.weights, (gold_moves - pairs) / n - penalty * self.moves]
            for value, slope, (mean, square) in zip((self.weights, self.moves), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return self
