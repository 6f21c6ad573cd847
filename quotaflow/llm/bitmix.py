"""A bit-by-bit text predictor: byte contexts mixed by gated logistic weights.

Each byte of a text is predicted as eight bits, from the last one to five bytes before it, which
reach back across words.  Every predictor counts which bit followed its own context.  The counts
give log-odds, which are added up with weights.  How often the longest context was seen decides
which set of weights is used.  A last table corrects the mixed probability by what really followed
such predictions.

A prediction depends on nothing but the byte and the five before it, together a gram.  So counts
are kept, and bits predicted, once per distinct gram, and no two contexts share a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

PREDICTORS = 5    # one for each length of context
SHARED = 2        # up to this length, contexts are few enough to be sent to every task
GATES = 12
STEPS = 49        # points of the correcting table
REACH = 12        # its highest log-odds; the lowest are as far below 0
ROUNDS = 4        # in which the weights are fitted
PLACES = 1 << 14  # predictions made at once
START = b"\t" * 7  # before a text; neither this nor the end occurs in a word
END = b"\n"


def context_mask(length: int) -> int:
    """The bits of a gram that hold its last byte and ``length`` bytes before."""
    return (1 << 8 * (length + 1)) - 1


def text_grams(words: list[bytes]) -> np.ndarray:
    """One gram for each byte of a text, its end included; single blanks part the words."""
    text = START + b" ".join(words) + END
    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    return (eight & np.uint64(context_mask(PREDICTORS))).astype(np.int64)


def _totals(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each place the sum of ``counts`` over its group; equal groups stand side by side."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.repeat(np.add.reduceat(counts, starts), np.diff(starts, append=len(groups)))


def _bit_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often 0 and 1 followed at each bit of sorted contexts with their byte [bit, key, 0 or 1]."""
    found = np.empty((8, len(keys), 2), np.float32)
    both = _totals(keys >> 8, counts)
    for bit in range(8):
        same = _totals(keys >> (7 - bit), counts)
        ones = (keys >> (7 - bit)) & 1 == 1
        found[bit] = np.stack([np.where(ones, both - same, same), np.where(ones, same, both - same)], axis=-1)
        both = same
    return found


def gram_bits(grams: np.ndarray, counts: np.ndarray,
              shared: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: what followed [predictor, gram, 0 or 1] and the gram's own bit.

    ``grams`` must hold all that have the same SHARED + 1 bytes before the last.  ``shared`` are the
    shorter contexts of all grams, with their counts.
    """
    tables = []
    for length in range(1, PREDICTORS + 1):
        mask = context_mask(length)
        all_keys, times = shared if length <= SHARED else (grams, counts)
        keys, places = np.unique(all_keys & mask, return_inverse=True)
        tables.append((_bit_counts(keys, np.bincount(places, times)), np.searchsorted(keys, grams & mask)))
    for bit in range(8):
        yield np.stack([table[bit][places] for table, places in tables]), (grams >> (7 - bit)) & 1


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.4) / (zeros + 0.4))


def _gate(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(seen + 1).astype(np.int64), GATES - 1)


def _place(odds: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(odds, -REACH, REACH) + REACH) * (STEPS - 1) / (2 * REACH)).astype(np.int64)


@dataclass
class Blend:
    """How log-odds become one chance: ``weights`` [gate, predictor], ``corrected`` [gate, step]."""
    weights: np.ndarray
    corrected: np.ndarray

    def chance(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The chance that the next bit is 1, for log-odds [predictor, place]."""
        total = (odds * self.weights.T.astype(np.float32)[:, gates]).sum(axis=0)
        return np.clip((_sigmoid(total) + self.corrected[gates, _place(total)]) / 2, 1e-9, 1 - 1e-9)


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class Misses:
    """How predictions with some weights differ from what followed; those of several blocks may be added.

    ``curve`` [gate, predictor, predictor] and ``slope`` [gate, predictor] tell where better weights
    lie; ``hits`` [gate, step, bit] counts what followed a prediction.
    """
    curve: np.ndarray
    slope: np.ndarray
    hits: np.ndarray

    @classmethod
    def none(cls) -> Misses:
        return cls(np.zeros((GATES, PREDICTORS, PREDICTORS)), np.zeros((GATES, PREDICTORS)), np.zeros((GATES, STEPS, 2)))

    def add(self, weights: np.ndarray, counts: np.ndarray, ones: np.ndarray, times: np.ndarray) -> None:
        """Predict bits and add what was missed.

        ``counts`` [predictor, place, bit] already holds these bits, so each is first taken out:
        the weights must tell how far counts can be trusted for text they do not hold.  The last
        predictor has the longest context.  ``times`` says how often each bit occurred.
        """
        zero, one = np.maximum(counts[..., 0] - (1 - ones), 0), np.maximum(counts[..., 1] - ones, 0)
        odds, gates = _odds(zero, one), _gate(zero[-1] + one[-1])
        total = (odds * weights.T.astype(np.float32)[:, gates]).sum(axis=0)
        met = (gates * STEPS + _place(total)) * 2 + ones.astype(np.int64)
        self.hits += np.bincount(met, times, self.hits.size).reshape(self.hits.shape)
        chance = _sigmoid(total)
        miss, bend = (ones - chance) * times, np.maximum(chance * (1 - chance), 1e-4) * times
        for gate in np.unique(gates):
            at = gates == gate
            self.slope[gate] += odds[:, at] @ miss[at]
            self.curve[gate] += (odds[:, at] * bend[at]) @ odds[:, at].T


def find_misses(weights: np.ndarray, grams: np.ndarray, counts: np.ndarray,
                shared: tuple[np.ndarray, np.ndarray]) -> Misses:
    """What ``weights`` miss over every occurrence of ``grams``, taken as ``gram_bits`` takes them."""
    known, misses = np.flatnonzero(counts), Misses.none()
    for followed, ones in gram_bits(grams, counts, shared):
        for start in range(0, len(known), PLACES):
            at = known[start:start + PLACES]
            misses.add(weights, followed[:, at], ones[at].astype(np.float32), counts[at])
    return misses


def fit(missed: Callable[[np.ndarray], Misses]) -> Blend:
    """Weights found by Newton's method; ``missed`` gives what weights miss over all grams."""
    weights = np.full((GATES, PREDICTORS), 1 / PREDICTORS)
    for left in reversed(range(ROUNDS)):
        misses = missed(weights)
        if left:
            weights = weights + np.linalg.solve(misses.curve + np.eye(PREDICTORS), misses.slope[..., None])[..., 0]
    steps = _sigmoid(np.linspace(-REACH, REACH, STEPS))
    return Blend(weights, (misses.hits[..., 1] + 20 * steps) / (misses.hits.sum(axis=-1) + 20))


def gram_log10(grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray],
               blend: Blend) -> np.ndarray:
    """log10 probability of each gram's last byte after the bytes before it."""
    logs = np.zeros(len(grams))
    for followed, ones in gram_bits(grams, counts, shared):
        chance = blend.chance(_odds(followed[..., 0], followed[..., 1]), _gate(followed[-1].sum(axis=-1)))
        logs += np.log10(np.where(ones == 1, chance, 1 - chance))
    return logs
