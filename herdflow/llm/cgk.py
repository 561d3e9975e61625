"""Bit-sampling LSH on the CGK embedding, to find candidate approximate matches of items in a text.

The embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a word sequence.
Each step emits the current word, and a random bit that depends only on the step and that word
decides whether to advance. Walks over two similar sequences diverge at an edit and quickly
realign, so a small edit distance becomes a small Hamming distance between their outputs.
A few sampled steps of the output then form a locality-sensitive key.

Words are represented as unsigned 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from herdflow.llm.words import lengths_to_offsets, mix64, hash_pairs, expand_ranges

# A word's random bits come from one 64-bit hash, and a walk averages two steps per word.
WALK_STEPS = 64
MAX_WINDOW_SIZE = WALK_STEPS // 2
SAMPLED_STEPS = 3
TABLES_PER_WINDOW_SIZE = 6
MAX_REPETITIONS = 200
TRIALS_PER_WINDOW_SIZE = 400
# These bound memory use regardless of text length or how many items share a phrase with the text.
WINDOWS_AT_ONCE = 1 << 16
COLLISIONS_AT_ONCE = 1 << 19
_MERGE_STEPS = (2, 6, 14, 30)
_PREFILTER_BITS = 16

Candidates = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def get_window_size(words: int) -> int:
    """Return the largest power of two that fits an item's word count, up to ``MAX_WINDOW_SIZE``."""
    return min(1 << (int(words).bit_length() - 1), MAX_WINDOW_SIZE)


class Embedding:
    """CGK walks from ascending ``starts``. Walks that meet never diverge and are deduplicated."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, seed: int, num_steps: int
    ):
        random_bits = mix64(words ^ np.uint64(seed))
        self.positions, self.merged_into = [], {}
        positions = starts
        for step in range(num_steps):
            if step % 8 == 0:
                # The trailing zero is a sentinel that stops walks at the end of the input.
                advance_bits = np.append(
                    (random_bits >> step).astype(np.uint8), np.uint8(0)
                )
            if step in _MERGE_STEPS:
                is_first = np.concatenate([[True], positions[1:] != positions[:-1]])
                self.merged_into[step], positions = np.cumsum(
                    is_first
                ) - 1, positions.take(np.flatnonzero(is_first))
            self.positions.append(positions)
            positions = positions + (advance_bits.take(positions) >> step % 8 & 1)

    def follow(self, walk_ids: np.ndarray, from_step: int, to_step: int) -> np.ndarray:
        """Map walk IDs at ``from_step`` to their IDs at ``to_step``, accounting for merges."""
        for step, merged_into in self.merged_into.items():
            if from_step < step <= to_step:
                walk_ids = merged_into.take(walk_ids)
        return walk_ids


@dataclass(frozen=True)
class Table:
    """LSH table of item windows, keyed by the words their embeddings emit at ``steps``.

    ``sieves`` is a per-step prefilter on the low bits of the indexed words, which prunes most walks
    at their first word. ``places`` is the offset of each key's last word in the concatenated items.
    """

    steps: Sequence[int]
    sieves: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def build(
        cls,
        words: np.ndarray,
        embedding: Embedding,
        item_ends: np.ndarray,
        steps: Sequence[int],
    ) -> "Table":
        """Build a table, skipping windows whose walk passes the item's end by the last sampled step."""
        walk_ids = np.arange(len(item_ends))
        offsets = np.stack(
            [embedding.positions[s][embedding.follow(walk_ids, 0, s)] for s in steps]
        )
        offsets = offsets[:, offsets[-1] < item_ends]
        prefilters = np.zeros((len(steps), 1 << _PREFILTER_BITS), bool)
        np.put_along_axis(prefilters, words[offsets].astype(np.uint16), True, axis=1)
        keys = _compute_hash_keys(words[offsets])
        order = np.argsort(keys)
        return cls(steps, prefilters, keys[order], offsets[-1][order])

    def buckets(
        self, words: np.ndarray, low_bits: np.ndarray, embedding: Embedding
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the text's keys and return their last-word positions, bucket starts and sizes."""
        prev_step = self.steps[0]
        positions = embedding.positions[prev_step]
        walk_ids = np.flatnonzero(self.sieves[0].take(low_bits.take(positions)))
        sampled = [positions.take(walk_ids)]
        for step, prefilter in zip(self.steps[1:], self.sieves[1:]):
            walk_ids = embedding.follow(walk_ids, prev_step, step)
            positions = embedding.positions[step].take(walk_ids)
            matches = np.flatnonzero(prefilter.take(low_bits.take(positions)))
            prev_step, walk_ids, sampled = (
                step,
                walk_ids[matches],
                [p[matches] for p in (*sampled, positions)],
            )
        keys = _compute_hash_keys(words[np.stack(sampled)])
        bucket_starts = np.searchsorted(self.keys, keys)
        return (
            sampled[-1],
            bucket_starts,
            np.searchsorted(self.keys, keys, "right") - bucket_starts,
        )


Repetition = tuple[int, list[Table]]


def _compute_hash_keys(sampled_words: np.ndarray) -> np.ndarray:
    keys = sampled_words[0]
    for words in sampled_words[1:]:
        keys = hash_pairs(keys, words)
    return keys


class WindowIndex:
    """LSH index of non-empty items, with enough repetitions to reach ``target_recall``.

    Recall is estimated per window size on copies of the items with as many random edits as
    ``edit_limits`` allows. ``recall`` is the lowest estimate. Exact matches are always found.
    """

    def __init__(
        self, items: Sequence[np.ndarray], edit_limits: np.ndarray, target_recall: float
    ):
        self.words = np.concatenate(items)
        self.bounds = lengths_to_offsets([len(item) for item in items])
        self.sizes = np.array([get_window_size(len(item)) for item in items])
        self.repetitions: list[Repetition] = []
        rng = np.random.default_rng(0)
        trials = _RecallTrials(items, self.sizes, edit_limits, rng)
        self.recall = 0.0
        while not self.repetitions or self.recall < target_recall:
            if len(self.repetitions) == MAX_REPETITIONS:
                raise ValueError(
                    f"recall stays at {self.recall:.2f}; allow fewer edits"
                )
            self.repetitions.append(self._repetition(rng))
            self.recall = trials.record(
                self._candidates(trials.words, self.repetitions[-1:])
            )

    def item(self, index: int) -> np.ndarray:
        return self.words[self.bounds[index] : self.bounds[index + 1]]

    def candidates(self, words: np.ndarray) -> Candidates:
        """Embed the window that starts at each word, and look it up in every table.

        Yields all collisions in chunks of bounded size. Each collision gives the item index, the
        text position of a word shared with the item, and the item's implied start position.
        """
        return self._candidates(words, self.repetitions)

    def _candidates(
        self, words: np.ndarray, repetitions: Sequence[Repetition]
    ) -> Candidates:
        start, chunk_size = 0, WINDOWS_AT_ONCE
        while chunk_size := min(chunk_size, len(words) - start):
            hits = list(
                _look_up(
                    words[start : start + chunk_size + WALK_STEPS],
                    chunk_size,
                    repetitions,
                )
            )
            load_factor = (
                sum(bucket_sizes.sum() for *_, bucket_sizes in hits)
                / COLLISIONS_AT_ONCE
            )
            if load_factor > 1 and chunk_size > 1:
                chunk_size //= 2
                continue
            collisions = [
                (
                    start + np.repeat(positions, bucket_sizes),
                    table.places[expand_ranges(bucket_starts, bucket_sizes)],
                )
                for table, positions, bucket_starts, bucket_sizes in hits
            ]
            positions, offsets = np.concatenate(collisions, axis=1)
            item_indices = np.searchsorted(self.bounds, offsets, "right") - 1
            yield item_indices, positions, positions - (
                offsets - self.bounds[item_indices]
            )
            start += chunk_size
            if load_factor < 0.5:
                chunk_size = min(2 * chunk_size, WINDOWS_AT_ONCE)

    def _repetition(self, rng: np.random.Generator) -> Repetition:
        seed, tables = int(rng.integers(1 << 63)), []
        for size in np.unique(self.sizes):
            starts, item_ends = np.array(list(self._windows(size))).T
            embedding = Embedding(self.words, starts, seed, 2 * size)
            spans = [2 * size - size // 4] * TABLES_PER_WINDOW_SIZE
            if not self.repetitions:
                # No walk can leave its window in so few steps, so this table contains every item.
                spans[0] = size
            for span in spans:
                strata = np.arange(SAMPLED_STEPS) + rng.random(SAMPLED_STEPS)
                steps = (strata * span / SAMPLED_STEPS).astype(int).tolist()
                tables.append(Table.build(self.words, embedding, item_ends, steps))
        return seed, tables

    def _windows(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield (window start, item end) for the evenly spaced windows that cover each item."""
        for index in np.flatnonzero(self.sizes == size):
            start, end = self.bounds[index : index + 2]
            for window_start in np.linspace(
                start, end - size, -((start - end) // size), dtype=int
            ):
                yield window_start, end


def _look_up(
    words: np.ndarray, num_windows: int, repetitions: Sequence[Repetition]
) -> Iterator[tuple]:
    """Yield each table with its ``buckets`` for the first ``num_windows`` windows of the text."""
    padded = np.append(words, np.uint64(0))
    low_bits = padded.astype(np.uint16)
    for seed, tables in repetitions:
        num_steps = 1 + max(table.steps[-1] for table in tables)
        embedding = Embedding(words, np.arange(num_windows), seed, num_steps)
        for table in tables:
            yield table, *table.buckets(padded, low_bits, embedding)


class _RecallTrials:
    """Estimates recall on randomly edited copies of items, padded with random words."""

    def __init__(self, items, window_sizes, edit_limits, rng: np.random.Generator):
        size_groups = [
            np.flatnonzero(window_sizes == size) for size in np.unique(window_sizes)
        ]
        self.items = np.concatenate(
            [rng.choice(group, TRIALS_PER_WINDOW_SIZE) for group in size_groups]
        )
        texts = [
            _apply_random_edits(items[index], edit_limits[index], rng)
            for index in self.items
        ]
        self.words = np.concatenate(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self.found = np.zeros(len(self.items), bool)

    def record(self, candidates: Candidates) -> float:
        """Mark the trials that the candidates match and return the lowest recall of any window size."""
        for item_indices, positions, _ in candidates:
            trial_indices = np.searchsorted(self.bounds[:-1], positions, "right") - 1
            self.found[trial_indices[self.items[trial_indices] == item_indices]] = True
        return self.found.reshape(-1, TRIALS_PER_WINDOW_SIZE).mean(axis=1).min()


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, then pad both ends with random words."""
    random_words = rng.integers(1 << 63, size=2 * MAX_WINDOW_SIZE + num_edits).tolist()
    words = item.tolist()
    for position in sorted(
        rng.choice(len(item), num_edits, replace=False), reverse=True
    ):
        new_word = random_words.pop()
        words[position : position + 1] = ([new_word, words[position]], [], [new_word])[
            rng.integers(3)
        ]
    return np.array(
        random_words[:MAX_WINDOW_SIZE] + words + random_words[MAX_WINDOW_SIZE:],
        np.uint64,
    )
