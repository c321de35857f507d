"""External-memory suffix array construction for one shard by induced sorting (SA-IS).

A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, a
forward scan of a priority queue sorts the L-type suffixes and a backward scan sorts the S-type
ones. The LMS suffixes are sorted by ranking the LMS substrings and recursing on the reduced text
(Nong, Zhang and Chan, 2009). Each queued suffix carries its longest common prefix (LCP) with the
previous one, which is used to derive the LCP of the suffix it induces (Bingmann, Fischer and
Osipov, 2013).

All steps run in chunks, so memory usage does not grow with the shard size.
"""

import os
import tempfile
import weakref
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scoreloom.llm import ragged

MAX_DEPTH = np.iinfo(np.int16).max - 1

_UNKNOWN = -1
_VACANT = -1


class SpillAllocator:
    """Allocates arrays in memory up to a budget, then spills to memory-mapped files.

    The files are anonymous, so they are deleted when the array is freed or the process exits. If
    ``spill_dir`` is None, all arrays stay in memory.
    """

    def __init__(self, spill_dir: str | None, memory_bytes: int, chunk: int = 1 << 17):
        self.chunk, self.spilled_bytes = chunk, 0
        self._folder, self._free = spill_dir, memory_bytes

    def zeros(self, length: int, dtype=np.int64) -> np.ndarray:
        """Allocate a zero-filled array."""
        n_bytes = length * np.dtype(dtype).itemsize
        if n_bytes <= self._free or self._folder is None:
            array = np.zeros(length, dtype)
            self._free -= n_bytes
            weakref.finalize(array, self._release, n_bytes)
            return array
        self.spilled_bytes += n_bytes
        os.makedirs(self._folder, exist_ok=True)
        with tempfile.TemporaryFile(dir=self._folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def join(self, arrays: Sequence[np.ndarray]) -> np.ndarray:
        """Concatenate arrays into a newly allocated array."""
        return np.concatenate(
            arrays, out=self.zeros(sum(map(len, arrays)), arrays[0].dtype)
        )

    def chunks(self, length: int) -> list[slice]:
        """Return consecutive chunk-sized slices covering an array of the given length."""
        return [
            slice(start, min(start + self.chunk, length))
            for start in range(0, length, self.chunk)
        ]

    def _release(self, n_bytes: int) -> None:
        self._free += n_bytes


class SuffixQueue:
    """A disk-backed monotone priority queue of suffixes and their LCP values.

    The number of suffixes per priority is known in advance, so each priority has a preallocated
    bucket that is filled in insertion order. All entries before the first empty slot are final and
    can be dequeued as one batch. Once drained, the backing array holds the full sorted order.
    """

    def __init__(self, bucket_sizes: np.ndarray, allocator: SpillAllocator):
        self._tails = allocator.zeros(len(bucket_sizes) + 1)
        self._chunk = allocator.chunk
        np.cumsum(bucket_sizes, out=self._tails[1:])
        self.suffixes = allocator.zeros(int(self._tails[-1]))
        self.common = allocator.zeros(len(self.suffixes), np.int16)
        self.suffixes[:], self.common[:] = _VACANT, _UNKNOWN

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Enqueue suffixes already grouped by priority. The first LCP of each group is unknown."""
        starts, sizes = ragged.runs(priorities)
        buckets = priorities[starts]
        slots = np.repeat(self._tails[buckets] - starts, sizes) + np.arange(
            len(suffixes)
        )
        self._tails[buckets] += sizes
        self.suffixes[slots] = suffixes
        if lcp is not None:
            self.common[slots] = lcp
            self.common[slots[starts]] = _UNKNOWN

    def drain(self) -> Iterator[slice]:
        """Yield batches of slots in priority order. Later suffixes may be pushed between batches."""
        head, lookahead = 0, self._chunk
        while head < len(self.suffixes):
            window = self.suffixes[head : head + lookahead]
            min_index = int(window.argmin())
            n_ready = min_index if window[min_index] == _VACANT else len(window)
            if not n_ready:
                raise RuntimeError("a suffix that was counted has not been pushed")
            yield slice(head, head + n_ready)
            head = head + n_ready
            lookahead = min(4 * n_ready + 1024, self._chunk)


def build_suffix_array(
    text: np.ndarray, max_lcp: int, allocator: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a byte array, with LCPs capped at ``max_lcp``."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int16)
    queue = _RecursionLevel(text, 256, allocator).sort(
        _CommonPrefixes(text, max_lcp, allocator)
    )
    # The final scan produces descending order, so reverse it.
    return queue.suffixes[::-1], allocator.join(
        [np.zeros(1, np.int16), queue.common[:0:-1]]
    )


class _CommonPrefixes:
    """Computes LCP values, capped at ``max_lcp`` bytes."""

    def __init__(self, text: np.ndarray, max_lcp: int, allocator: SpillAllocator):
        self._length, self._depth = len(text), max_lcp
        padded = allocator.join([text, np.zeros(max_lcp, np.uint8)])
        self._windows = sliding_window_view(padded, max_lcp + 1)

    def settle(self, queue: SuffixQueue, batch: slice) -> None:
        """Compute unknown LCPs (LMS suffixes and push boundaries) by direct text comparison."""
        slots = batch.start + np.flatnonzero(queue.common[batch] == _UNKNOWN)
        current = queue.suffixes[slots]
        previous = queue.suffixes[np.maximum(slots - 1, 0)]
        mismatches = self._windows[current] != self._windows[previous]
        mismatches[:, -1] = True
        remaining = self._length - np.maximum(current, previous)
        queue.common[slots] = np.minimum(mismatches.argmax(axis=1), remaining)

    def extend(self, lcp: np.ndarray, inducers: np.ndarray) -> np.ndarray:
        """Return the LCPs of induced suffixes: 1 plus the range minimum between their inducers."""
        starts = np.minimum(np.roll(inducers, 1) + 1, inducers)
        level = np.frexp(inducers - starts + 1)[1] - 1
        sparse_table = np.tile(lcp, (level.max(initial=0) + 1, 1))
        for row in range(1, len(sparse_table)):
            half = 1 << row - 1
            np.minimum(
                sparse_table[row - 1, :-half],
                sparse_table[row - 1, half:],
                out=sparse_table[row, :-half],
            )
        range_min = np.minimum(
            sparse_table[level, starts],
            sparse_table[level, inducers + 1 - (1 << level)],
        )
        return np.minimum(range_min + 1, self._depth)


class _RecursionLevel:
    """One SA-IS recursion level. A suffix's key is twice its first symbol, plus 1 if S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, allocator: SpillAllocator):
        self._space = allocator
        self._top = 2 * alphabet_size - 1
        self._keys = allocator.zeros(
            len(text), np.int16 if alphabet_size <= 1 << 14 else np.int64
        )
        self._sizes = allocator.zeros(2 * alphabet_size)
        next_key = -2
        for chunk in reversed(allocator.chunks(len(text))):
            starts, lengths = ragged.runs(text[chunk])
            symbols = text[chunk][starts].astype(np.int64)
            is_s_type = 2 * symbols < np.append(2 * symbols[1:], next_key)
            self._keys[chunk] = np.repeat(2 * symbols + is_s_type, lengths)
            np.add.at(self._sizes, 2 * symbols + is_s_type, lengths)
            next_key = self._keys[chunk.start]

        lms_suffixes = allocator.zeros(len(text) // 2)
        count = 0
        for chunk in allocator.chunks(len(text)):
            chunk_lms = self._valleys_among(np.arange(chunk.start, chunk.stop))
            lms_suffixes[count : count + len(chunk_lms)] = chunk_lms
            count += len(chunk_lms)
        self._valleys = lms_suffixes[:count]

    def sort(self, lcp_builder: _CommonPrefixes | None = None) -> SuffixQueue:
        """Return a queue holding all suffixes in descending order."""
        ranks, n_distinct = self._name_stretches(
            self._induce(self._valleys).suffixes[::-1]
        )
        sorted_lms = self._space.zeros(len(ranks))
        if n_distinct < len(ranks):
            lms_order = _sort_reduced_text(ranks, n_distinct, self._space)
            for chunk in self._space.chunks(len(ranks)):
                sorted_lms[chunk] = self._valleys[lms_order[chunk]]
        else:
            for chunk in self._space.chunks(len(ranks)):
                sorted_lms[ranks[chunk]] = self._valleys[chunk]
        return self._induce(sorted_lms, lcp_builder)

    def _valleys_among(self, suffixes: np.ndarray) -> np.ndarray:
        is_lms = (self._keys[suffixes] & 1) > (self._keys[suffixes - 1] & 1)
        return suffixes[is_lms & (suffixes > 0)]

    def _induce(
        self, lms_suffixes: np.ndarray, lcp_builder: _CommonPrefixes | None = None
    ) -> SuffixQueue:
        keys, allocator = self._keys, self._space
        bucket_sizes = allocator.join([self._sizes])
        bucket_sizes[1::2] = 0
        for chunk in allocator.chunks(len(lms_suffixes)):
            np.add.at(bucket_sizes, keys[lms_suffixes[chunk]], 1)
        forward_queue = SuffixQueue(bucket_sizes, allocator)
        forward_queue.push(keys[-1:], np.array([len(keys) - 1]), None)
        for chunk in allocator.chunks(len(lms_suffixes)):
            seeds = lms_suffixes[chunk][
                keys[lms_suffixes[chunk]].argsort(kind="stable")
            ]
            forward_queue.push(keys[seeds], seeds, None)
        self._sweep(forward_queue, False, lcp_builder)

        backward_queue = SuffixQueue(self._sizes[::-1], allocator)
        for chunk in reversed(allocator.chunks(len(forward_queue.suffixes))):
            l_type_indices = np.flatnonzero(
                keys[forward_queue.suffixes[chunk]] & 1 == 0
            )[::-1]
            seeds = forward_queue.suffixes[chunk][l_type_indices]
            lcp = (
                np.roll(forward_queue.common[chunk], -1)[l_type_indices]
                if lcp_builder
                else None
            )
            backward_queue.push(self._top - keys[seeds], seeds, lcp)
        self._sweep(backward_queue, True, lcp_builder)
        return backward_queue

    def _sweep(
        self, queue: SuffixQueue, s_type: bool, lcp_builder: _CommonPrefixes | None
    ) -> None:
        """Scan the suffixes in order and enqueue their predecessors of the given type (S or L)."""
        for batch in queue.drain():
            predecessors = queue.suffixes[batch] - 1
            keys = self._keys[predecessors]
            inducers = ((keys & 1 == s_type) & (predecessors >= 0)).nonzero()[0]
            inducers = inducers[keys[inducers].argsort(kind="stable")]
            lcp = None
            if lcp_builder:
                lcp_builder.settle(queue, batch)
                lcp = lcp_builder.extend(queue.common[batch], inducers)
            priorities = self._top - keys[inducers] if s_type else keys[inducers]
            queue.push(priorities, predecessors[inducers], lcp)

    def _name_stretches(self, partially_sorted: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        allocator, count = self._space, len(self._valleys)
        lms_index_lookup = allocator.zeros(len(self._keys) // 2 + 1)
        for chunk in allocator.chunks(count):
            lms_index_lookup[self._valleys[chunk] >> 1] = np.arange(
                chunk.start, chunk.stop
            )
        # The last LMS substring extends to the end of the text, so it is always unique.
        ranks = allocator.zeros(count)
        n_distinct = 0
        previous = count - 1
        for chunk in allocator.chunks(len(partially_sorted) if count else 0):
            lms_indices = np.append(
                previous,
                lms_index_lookup[self._valleys_among(partially_sorted[chunk]) >> 1],
            )
            is_new = ~self._equal_neighbours(lms_indices)
            ranks[lms_indices[1:]] = n_distinct - 1 + np.cumsum(is_new)
            n_distinct = n_distinct + int(is_new.sum())
            previous = lms_indices[-1]
        return ranks, n_distinct

    def _equal_neighbours(self, lms_indices: np.ndarray) -> np.ndarray:
        starts = self._valleys[lms_indices]
        lengths = self._valleys.take(lms_indices + 1, mode="clip") - starts
        is_equal = (lengths[1:] == lengths[:-1]) & (lengths[1:] > 0)
        pending, offset = np.flatnonzero(is_equal), 0
        while len(pending):
            matches = (
                self._keys[starts[pending] + offset]
                == self._keys[starts[pending + 1] + offset]
            )
            is_equal[pending[~matches]] = False
            pending = pending[matches & (lengths[pending] > offset)]
            offset = offset + 1
        return is_equal


def _sort_reduced_text(
    reduced_text: np.ndarray, alphabet_size: int, allocator: SpillAllocator
) -> np.ndarray:
    """Return the suffix array of a reduced text, recursing until the text fits in one chunk.

    On a short text of mostly unique symbols, induced sorting advances only a few suffixes per
    batch, so the base case uses prefix doubling instead.
    """
    if len(reduced_text) > allocator.chunk:
        return (
            _RecursionLevel(reduced_text, alphabet_size, allocator)
            .sort()
            .suffixes[::-1]
        )
    ranks, prefix_length = reduced_text, 1
    while ranks.max() < len(reduced_text) - 1:
        next_ranks = np.append(
            ranks[prefix_length:] + 1, np.zeros(prefix_length, np.int64)
        )
        _, ranks = np.unique(
            ranks * (len(reduced_text) + 1) + next_ranks, return_inverse=True
        )
        prefix_length *= 2
    return ranks.argsort()
