"""Build the suffix array and LCP array of a text larger than memory, using external induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013), vectorised
with NumPy to process a block of suffixes at a time. LCP stands for longest common prefix.

A suffix is *S-type* if it sorts before the next suffix, otherwise *L-type*. An *LMS* (leftmost S-type) suffix
is an S-type suffix preceded by an L-type one. The LMS suffixes, and every ``_STRIDE``-th suffix after each,
are *samples*.

1. Name the samples lexicographically by their first symbols. If names repeat, recurse on the text of names.
2. Scan the sorted samples in ascending order. Each suffix visited pushes its L-type predecessor onto a
   priority queue, from which it is popped in sorted order.
3. Scan the L-type suffixes in descending order to induce the S-type suffixes in the same way.

Both passes share one range of *keys*: an L-type suffix is keyed by its first symbol, an S-type suffix by
that symbol mirrored into the upper half. The range is partitioned into *buckets*, each of which is either
small enough to sort in memory or has a single key, so that it can be streamed.

Memory use is limited to the workspace budget plus the list of spilled blocks, which stays small until the text is
several times that budget. A run of one frequent symbol takes a step per symbol, so callers should truncate long runs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from barsignal.llm.arrays import change_mask, argsort_rows, shift_right
from barsignal.llm.spill import BucketQueue, TapeLookup, Tape, new_block

_STRIDE = 4

# Fields of a suffix tuple. RUN is the length of its leading run of equal symbols. BEFORE and BEFORE_SLOT
# are the key and bucket slot of its predecessor in the text. COMMON is only added once the suffix is
# sorted, and holds its LCP with the previously emitted suffix.
_KEY, _POSITION, _RUN, _BEFORE, _BEFORE_SLOT, _COMMON = range(6)

# A sample's window is its first _STRIDE + 1 symbols, followed by these fields.
_LAST_IS_SMALL, _LAST_RUN, _WINDOW_POSITION, _SAMPLE_NUMBER = range(
    _STRIDE + 1, _STRIDE + 5
)
_NAMING_FIELDS = _LAST_IS_SMALL + 1


def sort_suffixes(text: Tape, n_symbols: int, max_common: int) -> Tape:
    """Return the suffix positions in sorted order, each with its LCP with the previous suffix.

    Args:
        text: Positive symbols, terminated by a single 0 sentinel.
        n_symbols: The size of the alphabet, which must be small enough to count in memory.
        max_common: Cap on the reported LCP values. It does not affect the sort order.
    """
    buckets = _AlphabetRanges(text.workspace.block_records)
    counts = sum(
        np.bincount(symbols, minlength=n_symbols) for (symbols,) in text.forwards()
    )
    for symbol, count in enumerate(counts):
        buckets.add(symbol, count)
    return _induced_sort(text, [*buckets.starts, n_symbols], max_common)


class _AlphabetRanges:
    """Partitions an alphabet into ranges that have a bounded number of occurrences or a single symbol."""

    def __init__(self, max_size: int):
        self.starts = [0]
        self.size = 0
        self._max_size = max_size

    def add(self, first_symbol: int, count: int) -> None:
        if first_symbol and self.size + count > self._max_size:
            self.starts.append(first_symbol)
            self.size = 0
        self.size += count


def _induced_sort(text: Tape, bounds: list[int], max_common: int) -> Tape:
    key_bounds = [*bounds, *(2 * bounds[-1] - bound for bound in reversed(bounds[:-1]))]
    suffixes, samples, windows = _scan(text, key_bounds)
    seeds = BucketQueue(text.workspace, _COMMON + 1, key_bounds)
    for block in _sort_samples(samples, windows, bounds, max_common):
        seeds.push_sorted(
            _mirror_keys(
                block.compress(block[_KEY] >= bounds[-1], axis=1), key_bounds[-1]
            )
        )
    del samples, windows
    descending = Tape(text.workspace, 2)
    _InducedSorter(suffixes, seeds, descending, max_common).run()
    return Tape(text.workspace, 2, _reverse_with_lcp(descending))


def _classify_suffixes(text: Tape) -> Iterator[list[np.ndarray]]:
    """Yield each suffix's first symbol, S-type flag and run length, in reverse text order."""
    last_symbol, last_is_s_type, last_run = 1, True, 0
    for (symbols,) in text.backwards():
        next_symbols = np.append(last_symbol, symbols[:-1])
        index = np.arange(len(symbols))
        run_end = np.maximum.accumulate(
            np.where(symbols != next_symbols, index, -last_run)
        )
        is_s_type = np.where(
            run_end < 0,
            last_is_s_type,
            (symbols < next_symbols).take(run_end, mode="clip"),
        )
        run = index - run_end + 1
        yield [symbols, is_s_type, run]
        last_symbol = symbols[-1]
        last_is_s_type = is_s_type[-1]
        last_run = run[-1]


def _scan(text: Tape, key_bounds: list[int]) -> tuple[BucketQueue, Tape, Tape]:
    """Return all suffix tuples grouped by bucket, plus the samples' tuples and windows in text order."""
    workspace, n_keys = text.workspace, key_bounds[-1]
    suffixes = BucketQueue(workspace, _COMMON, key_bounds)
    samples = Tape(workspace, _COMMON)
    windows = Tape(workspace, _SAMPLE_NUMBER + 1)
    classified = Tape(workspace, 3, _classify_suffixes(text))
    last_key, last_slot, last_lms_pos = -1, 0, 0
    for start in range(0, len(text), workspace.block_records):
        size = min(workspace.block_records, len(text) - start)
        with_lookahead = classified.read(
            len(text) - start - size - _STRIDE, len(text) - start
        )[:, ::-1]
        symbol, is_s_type, run = np.pad(with_lookahead, ((0, 0), (0, _STRIDE)))
        position = np.arange(start, start + size)
        key = np.where(is_s_type, np.int64(n_keys - 1) - symbol, symbol)[:size]

        order = argsort_rows(key)
        slot = np.empty(size, np.int64)
        slot[order] = suffixes.next_slots(key[order])
        tuples = new_block(
            [
                key,
                position,
                run[:size],
                shift_right(key, last_key),
                shift_right(slot, last_slot),
            ]
        )
        suffixes.push_sorted(tuples.take(order, axis=1))

        is_lms = (key >= n_keys // 2) & (tuples[_BEFORE] < n_keys // 2)
        lms_pos = np.maximum.accumulate(np.maximum(position * is_lms, last_lms_pos))
        idx = np.flatnonzero(
            (position - lms_pos) // _STRIDE * _STRIDE == position - lms_pos
        )
        symbols = [symbol[offset:][idx] for offset in range(_STRIDE + 1)]
        sample_ids = np.arange(len(samples), len(samples) + len(idx))
        windows.append(
            [
                *symbols,
                is_s_type[_STRIDE:][idx],
                run[_STRIDE:][idx],
                position[idx],
                sample_ids,
            ]
        )
        samples.append(tuples.take(idx, axis=1))
        last_key = key[-1]
        last_slot = slot[-1]
        last_lms_pos = lms_pos[-1]
    return suffixes, samples, windows


def _radix_sort_windows(
    windows: Tape, bounds: list[int], field: int = 0
) -> Iterator[np.ndarray]:
    """Yield sorted blocks of windows that are equal before ``field``, partitioning by symbol until they fit in memory."""
    if field == _NAMING_FIELDS:
        yield from windows.forwards()
        return
    queue = BucketQueue(
        windows.workspace,
        windows.n_fields,
        [0, 1, 2] if field == _LAST_IS_SMALL else bounds,
        field,
    )
    for block in windows.forwards():
        queue.push(block)
    for bucket, records in queue.drain():
        if (
            len(records) > windows.workspace.block_records
            and queue.bounds[bucket + 1] - queue.bounds[bucket] == 1
        ):
            yield from _radix_sort_windows(records, bounds, field + 1)
        else:
            block = records.read()
            yield block.take(argsort_rows(*block[field:_NAMING_FIELDS]), axis=1)


def _compute_sample_order(windows: Tape, bounds: list[int], max_common: int) -> Tape:
    """Return the sample ids in suffix order, each with its LCP with the previous sample, measured in names."""
    workspace = windows.workspace
    block_size = windows.workspace.block_records
    window_order = Tape(workspace, 2)
    buckets = _AlphabetRanges(block_size)
    names = BucketQueue(workspace, 2, range(0, len(windows) + block_size, block_size))
    n_names, last_window = 0, None
    for block in _radix_sort_windows(windows, bounds):
        is_new = change_mask(*block[:_NAMING_FIELDS])
        sample_ids = block[_SAMPLE_NUMBER]
        is_new[0] = not np.array_equal(block[:_NAMING_FIELDS, 0], last_window)
        if is_new[0]:
            buckets.add(n_names, len(sample_ids))
        else:
            buckets.size += len(sample_ids)
        names.push([sample_ids, n_names - 1 + np.cumsum(is_new)])
        window_order.append([sample_ids, np.zeros_like(sample_ids)])
        n_names = n_names + int(is_new.sum())
        last_window = block[:_NAMING_FIELDS, -1].copy()
    if n_names == len(windows):
        return window_order
    del window_order, block, sample_ids
    name_blocks = (records.read() for _, records in names.drain())
    reduced_text = Tape(
        workspace,
        1,
        ([name[argsort_rows(sample_id)]] for sample_id, name in name_blocks),
    )
    return _induced_sort(reduced_text, [*buckets.starts, n_names], max_common)


def _sort_samples(
    samples: Tape, windows: Tape, bounds: list[int], max_common: int
) -> Iterator[np.ndarray]:
    """Yield the sample tuples in suffix order, with LCP values converted from names to symbols."""
    order = _compute_sample_order(windows, bounds, max_common)

    def iter_prev_mismatch_ids() -> Iterator[np.ndarray]:
        last_sample_id = 0
        for sample_ids, name_lcp in order.forwards():
            yield np.append(last_sample_id, sample_ids[:-1]) + name_lcp
            last_sample_id = sample_ids[-1]

    window_lookup = TapeLookup(windows)
    for tuples, current, previous in zip(
        TapeLookup(samples)(sample_ids for sample_ids, _ in order.forwards()),
        window_lookup(
            sample_ids + name_lcp for sample_ids, name_lcp in order.forwards()
        ),
        window_lookup(iter_prev_mismatch_ids()),
        strict=True,
    ):
        lcp = current[_WINDOW_POSITION] - tuples[_POSITION]
        is_match = True
        for field in range(_STRIDE + 1):
            is_match = is_match & (current[field] == previous[field])
            lcp += is_match
        # Windows with equal symbols differ in type, so the suffixes diverge where the shorter run ends.
        lcp += is_match * (np.minimum(current[_LAST_RUN], previous[_LAST_RUN]) - 1)
        yield np.vstack([tuples, np.minimum(lcp, max_common)])


class _InducedSorter:
    """Runs both induction passes. ``seeds`` holds the sorted samples; L-type suffixes are added once sorted.

    The LCP of two adjacent suffixes with the same key is one more than that of their inducing suffixes,
    which is the range minimum of the LCP values emitted between those. That history is not stored. Instead
    a queued suffix carries its key, its slot, the id of the batch that induced it, the minimum LCP since
    that batch last induced the same key (or since it began), and the minimum over the rest of the batch.
    """

    def __init__(
        self, suffixes: BucketQueue, seeds: BucketQueue, output: Tape, max_common: int
    ):
        self._suffixes = suffixes
        self._seeds = seeds
        self._output = output
        self._max_common = max_common
        self._n_keys = int(suffixes.bounds[-1])
        self._queue = BucketQueue(output.workspace, 5, suffixes.bounds)
        self._batch_minima: list[int] = []
        self._last_group = self._last_run = self._last_batch = self._last_until = -1

    def run(self) -> None:
        """Append every suffix's position and LCP to the output, in descending order."""
        workspace = self._output.workspace
        for bucket, (low, high) in enumerate(pairwise(self._queue.bounds)):
            is_l_pass = high <= self._n_keys // 2
            members = self._suffixes.pop(bucket)
            seeds = self._seeds.pop(bucket)
            is_streamed = (
                high - low == 1 and len(members) + len(seeds) > workspace.block_records
            )
            l_suffixes = Tape(workspace, _COMMON + 1)
            for sorted_block, is_seed in (
                self._stream if is_streamed else self._settle
            )(bucket, members, seeds):
                self._send(
                    sorted_block,
                    low if is_streamed else high,
                    self._n_keys // 2 if is_l_pass else self._n_keys,
                )
                if is_l_pass:
                    l_suffixes.append(sorted_block.compress(~is_seed, axis=1))
                else:
                    self._output.append(sorted_block[[_POSITION, _COMMON]])
            for block in _reverse_with_lcp(l_suffixes):
                self._seeds.push_sorted(_mirror_keys(block, self._n_keys))

    def _stream(
        self, bucket: int, members: Tape, seeds: Tape
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stream a single-key bucket in FIFO order. Symbol runs induce further suffixes into the same bucket."""
        member_lookup = TapeLookup(members)
        while pending := self._queue.pop(bucket):
            slots = (slot for _, slot, *_ in pending.forwards())
            for queued, tuples in zip(
                pending.forwards(), member_lookup(slots), strict=True
            ):
                sorted_block = np.vstack([tuples, self._carried_commons(queued)])
                is_seed = np.zeros(queued.shape[1], bool)
                self._open_groups(sorted_block, is_seed)
                yield sorted_block, is_seed
        for sorted_block in seeds.forwards():
            is_seed = np.ones(sorted_block.shape[1], bool)
            self._open_groups(sorted_block, is_seed)
            yield sorted_block, is_seed

    def _settle(
        self, bucket: int, members: Tape, seeds: Tape
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort a whole bucket in memory, including the *internal* suffixes, which are induced from within it."""
        n_members = len(members)
        size = len(members) + len(seeds)
        if not size:
            return
        low, high = self._queue.bounds[bucket : bucket + 2]
        tuples = np.hstack(
            [np.pad(members.read(), ((0, 1), (0, 0)), constant_values=1), seeds.read()]
        )
        is_seed = np.arange(size) >= n_members
        inducer = _find_inducing_suffixes(tuples, n_members, low, high)

        queued = self._queue.pop(bucket).read()
        queued = queued.take(argsort_rows(queued[_KEY] - low), axis=1)
        arrival_rank = np.where(is_seed, np.arange(size), size)
        arrival_rank[queued[1]] = np.arange(queued.shape[1])
        tuples[_COMMON, queued[1]] = self._carried_commons(queued)
        order = argsort_rows(
            tuples[_KEY] - low, is_seed, tuples[_RUN] * ~is_seed, arrival_rank
        )
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)

        # Internal suffixes with equal key and run length are ordered by their inducers, which may be internal too.
        internal_ranks = np.flatnonzero(inducer[order] >= 0)
        internal = order[internal_ranks]
        group = np.cumsum(change_mask(tuples[_KEY, internal], tuples[_RUN, internal]))
        while (np.diff(group * size + rank[inducer[internal]]) < 0).any():
            internal = internal[argsort_rows(group, rank[inducer[internal]])]
            rank[internal] = internal_ranks
        order[internal_ranks] = internal
        sorted_block = tuples.take(order, axis=1)
        is_seed = is_seed[order]
        self._open_groups(sorted_block, is_seed)

        non_first = np.flatnonzero(~change_mask(group))
        after_inducer = rank[inducer[internal]] + 1
        idx = internal_ranks[non_first]
        starts = after_inducer[non_first - 1]
        stops = after_inducer[non_first]
        distance = np.maximum(sorted_block[_RUN, idx] - 1, 1)
        while True:
            lcp = np.minimum(
                distance + self._minima(sorted_block[_COMMON], starts, stops),
                self._max_common,
            )
            if np.array_equal(lcp, sorted_block[_COMMON, idx]):
                break
            sorted_block[_COMMON, idx] = lcp
        yield sorted_block, is_seed

    def _open_groups(self, sorted_block: np.ndarray, is_seed: np.ndarray) -> None:
        """Set the LCP wherever the key, type or run length changes, since these alone determine it there."""
        group = sorted_block[_KEY] * np.int64(2) + is_seed
        run = sorted_block[_RUN]
        prev_group = shift_right(group, self._last_group)
        prev_run = np.append(self._last_run, run[:-1])
        idx = np.flatnonzero((group != prev_group) | (run != prev_run) & ~is_seed)
        shared_run = np.minimum(np.minimum(run[idx], prev_run[idx]), self._max_common)
        sorted_block[_COMMON, idx] = shared_run * (
            group[idx] // 2 == prev_group[idx] // 2
        )
        self._last_group, self._last_run = group[-1], run[-1]

    def _send(self, sorted_block: np.ndarray, low: int, high: int) -> None:
        """Enqueue the predecessors of the newly sorted suffixes, if their keys are in ``[low, high)``."""
        pred_keys = sorted_block[_BEFORE]
        lcp = sorted_block[_COMMON]
        inducers = np.flatnonzero((pred_keys >= low) & (pred_keys < high))
        inducers = inducers[argsort_rows(pred_keys[inducers] - low)]
        keys = pred_keys[inducers]
        min_before = self._minima(
            lcp, shift_right(inducers + 1, 0) * ~change_mask(keys), inducers + 1
        )
        min_after = np.minimum.accumulate(np.append(lcp, self._max_common)[::-1])[
            len(lcp) - 1 - inducers
        ]
        batch = np.full(len(inducers), len(self._batch_minima))
        self._queue.push_sorted(
            [keys, sorted_block[_BEFORE_SLOT, inducers], batch, min_before, min_after]
        )
        self._batch_minima.append(int(lcp.min()))

    def _carried_commons(self, queued: np.ndarray) -> np.ndarray:
        """Compute each queued suffix's LCP with the previous one. Only valid where their keys are equal."""
        _, _, batch, min_before, min_after = queued
        prev_batch = shift_right(batch, self._last_batch)
        prev_min_after = shift_right(min_after, self._last_until)
        lcp = min_before.copy()
        if len(idx := np.flatnonzero(batch > prev_batch)):
            first_batch = prev_batch[idx].min() + 1
            batch_minima = np.array(self._batch_minima[first_batch : batch[idx].max()])
            min_between = self._minima(
                batch_minima,
                prev_batch[idx] + 1 - first_batch,
                batch[idx] - first_batch,
            )
            lcp[idx] = np.minimum(
                np.minimum(min_before[idx], prev_min_after[idx]), min_between
            )
        if len(batch):
            self._last_batch, self._last_until = batch[-1], min_after[-1]
        return np.minimum(lcp + 1, self._max_common)

    def _minima(
        self, lcps: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Answer range minimum queries with a sparse table. Row ``k`` covers ``2 ** (k - 1)`` values, row 0 none."""
        rows = np.frexp(stops - starts)[1].astype(np.int64)
        height = rows.max(initial=1) + 1
        width = len(lcps) + 1
        table = np.full(
            (height, width), self._max_common, np.min_scalar_type(self._max_common)
        )
        table[1, :-1] = lcps
        for row in range(2, len(table)):
            half = 1 << (row - 2)
            np.minimum(
                table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
            )
        return np.minimum(
            table.take(rows * width + starts),
            table.take(rows * width + stops - ((1 << rows) >> 1)),
        )


def _find_inducing_suffixes(
    tuples: np.ndarray, n_members: int, low: int, high: int
) -> np.ndarray:
    """Return each suffix's inducer within the bucket (the last suffix of its run, else the next suffix), or -1."""
    inducer = np.full(tuples.shape[1], -1)
    run = tuples[_RUN]
    inducing_idx = np.flatnonzero((tuples[_BEFORE] >= low) & (tuples[_BEFORE] < high))
    inducer[tuples[_BEFORE_SLOT, inducing_idx]] = inducing_idx
    unresolved = np.flatnonzero(run[:n_members] > 2)
    while len(unresolved):
        inducer[unresolved] = inducer[inducer[unresolved]]
        unresolved = unresolved[run[inducer[unresolved]] > 1]
    return inducer


def _mirror_keys(tuples: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the tuples with their keys mirrored for use in the other induction pass."""
    return new_block([np.int64(n_keys - 1) - tuples[_KEY], *tuples[_KEY + 1 :]])


def _reverse_with_lcp(records: Tape) -> Iterator[np.ndarray]:
    """Yield the records in reverse, shifting the LCP (last field) so that it still refers to the previous record."""
    last_lcp = 0
    for block in records.backwards():
        yield np.vstack([block[:-1], shift_right(block[-1], last_lcp)])
        last_lcp = block[-1, -1]
