"""Tests for external induced suffix sorting, compared with a naive suffix sort."""

import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignal.llm.induced_sort import sort_suffixes
from barsignal.llm.spill import BucketQueue, TapeLookup, Tape, Workspace

PHRASES = st.lists(st.integers(1, 4), min_size=1, max_size=9)
REPETITIVE_TEXTS = st.lists(st.tuples(PHRASES, st.integers(1, 12)), max_size=8).map(
    lambda parts: [
        symbol for phrase, n_repeats in parts for symbol in phrase * n_repeats
    ]
)


def create_text_tape(workspace, symbols):
    block_size = workspace.block_records
    return Tape(
        workspace,
        1,
        [
            *(
                [symbols[start : start + block_size]]
                for start in range(0, len(symbols), block_size)
            ),
            [[0]],
        ],
    )


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(
    symbols=REPETITIVE_TEXTS
    | st.lists(st.integers(1, 60), max_size=80).map(
        lambda part: sorted(part) * 2 + part * 2
    ),
    memory_bytes=st.sampled_from([4 << 10, 15 << 10, 1 << 20]),
    max_common=st.sampled_from([1, 7, 300]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, symbols, memory_bytes, max_common
):
    with Workspace(
        str(tmp_path_factory.getbasetemp() / "spill"), memory_bytes
    ) as workspace:
        positions, lcp_array = (
            sort_suffixes(create_text_tape(workspace, symbols), 61, max_common)
            .read()
            .tolist()
        )
    text = bytes([*symbols, 0])
    assert positions == sorted(range(len(text)), key=lambda start: text[start:])
    assert lcp_array == [
        0,
        *(
            min(len(commonprefix([text[a:], text[b:]])), max_common)
            for a, b in pairwise(positions)
        ),
    ]


def test_sort_spills_to_disk_when_text_exceeds_memory(tmp_path):
    memory_bytes = 1 << 20
    symbols = np.tile(np.random.default_rng(0).integers(1, 5, 150_000, np.uint8), 2)
    text = symbols.tobytes() + b"\0"
    with Workspace(str(tmp_path), memory_bytes) as workspace:
        tracemalloc.start()
        suffix_array = sort_suffixes(create_text_tape(workspace, symbols), 5, 50)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 4 * memory_bytes < workspace.spilled_bytes / 10
        positions, lcp_array = suffix_array.read().tolist()
    assert sorted(positions) == list(range(len(text)))
    for (a, b), lcp in zip(pairwise(positions), lcp_array[1:]):
        assert text[a : a + lcp] == text[b : b + lcp] and (
            lcp == 50 or text[a + lcp] < text[b + lcp]
        )
    assert not list(tmp_path.iterdir())


def test_queue_drains_buckets_in_order_and_records_fifo(tmp_path):
    with Workspace(f"file:{tmp_path}/with space", 64) as workspace:
        queue = BucketQueue(workspace, 2, [0, 5, 6, 10])
        queue.push([[9, 5, 0], [1, 2, 3]])
        queue.push([[5, 5], [4, 2**40]])
        assert [
            (bucket, tape.read()[1].tolist()) for bucket, tape in queue.drain()
        ] == [
            (0, [3]),
            (1, [2, 4, 2**40]),
            (2, [1]),
        ]


@pytest.mark.parametrize("memory_bytes", [256, 1 << 20])
def test_disk_and_in_memory_lookups_match(tmp_path, memory_bytes):
    with Workspace(str(tmp_path), memory_bytes) as workspace:
        square_lookup = TapeLookup(Tape(workspace, 1, [[np.arange(100) ** 2]]))
        actual = square_lookup([np.array([99, 0, 50, 0]), np.array([3])])
        assert [block[0].tolist() for block in actual] == [[9801, 0, 2500, 0], [9]]


def test_failed_task_cleans_up_only_its_own_files(tmp_path):
    (tmp_path / "other").write_text("keep")
    with pytest.raises(ZeroDivisionError), Workspace(str(tmp_path), 64) as workspace:
        tape = Tape(workspace, 1, [[np.arange(100)]])
        assert len(list(tmp_path.iterdir())) == 2
        raise ZeroDivisionError(len(tape))
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
