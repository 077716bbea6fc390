"""Tests for SimHash near-duplicate grouping, compared with bit-by-bit fingerprints and an all-pairs search."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from barsignal.llm import simhash
from barsignal.llm.components import connected_components
from barsignal.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    table_masks,
)
from barsignal.operators import lookups
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import assert_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(labels)), 2):
        if (
            labels[a] != labels[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Return a chain of single-word edits, a cluster of near-duplicates and edge-case texts."""
    rng = Random(5)
    edited_words = generate_text(rng, 300).split()
    base_text = generate_text(rng, 200)
    texts = [
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO",
        "É x",
        "é x",
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    for i in range(80):
        edited_words[rng.randrange(len(edited_words))] = f"edit{i}"
        texts += [
            " ".join(edited_words),
            f"{base_text} {generate_text(rng, 3)}",
            base_text,
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("part_size", "mean_bucket"), [(8192, 256), (7, 0.001)], ids=["standard", "split"]
)
def test_groups_match_brute_force_connected_components(
    spark, monkeypatch, texts, part_size, mean_bucket
):
    monkeypatch.setattr(simhash, "_MEAN_BUCKET", mean_bucket)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", part_size)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimHashSettings(part_size=part_size)
    )
    fingerprints = list(map(fingerprint, texts))
    assert [
        value % 2**64 for value in collect_by_doc_id(groups_df, "fingerprint")
    ] == fingerprints
    assert collect_by_doc_id(groups_df, "component_id") == find_connected_components(
        fingerprints, 4
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**15])
@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_fingerprints_within_max_distance_collide_in_at_least_one_table(
    n_fingerprints, max_distance
):
    masks = table_masks(n_fingerprints, max_distance)
    rng = Random(6)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(not flipped_bits & mask for mask in masks)


def test_splits_oversized_bucket_of_dissimilar_fingerprints_without_losing_edges(spark):
    rng = Random(34)
    settings = SimHashSettings(part_size=100)
    bucket_mask = table_masks(0, 4)[0]
    free_bits = [bit for bit in range(63) if not bucket_mask >> bit & 1]
    originals = [rng.getrandbits(63) & ~bucket_mask for _ in range(300)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(free_bits, 4)) for value in originals
    ]
    values = sorted({*originals, *near_duplicates})
    fingerprints_df = spark.createDataFrame(
        [(value, 0) for value in values], "fingerprint bigint, bucket bigint"
    )
    assert (
        simhash._partition_buckets(fingerprints_df, settings)
        .selectExpr("max(n_parts * size(members))")
        .first()[0]
        < 20
    )

    expected = {
        value: values[root]
        for value, root in zip(values, find_connected_components(values, 4))
        if value != values[root]
    }
    assert (
        dict(
            connected_components(
                simhash.find_near_duplicate_edges(fingerprints_df, settings)
            ).collect()
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c = (generate_text(Random(seed), 40) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [(2, a), (2, b), (None, c), (8, None)],
    )


def test_long_shuffled_path_and_star_graph_each_form_one_component(spark):
    path_nodes = Random(7).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
        (None, 1),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [2000, *range(1001, 1100)], 1000
    )


def test_drop_near_duplicates_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    deduplicated_df = drop_near_duplicates(
        session.range(4).selectExpr("id AS doc_id", "string(id % 2) AS text")
    )
    node = deduplicated_df._jdf.queryExecution().executedPlan()
    node_names = []
    while node.children().nonEmpty():
        node, node_names = node.children().head(), [*node_names, node.nodeName()]
    assert node_names.count("Exchange") == 1
    assert collect_by_doc_id(deduplicated_df, "text") == ["0", "1"]
