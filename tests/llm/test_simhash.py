import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from driftload.control import create_local_df
from driftload.llm.anchors import link_fingerprints, build_anchor_probes
from driftload.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_each_syndrome_has_one_primary_probe_within_covering_radius():
    primary_probes = [
        (syndrome, mask)
        for syndrome, mask, is_primary in build_anchor_probes(32, 2)
        if is_primary
    ]
    assert sorted(syndrome for syndrome, _ in primary_probes) == list(range(32))
    assert all(mask.bit_count() <= 1 for _, mask in primary_probes)


@pytest.mark.parametrize(("distance", "parts"), [(3, None), (2, 1), (6, None)])
def test_anchor_components_match_all_pairs_comparison(spark, distance, parts):
    rng = Random(distance)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    neighbours = [
        flip_random_bits(seed, distance + rng.choice([-1, 0, 0, 1])) for seed in seeds
    ]
    dense_cluster = [
        flip_random_bits(seeds[5], rng.randint(1, 7), bit_width=24) for _ in range(200)
    ]
    fingerprints = (
        np.unique(np.array(seeds + neighbours + dense_cluster, np.uint64))
        .view(np.int64)
        .tolist()
    )
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(df, distance, parts, tile_side=16).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.fixture(scope="module")
def corpus():
    base_text = generate_text(1, 1500)
    variants = [base_text.replace(" ", " new ", count) for count in range(0, 40, 4)]
    texts = [
        *variants,
        base_text.upper(),
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(10)),
    ]
    rows = [
        *enumerate(texts),
        (0, base_text),
        (3, "same id"),
        (None, base_text),
        (None, "no id at all"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    id_fingerprint_pairs = [
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints, strict=True)
        if row[0] is not None
    ]
    return [
        (
            *row,
            fingerprint,
            min(
                (
                    doc_id
                    for doc_id, other in id_fingerprint_pairs
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ], components


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    ids, texts, fingerprints, component_ids = zip(*corpus[0], strict=True)
    docs = add_conflicting_columns(documents(spark, texts, ids), "fingerprint", "root")
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        component_ids,
        strict=True,
    )
    actual = map(tuple, near_duplicate_groups(docs).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(corpus[1][fingerprints[0]]) > 2


def test_keeps_one_row_per_near_duplicate_group(spark, corpus):
    rows, components = corpus
    ids, texts, *_ = zip(*rows, strict=True)
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "digest", "row", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    actual = [row[:2] for row in deduplicated_df.collect()]
    assert deduplicated_df.dtypes == docs.dtypes
    assert len(actual) == len(set(components.values()))
    assert set(actual) == {
        (doc_id, text) for doc_id, text, _, min_doc_id in rows if doc_id == min_doc_id
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
