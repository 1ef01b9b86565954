import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.llm import queries
from flagfall.llm.components import find_connected_components
from flagfall.llm.simhash import (
    SimHash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpus import (
    as_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance 4."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 4 and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = connected_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def signed(value):
    return np.uint64(value).view(np.int64).item()


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (8, "One"),
        (9, "one TWO three"),
        (10, "É"),
        (11, "é"),
    ]
    rows.append((None, "alone"))
    docs = table(spark, rows).withColumns(
        {"fingerprint": F.lit("x"), "key": F.lit("mine")}
    )
    actual = simhash_groups(docs).collect()
    assert as_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == as_multiset(brute_force_clusters(rows))


def test_small_tiles_preserve_connectivity_in_skewed_buckets(spark):
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1, 15, 2**64 - 16}
    for centre in [rng.getrandbits(64) for _ in range(4)]:
        bit_flips = (rng.sample(range(64), rng.randint(1, 6)) for _ in range(120))
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints_df = table(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, SimHash(tile_size=4))
    ).collect()
    expected = {
        signed(node): min(map(signed, members))
        for node, members in connected_components(fingerprints).items()
    }
    assert as_multiset(roots) == as_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(1000), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = find_connected_components(
        table(spark, edges, "node long, parent long")
    ).collect()
    assert as_multiset(roots) == as_multiset(
        (node, min(nodes)) for node in nodes if node != min(nodes)
    )


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (7, other_text),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, [*rows, (None, null_id_text), (None, null_id_text)])
    )
    assert as_multiset(deduplicated.collect()) == as_multiset(
        [(5, text), (7, other_text), (1, None), (None, null_id_text)]
    )


def test_handles_empty_input(spark):
    assert simhash_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert as_multiset(
        queries.near_duplicate_groups(spark, small_dir).collect()
    ) == as_multiset(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    )
