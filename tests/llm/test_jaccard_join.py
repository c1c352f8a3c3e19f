import random
from collections import Counter
from itertools import combinations

import pytest

from fitloom.llm.components import connected_components
from fitloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from fitloom.llm.shingles import SHINGLES_PER_BLOCK, count_unshared_shingles
from fitloom.runtime import partition_count
from tests.llm.support import DOCUMENTS_SCHEMA, documents, words
from tests.support import rows


def shingles(text: str | None, width: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], min_percent: int
) -> list[tuple]:
    sizes = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
    )
    return [
        (i, j, n_shared / n_union)
        for i, j, n_shared, n_union in sizes
        if 100 * n_shared >= min_percent * n_union
    ]


def brute_force_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts of varying length with lightly edited variants, plus short texts from a six-word vocabulary."""
    rng, texts = random.Random(seed), []
    for n_words in (1, 2, 3, 6, 12, 20, 40, 40, 90, 200):
        variants = [words(rng, n_words)]
        for _ in range(20):
            base = rng.choice(variants)
            position = rng.randint(0, len(base))
            variants.append(
                base[:position]
                + words(rng, rng.randint(0, 2))
                + base[position + rng.randint(0, 2) :]
            )
        texts += [rng.choice([" ", "\n", " \t"]).join(variant) for variant in variants]
    texts += [
        " ".join(rng.choices("abcABé", k=rng.randint(4, 30))) for _ in range(60)
    ] + [None, "", " "]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(3, 90, None), (5, 80, 40), (2, 60, 10**6), (1, 75, 0)],
)
def test_edges_and_components_match_brute_force(spark, width, percent, boundary):
    texts = generate_near_duplicates(percent)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, percent)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    join = JaccardJoin(
        documents(spark, texts),
        shingle_words=width,
        min_percent=percent,
        boundary=boundary,
    )
    assert (
        rows(join.links())
        == [
            (i, j, jaccard)
            for i, j, jaccard in edges
            if (canonical_ids[i], canonical_ids[j]) == (i, j)
        ]
        != []
    )
    expected = zip(
        range(len(shingle_sets)),
        map(len, shingle_sets),
        brute_force_components(len(shingle_sets), edges),
        canonical_ids,
    )
    assert rows(join.components()) == list(expected)
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    assert rows(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(shingle_sets))
    ]


def test_unshared_shingle_counts_are_exact_with_more_buckets_than_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("fitloom.llm.shingles.TASKS_PER_CORE", 1)
    texts = generate_near_duplicates(2)
    shingle_sets = {shingles(text, 3) for text in texts}
    frequencies = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    expected = [
        sum(frequencies[shingle] == 1 for shingle in shingle_set)
        for shingle_set in shingle_sets
    ]
    counts_df = count_unshared_shingles(
        documents(spark, texts), 3, share=1.0, n_shingles=512 * SHINGLES_PER_BLOCK
    )
    assert rows(counts_df, "n_unshared") == [
        (count,) for count in sorted(expected) if count
    ]
    assert partition_count(counts_df) == 8


def test_large_table_code_paths_match_brute_force(spark, large_table_paths):
    texts = generate_near_duplicates(1) + ["one crowd of very many equal copies"] * 150
    labels = brute_force_components(
        len(texts), brute_force_similar_pairs([shingles(text, 5) for text in texts], 80)
    )
    assert rows(drop_near_duplicates(documents(spark, texts))) == [
        (i, texts[i]) for i in sorted(set(labels))
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(n))) for n in (9, 10)] + [
        " ".join(map(str, range(100, n))) for n in (108, 109)
    ]
    assert rows(
        JaccardJoin(documents(spark, texts), shingle_words=1, min_percent=90).links()
    ) == [(0, 1, 0.9)]


def test_subset_strategy_is_used_only_for_small_sets_of_common_shingles(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.sample("abcdefghijklmnopqrst", 6)) for _ in range(1_500)]
    texts += [" ".join(map(str, range(start, 500))) for start in range(3)]
    assert JaccardJoin(documents(spark, texts), shingle_words=1).boundary == 6


@pytest.mark.parametrize("n_edits", [1, 6], ids=["near copies", "near misses"])
def test_large_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch, n_edits
):
    rng = random.Random(10)
    pair_counts = []
    original_verify = JaccardJoin._verified
    base_words = words(rng, 300)
    edit_positions = (rng.sample(range(5, 295, 5), n_edits) for _ in range(600))
    variants = [
        [f"edit{n}" if i in positions else word for i, word in enumerate(base_words)]
        for n, positions in enumerate(edit_positions)
    ]

    def spy_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    components_df = JaccardJoin(documents(spark, map(" ".join, variants))).components()
    edges = brute_force_similar_pairs(
        [shingles(" ".join(variant), 5) for variant in variants], 80
    )
    assert rows(components_df, "doc_id", "component_id") == list(
        enumerate(brute_force_components(600, edges))
    )
    assert sum(pair_counts) < 2 * 600


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    records = [
        (5, "one text"),
        (5, "one text"),
        (5, "another"),
        (None, "one text"),
        (None, "third"),
        (7, ""),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(records, DOCUMENTS_SCHEMA)
    )
    assert rows(deduplicated_df) == [
        (None, "third"),
        (5, "another"),
        (5, "one text"),
        (7, ""),
        (7, ""),
    ]


@pytest.mark.parametrize("links_per_task", [10**6, 25])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(11)
    edges = [(i, i + 1) for i in range(99)] + [(150, i) for i in range(100, 200)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    actual = dict(
        rows(
            connected_components(
                spark.createDataFrame(edges, "a BIGINT, b BIGINT"), links_per_task
            )
        )
    )
    min_node_by_component = {
        component: node for node, component in reversed(actual.items())
    }
    expected = brute_force_components(400, edges)
    assert {node: min_node_by_component[actual[node]] for node in actual} == {
        node: expected[node] for edge in edges for node in edge
    }
