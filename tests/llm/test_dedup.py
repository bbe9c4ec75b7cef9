"""Tests for near-duplicate grouping against a brute-force implementation."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_tables_equal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    frame,
    generate_text,
    run_reference_sql,
    with_extra_columns,
)
from tests.made_up import collect_sorted_rows
from wardbook.llm.dedup import confirmation, prefixes
from wardbook.llm.dedup.forest import REGION_SIZE, candidate_pairs, search_forest
from wardbook.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from wardbook.llm.dedup.minhash import Similarity
from wardbook.llm.queries import near_duplicates
from wardbook.llm.support.arrays import component_labels
from wardbook.llm.tables import read_corpus_table


def brute_force_groups(texts, shingle_size):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(a & b)
        if intersection_size and 100 * intersection_size >= 80 * (
            len(a) + len(b) - intersection_size
        ):
            groups[groups == max(groups[i], groups[j])] = min(groups[i], groups[j])
    return [
        (n, len(shingle_sets[n]), group, n == group)
        for n, group in enumerate(groups.tolist())
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_candidates_are_all_pairs_in_small_regions_and_neighbours_in_oversized_regions():
    rng = np.random.default_rng(0)
    digits = (
        np.vstack([rng.integers(0, 3, (600, 8)), np.ones((400, 8))]).astype(np.uint8)
        * 100
    )
    labels = np.sort(digits.view(">i8").ravel().astype(np.int64))
    actual = set(
        zip(*(side.tolist() for side in candidate_pairs(np.zeros(1_000), labels)))
    )

    expected = {(i, i + step) for step in (1, 2) for i in range(1_000 - step)}
    for depth in range(1, 9):
        prefixes = labels >> (64 - 8 * depth)
        for region in (np.flatnonzero(prefixes == prefix) for prefix in set(prefixes)):
            if len(region) <= REGION_SIZE:
                expected.update(combinations(region.tolist(), 2))
    assert actual == expected


def test_reports_nodes_in_oversized_regions_across_tasks_and_batches(
    spark, settings, without_broadcast
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(0)
    region_sizes = [REGION_SIZE, REGION_SIZE + 1, 5] * 5 + [100]
    region_ids = [
        region_id for region_id, size in enumerate(region_sizes) for _ in range(size)
    ]
    rows = [
        (n, [region_id << 40 | rng.getrandbits(40)], rng.randbytes(64))
        for n, region_id in enumerate(region_ids)
    ]
    signatures_df = frame(spark, "node long, labels array<long>, sketch binary", rows)
    _, oversized_region_nodes = search_forest(signatures_df, Similarity())
    assert collect_sorted_rows(oversized_region_nodes) == [
        (n,)
        for n, region_id in enumerate(region_ids)
        if region_sizes[region_id] > REGION_SIZE
    ]


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(0)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    cluster = [
        base,
        *(apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(300)),
    ]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    word_lists = [[f"p{pair}w{word}" for word in range(51)] for pair in range(100)]
    pairs = [
        " ".join(variant)
        for n, words in enumerate(word_lists)
        for variant in (words, words[: 41 - n % 2])
    ]
    texts = [
        *cluster,
        *chain,
        *pairs,
        *[base.upper()] * 40,
        "X",
        "x ",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        create_documents_df(spark, texts), Similarity(2), block_bytes=30_000
    )
    assert collect_sorted_rows(groups) == brute_force_groups(texts, 2)


def test_skips_cross_block_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    rng, member_counts = random.Random(0), []
    template = generate_text(rng, 200)
    texts = [f"{template} {generate_text(rng, 30)}" for _ in range(200)]
    texts.append(texts[0] + " again")
    original_across_blocks = confirmation._across_blocks

    def across_blocks_spy(members, similarity):
        member_counts.append(members.count())
        return original_across_blocks(members, similarity)

    monkeypatch.setattr(confirmation, "_across_blocks", across_blocks_spy)
    groups = near_duplicate_groups(
        create_documents_df(spark, texts), block_bytes=30_000
    )
    assert collect_sorted_rows(groups) == brute_force_groups(
        texts, 5
    ) and member_counts == [2]


def make_near_duplicate_missed_by_forest(template, unique_words, num_edits):
    """Edit `num_edits` of a page's unique words, including the earliest in each LSH tree's label."""
    leave_one_out = [
        [other for other in unique_words if other != word]
        for word in [None, *unique_words]
    ]
    signatures = Similarity(1).signatures(
        pa.array([" ".join(template + subset) for subset in leave_one_out])
    )
    labels = np.array(signatures.field("labels").to_pylist())
    label_words = {
        unique_words[i] for i in (labels[1:] ^ labels[0]).view(np.uint64).argmax(axis=0)
    }
    words = sorted(unique_words, key=lambda word: word not in label_words)
    return [f"{word}edited" for word in words[:num_edits]] + words[num_edits:]


def test_links_templated_near_duplicates_missed_by_all_lsh_trees(spark):
    # Synthetic pages, 70% template. Jaccard similarity is 0.802 after 22 edits and 0.794 after 23.
    template = [f"t{word}" for word in range(140)]
    pages = [[f"p{page}w{word}" for word in range(60)] for page in range(1_000)]
    pages += [
        make_near_duplicate_missed_by_forest(template, pages[n], 17 + n % 7)
        for n in range(42)
    ]
    texts = [" ".join(template + page_words) for page_words in pages]
    groups = near_duplicate_groups(create_documents_df(spark, texts), Similarity(1))
    expected = brute_force_groups(texts, 1)
    assert sum(not is_representative for *_, is_representative in expected) == 36
    assert collect_sorted_rows(groups) == expected


@pytest.fixture
def probes_across_blocks(monkeypatch):
    """Record the probe texts that are compared against every block in their neighbourhood."""
    probes = set()
    original_compare = confirmation._compare

    def compare_spy(members, block, similarity):
        if "row" in block:
            probes.update(
                row.text for row in members.filter("is_probe").select("text").collect()
            )
        return original_compare(members, block, similarity)

    monkeypatch.setattr(confirmation, "_compare", compare_spy)
    return probes


def compute_components(spark, rows, block_bytes):
    members = frame(
        spark, "neighbourhood long, node long, n_shingles long, text string", rows
    )
    result = confirmation.find_verified_components(members, Similarity(1), block_bytes)
    components = dict(collect_sorted_rows(result.rows, "id component"))
    return [components.get(n, n) for n in range(len(rows))]


def confirmed_groups(spark, texts, block_bytes):
    """Return the smallest index in each text's group, treating all texts as one neighbourhood."""
    rows = [(0, n, len(set(text.split())), text) for n, text in enumerate(texts)]
    return compute_components(spark, rows, block_bytes)


def make_numbered_text(start, unique_word):
    """Build a text of 100 words numbered consecutively from `start`, followed by `unique_word`."""
    return " ".join([*(f"w{i}" for i in range(start, start + 100)), unique_word])


def test_clusters_just_below_threshold_are_not_compared(spark, probes_across_blocks):
    cluster_texts = [
        make_numbered_text(start, f"own{start}x{n}")
        for start in (100, 112)
        for n in range(150)
    ]
    # The outliers share shingles with each cluster but meet the threshold only with each other.
    outliers = [
        make_numbered_text(start, f"stray{n}")
        for n, start in enumerate((88, 88, 124, 124))
    ]
    groups = confirmed_groups(spark, cluster_texts + outliers, block_bytes=15_000)
    assert groups == [0] * 150 + [150] * 150 + [300, 300, 302, 302]
    assert probes_across_blocks and probes_across_blocks <= set(outliers)


def test_finds_single_edge_between_two_clusters(
    spark, probes_across_blocks, without_broadcast
):
    cluster_texts = [
        make_numbered_text(start, f"own{start}x{n}")
        for start in (100, 124)
        for n in range(150)
    ]
    bridge_texts = [make_numbered_text(108, "left"), make_numbered_text(116, "right")]
    assert (
        confirmed_groups(spark, cluster_texts + bridge_texts, block_bytes=4_000)
        == [0] * 302
    )
    assert len(probes_across_blocks) == 1 and probes_across_blocks < set(bridge_texts)


def test_text_matching_only_one_member_joins_cluster(spark, probes_across_blocks):
    cluster = [
        *(make_numbered_text(100, f"own{n}") for n in range(150)),
        make_numbered_text(108, "edge"),
    ]
    outlier = make_numbered_text(116, "outsider")
    assert confirmed_groups(spark, [*cluster, outlier], block_bytes=2_000) == [0] * 152
    assert probes_across_blocks == {outlier}


def test_random_neighbourhoods_with_clusters_and_outliers_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for neighbourhood in range(60):
        centres = [rng.randrange(100, 160) for _ in range(rng.randint(0, 4))]
        starts = [
            centre + rng.randrange(2)
            for centre in centres
            for _ in range(rng.randint(2, 30))
        ]
        starts += [rng.randrange(90, 190) for _ in range(rng.randint(1, 12))]
        texts = [make_numbered_text(start, f"own{n}") for n, start in enumerate(starts)]
        offset = len(rows)
        for n, num_shingles, group, _ in brute_force_groups(texts, 1):
            rows.append((neighbourhood, offset + n, num_shingles, texts[n]))
            expected.append(offset + group)
    assert compute_components(spark, rows, block_bytes=2_000) == expected


def test_prefix_filtering_connects_neighbourhoods_of_similar_sets(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(prefixes, "_SETS_PER_BLOCK", 3)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(5_000)]
    texts = [" ".join(rng.sample(words[:16], rng.randint(1, 11))) for _ in range(500)]
    texts += [" ".join(words), " ".join(words[:4_000])]
    neighbourhood_ids = [0 if n < 60 else n for n in range(len(texts))]
    expected = brute_force_groups(texts, 1)
    rows = [
        (neighbourhood_ids[n], n, num_shingles, texts[n])
        for n, num_shingles, _, _ in expected
    ]
    members = frame(
        spark, "neighbourhood long, node long, n_shingles long, text string", rows
    )
    edges = np.array(
        collect_sorted_rows(prefixes.find_prefix_edges(members, Similarity(1)))
    )
    roots = component_labels(len(texts), *edges.T)[neighbourhood_ids]
    assert all(roots[n] == roots[group] for n, _, group, _ in expected)
    assert len(set(roots)) > len(texts) // 2


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, without_broadcast, failing_executors
):
    rng = random.Random(0)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [(5, a), (5, a), (7, a + " more"), (None, a), (5, b), (None, c), (None, c)]
    rows += [(8, None), (8, None), (9, "")]
    ids, texts = map(list, zip(*rows))
    docs = with_extra_columns(
        create_documents_df(spark, texts, ids), "node kept leads row text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, c), *sorted([(5, a), (5, b)]), (8, None), (8, None), (9, "")]
    assert collect_sorted_rows(deduplicated_df, "doc_id text") == expected


@pytest.mark.slow
def test_sample_documents_match_reference_sql(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    expected = run_reference_sql("near_duplicates", documents=docs)
    assert_tables_equal(near_duplicates(spark, sample_dir).toArrow(), expected)
