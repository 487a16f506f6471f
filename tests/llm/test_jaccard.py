import random
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.components import connected_components
from farelake.llm.jaccard import JaccardJoin
from farelake.llm.partenum import PartEnum
from farelake.plain_sql import read_sql_file
from farelake.schemas import LONG, schema
from farelake.sources.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    apply_random_edits,
    documents_from_rows,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for id_ in sorted(shingle_sets):
        for shingle in shingle_sets[id_]:
            inverted_index[shingle].append(id_)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return sorted(
        pair
        for pair in overlaps
        if 100 * overlaps[pair] >= threshold_pct * union_sizes[pair]
    )


def reference_components(ids, edges) -> dict[int, int]:
    members = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if members[a] is not members[b]:
            members |= dict.fromkeys(members[a] | members[b], members[a] | members[b])
    return {id_: min(component) for id_, component in members.items()}


def reference_result(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    component_ids = reference_components(
        shingle_sets, reference_similar_pairs(shingle_sets, threshold_pct)
    )
    return [
        (id_, len(shingle_sets[id_]), component_ids[id_])
        for id_ in sorted(shingle_sets)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    size=st.integers(1, 3000),
    percent=st.sampled_from([50, 80, 90, 100]),
    shape=st.sampled_from([(3, 1), (5, 2), (1, 0)]),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_minimum_signature_count(size, percent, shape, seed):
    scheme = PartEnum(Fraction(percent, 100), *shape)
    rng = np.random.default_rng(seed)
    union = rng.integers(0, 2**64, size, np.uint64)
    num_differing = size * (100 - percent) // 100
    split_index = rng.integers(0, num_differing + 1)
    left = np.sort(union[split_index:])
    right = np.sort(union[: size - num_differing + split_index])
    band = scheme.bands(max(len(left), len(right)))[0]
    shared = np.intersect1d(
        scheme.signatures(left, band), scheme.signatures(right, band)
    )
    for features in (left, right):
        assert band in scheme.bands(len(features))
        assert len(shared) >= scheme.least_shared(len(features), band) >= 1


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(3, 90, 4000), (5, 80, 250_000)]
)
def test_join_matches_brute_force(spark, width, percent, block_shingles):
    rng = random.Random(width)
    word_lists = []
    for length, copies in [(6, 5), (20, 8), (100, 60), (400, 12), (30_000, 2)]:
        base = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 3 + length // 100))
            for _ in range(copies)
        ]
    chain = random_words(rng, 200)
    shared_prefix = random_words(rng, 60)
    word_lists += [chain[start : start + 100] for start in range(0, 100, 4)]
    word_lists += [
        shared_prefix + random_words(rng, rng.randint(1, 30)) for _ in range(40)
    ]
    boundary = random_words(rng, 100 + width - 1)
    word_lists += [boundary, boundary[: percent + width - 1], boundary[101 - percent :]]
    texts = [" ".join(words) for words in word_lists] + 2 * EDGE_CASE_TEXTS
    texts += ["TWO\nWORDS", "é 𝒳 \x00 \ufeff 字"]
    rng.shuffle(texts)
    shingle_sets = {
        id_: reference_shingles(text, width) for id_, text in enumerate(texts)
    }

    docs_df = documents_from_texts(spark, texts)
    join = JaccardJoin(docs_df, width, percent / 100, block_shingles=block_shingles)

    assert collect_sorted_rows(
        join.components().drop("representative_id")
    ) == reference_result(shingle_sets, percent)
    representative_ids = {
        features: id_ for id_, features in reversed(shingle_sets.items())
    }
    assert collect_sorted_rows(join.pairs()) == reference_similar_pairs(
        {id_: s for s, id_ in representative_ids.items()}, percent
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = " ".join(random_words(random.Random(0), 80))
    rows = [
        (7, text, None),
        (7, text, None),
        (2**62, f"{text} more", "web"),
        (None, text, "web"),
    ]
    rows += [(-3, None, "web"), (4, None, "web")]
    docs_df = with_conflicting_columns(documents_from_rows(spark, rows))
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-3,),
        (4,),
        (7,),
    ]


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents_from_texts(spark, [])).deduplicated().collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = (
        list(zip(path_nodes, path_nodes[1:]))
        + [(999, n) for n in range(400, 500)]
        + [(600, 600)]
    )
    components_df = connected_components(
        create_local_df(spark, edges, schema(a=LONG, b=LONG))
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_sample_matches_brute_force(spark, sample_export):
    documents = read_sample_rows(sample_export, "documents")
    shingle_sets = {
        row["doc_id"]: reference_shingles(row["text"], 3) for row in documents
    }
    result_df = queries.similar_documents(spark, sample_export)
    assert collect_sorted_rows(result_df.drop("representative_id")) == reference_result(
        shingle_sets, 90
    )
    assert assert_matches_sql(
        result_df, read_sql_file("farelake.llm", "similar_documents"), sample_export
    )
