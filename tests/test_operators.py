"""Test operators on small adversarial inputs against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Row

from playrank import settings
from playrank.operators import colistening, popularity, retrieval
from playrank.operators.components import connected_components
from playrank.operators.cores import k_core_sizes
from playrank.operators.numbering import MAX_INT32, assign_dense_ids, assign_int32_ids
from playrank.operators.splitting import split_by_time, split_with_ranks
from playrank.plans import audits
from playrank.sources.schemas import INTERACTIONS, ITEM_FACTORS, USER_FACTORS
from playrank.sources.tables import Folder, create_literal_df
from tests import brute_force
from tests.awkward_data import EDGE_CASE_IDS
from tests.support import assert_same_rows, to_sorted_rows, select, create_session

PAIR_SCHEMA = "user_id long, item_id string"


def test_percent_rank_handles_ties_and_null_timestamps(spark):
    dates = [datetime(2016, 1, 1) + timedelta(days) for days in range(4)]
    rows = [
        (1, ts) for ts in (None, dates[0], dates[1], dates[1], dates[2], dates[3])
    ] + [(2, dates[3])]
    split_df = split_with_ranks(
        create_literal_df(spark, rows, "user_id long, listened_at timestamp_ntz")
    )
    expected = zip(
        rows, (0.0, 0.2, 0.4, 0.4, 0.8, 1.0, 0.0), ["train"] * 5 + ["val", "train"]
    )
    assert_same_rows(
        split_df, [(*row, rank, split_name) for row, rank, split_name in expected]
    )


@pytest.mark.parametrize("share", [0.0, 0.45, 0.7])
def test_skewed_user_split_matches_window_function(cramped, awkward_dir, share):
    """The fractions put the skewed user's cutoff among null timestamps, in a large tie, and between two microseconds."""
    listens = Folder(cramped, awkward_dir).read(INTERACTIONS["train"])
    split_expr = f"if(percent_rank <= {share}, 'train', 'val')"
    expected = select(
        awkward_dir,
        f"SELECT user_id, recording_msid, listened_at, {split_expr} FROM ranked_history",
    )
    assert_same_rows(split_by_time(listens, share), expected)


def test_skewed_user_ranks_match_window_function(spark, cramped, awkward_dir):
    sliced_df, baseline_df = (
        Folder(session, awkward_dir).read(INTERACTIONS["train"])
        for session in (cramped, spark)
    )
    assert_same_rows(split_with_ranks(sliced_df), split_with_ranks(baseline_df))


def test_dense_ids_follow_byte_order_across_range_partitions(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    keys = [*EDGE_CASE_IDS, *map(str, range(300))]
    ids, num_ids = assign_dense_ids(
        create_literal_df(session, zip([None, *keys, *keys]), "key string"),
        "key",
        "id",
        first=5,
    )
    assert num_ids == len(keys)
    assert_same_rows(
        ids,
        [
            (key, index)
            for index, key in enumerate(sorted(keys, key=str.encode), start=5)
        ],
    )


def test_assign_int32_ids_raises_on_overflow(spark):
    with pytest.raises(OverflowError):
        assign_int32_ids(spark.range(2), "id", "number", first=MAX_INT32)


def test_best_damping_prefers_smaller_constants_on_near_ties():
    ScoreRow = Row("beta_g", "beta_i", "mean_ap")
    scores = [
        ScoreRow(1_000, 100, 0.5 + 1e-15),
        ScoreRow(100, 1_000, 0.5),
        ScoreRow(100, 100, 0.4),
    ]
    assert popularity.select_best_damping(scores, "mean_ap") == (100, 1_000)


@pytest.mark.parametrize("hiding", [False, True])
@pytest.mark.parametrize("block_vectors", [700, 10_000])
def test_top_items_are_exact_with_ties_duplicates_and_varying_norms(
    spark, block_vectors, hiding
):
    session = create_session(spark, {settings.BLOCK_VECTORS.key: block_vectors})
    rng = np.random.default_rng(1)
    k = 7
    vectors = rng.integers(-4, 9, (5_000, 3)) * 2.0 ** rng.integers(-3, 2, (5_000, 1))
    vectors[::3] = vectors[0]
    items = {f"item{index}": vector for index, vector in enumerate(vectors)}
    users = dict(
        enumerate(
            [np.zeros(3), np.zeros(3), vectors[0], *rng.integers(-3, 4, (40, 3)) / 1.0]
        )
    )
    seen = (
        {
            user: brute_force.top_k_items(users[user], items, 50)[::2]
            for user in (1, 2, 3)
        }
        if hiding
        else {}
    )
    seen |= {4: list(items)[3:], 5: list(items)} if hiding else {}

    actual = retrieval.top_items(
        create_literal_df(
            session,
            [(user, vector.tolist()) for user, vector in users.items()],
            USER_FACTORS.schema,
        ),
        create_literal_df(
            session,
            [(item, vector.tolist()) for item, vector in items.items()],
            ITEM_FACTORS.schema,
        ),
        k,
        (
            create_literal_df(
                session,
                [(user, item) for user in seen for item in seen[user]],
                PAIR_SCHEMA,
            )
            if hiding
            else None
        ),
    )

    def get_expected_items(user: int) -> list[str]:
        excluded = set(seen.get(user, ()))
        return [
            item
            for item in brute_force.top_k_items(users[user], items, len(items))
            if item not in excluded
        ][:k]

    assert_same_rows(
        actual.drop("scores"), [(user, get_expected_items(user)) for user in users]
    )


@pytest.mark.parametrize(
    ("stations", "masked", "task_entries", "min_shared"),
    [
        (5, 63, 10**6, 3),
        (5, 4, 900, 3),
        (5, 3, 10**6, 1),
        (80, 75, 900, 3),
        (5, 200, 900, 3),
    ],
)
def test_neighbours_are_exact_with_heavy_users_and_popular_item(
    spark, monkeypatch, stations, masked, task_entries, min_shared
):
    monkeypatch.setattr(colistening, "LONG_HISTORY", 0)
    monkeypatch.setattr(colistening, "MASKED_USERS", masked)
    monkeypatch.setattr(colistening, "ITEMS_PER_CHUNK", 30)
    rng = random.Random(3)
    k = 4
    listeners = defaultdict(set)
    for user in range(200):
        for item in [
            0,
            *rng.sample(range(120), 100 if user < stations else rng.randint(0, 3)),
            user % 2,
        ]:
            listeners[f"item{item}"].add(user)
    pairs = [(user, item) for item, users in listeners.items() for user in users]

    expected = []
    for item, users in listeners.items():
        overlap = {
            other: len(users & other_users)
            for other, other_users in listeners.items()
            if other != item
        }
        ranked = sorted(
            (-(count**2) / len(listeners[other]), other)
            for other, count in overlap.items()
        )
        top_k = [other for _, other in ranked if overlap[other] >= min_shared][:k]
        cosines = (
            overlap[other] / math.sqrt(len(users) * len(listeners[other]))
            for other in top_k
        )
        expected += [
            (item, pos, other, overlap[other], next(cosines))
            for pos, other in enumerate(top_k, start=1)
        ]
    session = create_session(
        spark, {settings.TASK_ENTRIES.key: task_entries, settings.BLOCK_VECTORS.key: 25}
    )
    assert_same_rows(
        colistening.item_neighbours(
            create_literal_df(session, pairs, PAIR_SCHEMA), k, min_shared
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_ring(cramped):
    nodes = [f"node{index}" for index in random.Random(4).sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [("alone", "alone"), ("alone", None), edges[0], edges[0][::-1]]
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_rows(
        connected_components(create_literal_df(cramped, edges, "a string, b string"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, ring))
    )


def brute_force_k_core(pairs: list[tuple], k: int) -> tuple[int, int, int, int]:
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining_pairs = [
            (user, item)
            for user, item in pairs
            if user_degrees[user] >= k and item_degrees[item] >= k
        ]
        if len(remaining_pairs) == len(pairs):
            return k, len(user_degrees), len(item_degrees), len(pairs)
        pairs = remaining_pairs


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "empty_dir"])
def test_k_core_sizes_match_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = select(data_dir, "FROM history_pairs")
    assert_same_rows(
        audits.matrix_core_sizes(spark, data_dir),
        [brute_force_k_core(pairs, k) for k in (1, 2, 5, 10, 20)],
    )


@pytest.mark.parametrize(("session", "length"), [("cramped", 30), ("spark", 600)])
def test_k_core_fully_prunes_long_chains_and_keeps_rings(request, session, length):
    biclique = [(-user, f"core{item}") for user in range(1, 7) for item in range(6)]
    chain = [(-1, "link0")] + [
        (user, f"link{user + offset}") for user in range(length) for offset in (0, 1)
    ]
    band = [
        (1_000 + user, f"band{user + offset}")
        for user in range(length)
        for offset in range(5)
    ]
    ring = [
        (2_000 + user, f"ring{(user + offset) % 12}")
        for user in range(12)
        for offset in range(5)
    ]
    pairs = biclique + chain + band + ring
    k_values = (1, 2, 5, 7)
    actual = k_core_sizes(
        create_literal_df(request.getfixturevalue(session), pairs, PAIR_SCHEMA),
        k_values,
    )
    assert_same_rows(actual, [brute_force_k_core(pairs, k) for k in k_values])
