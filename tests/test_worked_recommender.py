"""Tests for recommender features, scores and recommendations using small hand-computed cases."""

import math
from collections import Counter
from datetime import datetime

from tests.support import assert_same_rows, day, records

INTERACTION_COLUMNS = "interaction_id user_id game_id"


def term(term_type: str, weight: float, factor: float = 0.0, **key_columns) -> dict:
    """Build an fm_weights row with the given first latent factor and the rest set to zero."""
    return {
        "term": term_type,
        "weight": weight,
        "factors": [factor] + [0.0] * 7,
    } | key_columns


def test_fm_score_sums_linear_and_pairwise_terms_for_known_features(report):
    weights = [
        term("bias", 3.0),
        term("user", 0.5, 1.0, user_id=1),
        term("game", 0.25, 2.0, game_id=7),
        term("device", -1.0, 0.5, device="tv"),
    ]
    interactions = [
        (1, 1, 7, "tv"),
        (1, 1, 7, "tv"),
        (2, 1, 7, "TV"),
        (3, 2, None, "tv"),
    ]
    scores_df = report(
        "fm_score_interactions",
        fm_weights=weights,
        interactions=records(
            f"{INTERACTION_COLUMNS} device", *interactions, (4, None, None, None)
        ),
    )
    assert_same_rows(scores_df, [(1, 3, 6.25), (2, 2, 5.75), (3, 1, 2.0), (4, 0, 3.0)])


def test_interaction_features_use_latest_record_even_with_missing_values(report):
    users = [
        (1, 1, day(2), "tied", "north", 1.0),
        (2, 1, day(2), "current", None, math.nan),
        (3, 1, day(1), "late", "south", 3.0),
        (4, 1, None, "undated", "east", 4.0),
        (5, None, day(3), "nobody", "west", 5.0),
    ]
    interactions = [(1, 1, 7, 4.5), (1, 1, 7, 4.5), (2, None, 8, math.nan)]
    game = (1, 7, day(9), "cards", 0.5)
    features_df = report(
        "interaction_features",
        user_features=records(
            "record_id user_id event_time segment market balance", *users
        ),
        game_features=records("record_id game_id event_time game_type price", game),
        interactions=records(f"{INTERACTION_COLUMNS} rating", *interactions),
    )
    assert_same_rows(
        features_df,
        [
            (1, 1, 7, 4.5, "current", None, None, "cards", 0.5),
            (2, None, 8, *[None] * 6),
        ],
    )


def test_cold_start_recommends_unplayed_games_from_user_segment(report):
    segments = {1: "x", 2: "x", 3: "x", 4: None, 5: None}
    user_game_pairs = [
        (1, 9),
        (2, 9),
        (1, 8),
        (1, 8),
        (2, 6),
        (3, 7),
        (1, 7),
        (4, 5),
        (6, 8),
    ]
    users = [
        (user_id, user_id, day(1), segment) for user_id, segment in segments.items()
    ]
    recommendations_df = report(
        "cold_start_recommendations",
        fm_weights=[term("user", 0.0, user_id=user_id) for user_id in (1, 2)],
        user_features=records("record_id user_id event_time segment", *users),
        interactions=records(
            INTERACTION_COLUMNS, *[(i, *pair) for i, pair in enumerate(user_game_pairs)]
        ),
    )
    assert_same_rows(
        recommendations_df, [(3, 1, 9, 2), (3, 2, 6, 1), (3, 3, 8, 1), (5, 1, 5, 1)]
    )


def test_ranking_metrics_count_only_unseen_highly_rated_games_as_relevant(report):
    game_weights = [
        term("game", -float(game_id), game_id=game_id) for game_id in range(1, 14)
    ]
    holdout_time = datetime(2025, 10, 1)
    interactions = [
        (1, day(1), None),
        (1, holdout_time, 5.0),
        (2, holdout_time, 3.5),
        (3, holdout_time, 4.0),
    ]
    interactions += [
        (3, holdout_time, 5.0),
        (12, holdout_time, 5.0),
        (99, holdout_time, 5.0),
    ]
    metrics_df = report(
        "recommendation_ranking_metrics",
        fm_weights=[
            term("user", 0.0, user_id=1),
            term("user", 0.0, user_id=2),
            *game_weights,
        ],
        interactions=records(
            f"{INTERACTION_COLUMNS} event_time rating",
            *[(i, 1, *row) for i, row in enumerate(interactions)],
        ),
    )
    rank_2_discount = 1 / math.log2(3)
    assert_same_rows(
        metrics_df,
        [(1, 3, 1, 0.1, 1 / 3, rank_2_discount / (1 + rank_2_discount + 0.5))],
    )


def test_split_holds_out_quarter_of_rated_interactions_per_user_rounded_up(report):
    interactions = [
        (interaction_id, 1, 7, 3.0) for interaction_id in (0, 0, 1, 2, 3, 4)
    ]
    interactions += [
        (5, 2, 7, 1.0),
        (6, 2, 7, math.nan),
        (7, 2, None, 1.0),
        (8, None, 7, 1.0),
    ]
    split_df = report(
        "split_interactions_per_user",
        interactions=records(f"{INTERACTION_COLUMNS} rating", *interactions),
    )
    split_counts = Counter(
        (row.user_id, row.n_user, row.split) for row in split_df.collect()
    )
    assert split_counts == {(1, 5, "valid"): 2, (1, 5, "train"): 3, (2, 1, "valid"): 1}
