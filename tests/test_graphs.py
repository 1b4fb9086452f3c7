"""Tests for PageRank against a direct linear solve, and for catchment areas on high-diameter graphs."""

import random

import numpy as np
import pytest

from tests.compare import connect, collect_sorted_rows
from tests.made_up import ms_to_datetime, write_tables
from viewtally.operators import page_rank
from viewtally.operators.catchments import assign_catchment_areas
from viewtally.plans import sql_parts
from viewtally.plans.audience import PAGE_TRANSITIONS_SQL, page_importance
from viewtally.schemas import VIEW_SCHEMA


def assert_scores_converged(spark, data_dir: str) -> None:
    connection = connect(data_dir)
    pages = sorted(
        page
        for (page,) in connection.sql(
            f"SELECT DISTINCT {sql_parts.PAGE} FROM page_view"
        ).fetchall()
    )
    transition_matrix = np.zeros((len(pages), len(pages)))
    for source, target, _, probability in connection.sql(
        PAGE_TRANSITIONS_SQL
    ).fetchall():
        transition_matrix[pages.index(source), pages.index(target)] = probability
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / len(pages)
    exact_scores = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_matrix.T,
        np.full(len(pages), 0.15 / len(pages)),
    )
    scored_pages, scores = zip(*collect_sorted_rows(page_importance(spark, data_dir)))
    assert list(scored_pages) == pages
    assert np.abs(exact_scores - scores).sum() <= 1e-9


def write_navigation_tables(output_dir, *paths: str) -> str:
    """Write test tables with one user per navigation path, where each letter is a page viewed in order."""
    views = [
        (user, "A", page, ms_to_datetime(step))
        for user, path in enumerate(paths)
        for step, page in enumerate(path)
    ]
    return write_tables(output_dir, {"page_view": views})


def test_page_rank_converges(spark, data_dir):
    assert_scores_converged(spark, data_dir)


@pytest.mark.parametrize(
    "paths", [["a", "b"], ["aa"], ["abc"]], ids=["no moves", "one loop", "dead end"]
)
def test_page_rank_converges_on_minimal_graphs(spark, tmp_path, paths):
    assert_scores_converged(spark, write_navigation_tables(tmp_path, *paths))


def test_page_rank_converges_with_rank_sinks_and_salted_hub(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(page_rank, "LINKS_PER_TASK", 4)
    assert_scores_converged(
        spark, write_navigation_tables(tmp_path, "hahbhchdhe", "hxyx", "hpqrp", "z")
    )


def test_long_chain_of_shared_visitors_forms_one_catchment_area(frame):
    chain = [f"P{i:03d}" for i in random.Random(0).sample(range(200), 200)]
    visits = [
        (user, postcode) for user in range(199) for postcode in chain[user : user + 2]
    ]
    visits += [(500, "Q"), (500, ""), (0, ""), (501, "")]
    actual = collect_sorted_rows(
        assign_catchment_areas(
            frame(
                [(user, postcode, "w", ms_to_datetime(0)) for user, postcode in visits],
                VIEW_SCHEMA,
            )
        )
    )
    assert actual == [
        *((postcode, "P000", 200, 199) for postcode in sorted(chain)),
        ("Q", "Q", 1, 1),
    ]
