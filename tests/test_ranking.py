"""Test distributed ranks, running totals, percentiles and sampling against reference results."""

import math
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from claimspan.functions.measures import seeded_hash
from claimspan.operators import ranking
from claimspan.operators.percentiles import compute_exact_percentiles
from claimspan.operators.sampling import sample_people
from claimspan.runtime import create_small_dataframe
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_and_running_totals_match_sorted_list(spark, monkeypatch, by):
    monkeypatch.setattr(ranking, "RUNNING_TOTAL_SLICE_ROWS", 16)
    rng = Random(1)
    records = [
        {
            "id": i,
            "team": rng.choice(["a", "a", "b", None]),
            "points": rng.choice([0, 0, 3]),
        }
        for i in range(500)
    ]
    players_df = create_small_dataframe(
        spark, records, "id bigint, team string, points int"
    )
    ranked_df = ranking.with_rank(players_df, [desc("points"), "id"], by)
    totals_df = ranking.with_running_total(ranked_df, col("id"), "so_far", "total", by)

    expected = []
    for team in {r["team"] for r in records} if by else [None]:
        members = [r for r in records if not by or r["team"] == team]
        ids = [r["id"] for r in sorted(members, key=lambda r: (-r["points"], r["id"]))]
        ranked_totals = enumerate(zip(ids, accumulate(ids)), start=1)
        expected += [
            (i, rank, len(ids), cumsum, sum(ids)) for rank, (i, cumsum) in ranked_totals
        ]
    assert rows(totals_df, "id", "rank", "group_rows", "so_far", "total") == sorted(
        expected
    )


def test_ranking_single_tied_group_avoids_partition_skew(spark):
    tied_df = spark.range(7_000).selectExpr("id", "'only' AS model", "0.8 AS score")
    ranked_df = ranking.with_rank(tied_df, [desc("score"), "id"], ["model"])
    partition_sizes = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2_000
    assert ranked_df.filter("rank <> id + 1").isEmpty()


def test_percentiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "spread": [
            rng.lognormvariate(8, 2) * rng.choice([1, 1, -1]) for _ in range(999)
        ],
        "ties": [rng.choice([0.0, -0.0, 300.0, 484.0]) for _ in range(200)],
        "one band": [1e12 + step / 100 for step in range(100)],
        "single": [5.0],
        None: [1.0, 2.0, 4.0, 8.0, 100.0],
    }
    records = [
        {"g": g, "x": x}
        for g, values in groups.items()
        for x in [*values, None, math.nan]
    ]
    quantiles = [0.0, 0.2, 0.45, 0.5, 0.55, 1.0]
    df = create_small_dataframe(
        spark, [*records, {"g": "no values"}], "g string, x double"
    )
    result = {
        row.g: row
        for row in compute_exact_percentiles(df, "x", quantiles, ["g"]).collect()
    }
    assert result.keys() == groups.keys()
    for name, values in groups.items():
        assert result[name].value_count == len(values)
        actual = [result[name].percentiles[quantile] for quantile in quantiles]
        assert actual == pytest.approx(
            np.quantile(values, quantiles), rel=1e-15, abs=1e-9
        )


@pytest.mark.parametrize(("people", "drawn"), [(0, 0), (49, 0), (50, 1), (30_000, 300)])
def test_sample_selects_ids_with_lowest_hashes(spark, people, drawn):
    panel_df = spark.range(3 * people).selectExpr("id div 3 AS ssn_id")
    expected_df = panel_df.distinct().orderBy(seeded_hash(42, "ssn_id")).limit(drawn)
    assert rows(sample_people(panel_df, 0.01, seed=42)) == rows(expected_df)


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(spark):
    people_df = spark.range(20_000).selectExpr("id AS ssn_id")
    duplicated_df = people_df.union(people_df.filter("ssn_id < 5000")).repartition(13)
    baseline = rows(sample_people(people_df, 0.05, seed=1))
    assert rows(sample_people(duplicated_df, 0.05, seed=1)) == baseline
    assert 200 < sum(ssn_id < 5000 for (ssn_id,) in baseline) < 300
    assert (
        20 < len(set(baseline) & set(rows(sample_people(people_df, 0.05, seed=2)))) < 80
    )
