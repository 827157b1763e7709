"""Tests for differencing checks against all prior releases, using a set-based reference."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from random import Random

import pytest

from claimspan import plans
from claimspan.plans.release.exports import Export, UnsafeReleaseError
from claimspan.plans.release.ledger import CHANGES, NUMBERS, Ledger, publish_tracked
from claimspan.runtime import create_small_dataframe
from claimspan.sources.bundles import DamagedBundle
from tests.stops import interrupt_at_each_step
from tests.support import (
    claim_weeks,
    get_latest_request_dir,
    rows,
    read_report_lines,
    write_source,
)


def compute_reference_decisions(
    releases: Iterable[Mapping[tuple, set]], min_people: int
) -> Iterator[list]:
    """Yield, per release, each cell's size, prior release count and latest conflicting release."""
    history = defaultdict(dict)
    for release_number, cells in enumerate(releases, 1):
        decisions = []
        for cell, ids in sorted(cells.items()):
            conflicts = [
                n
                for n, prior in history[cell].items()
                if 0 < len(prior ^ ids) < min_people
            ]
            decisions.append(
                (*cell, len(ids), len(history[cell]), max(conflicts, default=None))
            )
            if not conflicts:
                history[cell][release_number] = ids
        yield decisions


def release(
    spark, base_dir: Path, groups: Mapping[str, Iterable[int]], min_people: int = 3
):
    records = [
        {"trade": trade, "ssn_id": x} for trade, ids in groups.items() for x in ids
    ]
    members = create_small_dataframe(spark, records * 2, "trade string, ssn_id bigint")
    sizes = [{"trade": trade, "people": len(ids)} for trade, ids in groups.items()]
    counts = create_small_dataframe(spark, sizes, "trade string, people bigint")
    export = Export(
        "jobs", counts, ["trade"], ["people"], ["people"], counts, (), lambda: members
    )
    ledger = Ledger(spark, str(base_dir / "ledger"))
    return publish_tracked(ledger, [export], str(base_dir / "out"), min_people)


def read_exported_lines(spark, base_dir: Path) -> list[str]:
    return read_report_lines(
        get_latest_request_dir(spark, base_dir / "out") / "export" / "jobs"
    )[1:]


def test_release_series_matches_reference_implementation(spark, tmp_path):
    rng = Random(0)

    def sample_members() -> set[int]:
        return set(rng.sample(range(8), rng.randint(3, 7)))

    series = [
        {f"t{n}": sample_members() for n in rng.sample(range(99), 80)} for _ in range(4)
    ]
    release_cells = [{("jobs", trade): ids for trade, ids in x.items()} for x in series]
    for groups, expected in zip(
        series, compute_reference_decisions(release_cells, min_people=3)
    ):
        assert rows(release(spark, tmp_path, groups).drop("value")) == expected
        expected_lines = [
            f"{trade},{n}" for _, trade, n, _, conflict in expected if conflict is None
        ]
        assert read_exported_lines(spark, tmp_path) == expected_lines
    assert {conflict for *_, conflict in expected} == {None, 1, 2, 3}


def test_value_stays_suppressed_until_membership_change_reaches_threshold(
    spark, tmp_path
):
    ledger_path = str(tmp_path / "ledger")

    def release_weekly_median(n_people: int) -> list[tuple]:
        panel = [claim_weeks(n, [1], claim_type=2)[0] for n in range(n_people)]
        source = write_source(tmp_path / f"panel-{n_people}", claim_weeks=panel)
        decisions = plans.tracked_release(
            spark, source, ledger_path, str(tmp_path / "out")
        )
        return rows(decisions, "value", "people", "earlier_releases", "too_close_to")

    assert release_weekly_median(10) == [(100.0, 10, 0, None)]
    assert release_weekly_median(11) == release_weekly_median(11) == [(None, 11, 1, 1)]
    assert release_weekly_median(20) == [(100.0, 20, 1, None)]
    changes = Ledger(spark, ledger_path).read(CHANGES)
    assert rows(changes, "ssn_id", "release") == [
        (n, 1 if n < 10 else 4) for n in range(20)
    ]
    headers = [
        read_report_lines(report)[0]
        for report in tmp_path.glob("out/request-*/*port/*")
    ]
    assert headers and not any("ssn" in header for header in headers)


def test_ledger_contains_published_values_after_interruption_at_any_step(
    spark, tmp_path
):
    def read_ledger_lines() -> set[str]:
        numbers_df = Ledger(spark, str(tmp_path / "ledger")).read(NUMBERS)
        return {f"{cell},{count}" for cell, count in rows(numbers_df, "cell", "people")}

    release(spark, tmp_path, {"mining": range(3)})
    for _ in interrupt_at_each_step(
        lambda: release(spark, tmp_path, {"mining": range(6)})
    ):
        assert (
            read_exported_lines(spark, tmp_path) == ["mining,3"]
            and "mining,3" in read_ledger_lines()
        )
    assert read_exported_lines(spark, tmp_path) == [
        "mining,6"
    ] and read_ledger_lines() == {"mining,3", "mining,6"}
    assert Ledger(spark, str(tmp_path / "ledger")).read(CHANGES).count() == 6


def test_unsafe_request_is_not_recorded_and_corrupt_ledger_blocks_release(
    spark, tmp_path
):
    with pytest.raises(UnsafeReleaseError):
        release(spark, tmp_path, {"mining": range(2)})
    assert not any(tmp_path.iterdir())
    release(spark, tmp_path, {"mining": range(3)})
    next(tmp_path.glob(f"ledger/entry-*/{CHANGES.file_name}/part-*")).unlink()
    with pytest.raises(DamagedBundle, match="is missing"):
        release(spark, tmp_path, {"mining": range(4)})
    assert read_exported_lines(spark, tmp_path) == ["mining,3"]
