"""Test running jobs from the command line."""

import pytest

from claimspan import cli
from claimspan.sources.tables import CLAIM_WEEKS, CLAIMS_FEED
from tests.support import (
    SUMMER_ENTRY_WEEK,
    claim_weeks,
    make_feed_record,
    read_report_lines,
    write_source,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job_and_saves_result(tmp_path):
    panel = claim_weeks(1, [1, 2]) + claim_weeks(2, [1], SUMMER_ENTRY_WEEK)
    source = write_source(tmp_path / "source", claim_weeks=panel)
    options = [
        "--horizon",
        "2",
        "--cohorts",
        "early=2020-03-21,2020-03-28;late=2020-06-27",
    ]
    cli.main(["spell_labels", "--source", source, "--save", str(tmp_path), *options])
    saved_lines = sorted(read_report_lines(tmp_path / "spell_labels")[1:])
    assert saved_lines == ["1,early,2020-03-28,2,1", "2,late,2020-06-27,1,0"]


def test_sql_resolves_each_table_from_first_matching_source(awkward_source, tmp_path):
    write_table(
        tmp_path / "first" / CLAIM_WEEKS.file_name, CLAIM_WEEKS, claim_weeks(1, [1, 2])
    )
    query = "SELECT count(*) AS n FROM claim_weeks UNION ALL SELECT count(*) FROM county_regions"
    source = f"{tmp_path / 'first'},{awkward_source}"
    cli.main(["sql", "--source", source, "--query", query, "--save", str(tmp_path)])
    assert sorted(read_report_lines(tmp_path / "sql")) == ["2", "5", "n"]


def test_sql_can_query_loaded_warehouse_tables(tmp_path, capsys):
    record = make_feed_record("ann", "20201219", "122620")
    source = write_source(tmp_path / "source", claims_feed=[record])
    cli.main(
        ["load_claims", "--source", source, "--warehouse", str(tmp_path), "--show", "0"]
    )
    query = "SELECT load_action FROM claim_weeks JOIN loaded_batches USING (certification_week)"
    cli.main(["sql", "--source", str(tmp_path), "--query", query])
    assert "inserted" in capsys.readouterr().out


def test_streaming_job_reads_inbox_and_previews_result(tmp_path, capsys):
    record = make_feed_record("ann", "20201219", "122620")
    write_table(tmp_path / "inbox" / "week.parquet", CLAIMS_FEED, [record])
    path_options = [
        "--inbox-path",
        str(tmp_path / "inbox"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    cli.main(["stream_batch_quality", *path_options, "--file-format", "parquet"])
    assert "2020-12-26" in capsys.readouterr().out


def test_saves_results_with_array_or_geometry_columns(awkward_source, tmp_path):
    cli.main(["county_rate_map", "--source", awkward_source, "--save", str(tmp_path)])
    cli.main(["encode_categories", "--source", awkward_source, "--save", str(tmp_path)])
    assert any(
        line.endswith(",0001FF")
        for line in read_report_lines(tmp_path / "county_rate_map")
    )
    assert any(
        "gender=Male" in line
        for line in read_report_lines(tmp_path / "encode_categories")
    )


@pytest.mark.parametrize("options", [[], ["--source", "tables", "--since", "soon"]])
def test_rejects_missing_or_invalid_options(options):
    with pytest.raises(SystemExit):
        cli.main(["peak_weeks", *options])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
