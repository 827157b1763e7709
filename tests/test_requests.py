"""Test atomic publishing and manifest verification of export requests."""

from pathlib import Path

import pytest

from claimspan.plans.release.exports import (
    REQUEST,
    Export,
    verify_request,
    write_exports,
)
from claimspan.runtime import create_small_dataframe
from claimspan.sources.bundles import Bundle, DamagedBundle
from tests.stops import interrupt_at_each_step
from tests.support import get_latest_request_dir, rows, read_report_lines


def publish(
    spark, output_dir: Path, person_count: int, export_names=("first", "second")
) -> None:
    cells_df = create_small_dataframe(
        spark, [{"week": 1, "people": person_count}], "week int, people bigint"
    )
    exports = [
        Export(name, cells_df, ["week"], ["people"], ["people"], cells_df)
        for name in export_names
    ]
    write_exports(spark, str(output_dir), exports, 10)


def read_request_contents(request_dir: Path) -> dict[str, str]:
    return {
        f"{path.parent.name}/{path.name}": read_report_lines(path)[1]
        for path in request_dir.glob("*port/*")
    }


def test_interrupted_publish_keeps_old_request_and_retry_publishes_new(spark, tmp_path):
    publish(spark, tmp_path, 11, ["first", "second", "retired"])
    old_contents = read_request_contents(get_latest_request_dir(spark, tmp_path))
    assert len(old_contents) == 6 and set(old_contents.values()) == {"1,11"}
    for _ in interrupt_at_each_step(lambda: publish(spark, tmp_path, 12)):
        assert (
            read_request_contents(get_latest_request_dir(spark, tmp_path))
            == old_contents
        )
    report_paths = [
        f"{subdir}/{name}"
        for subdir in ["export", "support"]
        for name in ["first", "second"]
    ]
    assert read_request_contents(
        get_latest_request_dir(spark, tmp_path)
    ) == dict.fromkeys(report_paths, "1,12")
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == [
        "request-000001",
        "request-000002",
    ]
    assert read_request_contents(tmp_path / "request-000001") == old_contents


def test_manifest_verification_detects_changed_missing_and_unlisted_files(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    publish(spark, output_dir, 11)
    request_dir = get_latest_request_dir(spark, output_dir)
    bundle = Bundle.find(spark, str(output_dir), REQUEST)
    assert bundle.verified().facts == {"threshold": 10, "exports": ["first", "second"]}

    edited_file, bad_crc_file, missing_file, _ = sorted(request_dir.glob("*/*/*.csv"))
    # Deliberately modify two files. The local file system detects only the one that keeps its CRC.
    edited_file.with_name(f".{edited_file.name}.crc").unlink()
    for file in (edited_file, bad_crc_file):
        file.write_text("week,people\n1,99\n")
    missing_file.unlink()
    (request_dir / "export" / "notes.txt").write_text("added later")
    states = [state for _, state in rows(verify_request(spark, str(request_dir)))]
    assert states == ["changed", "unlisted", "changed", "missing", "intact"]
    with pytest.raises(DamagedBundle, match="export/notes.txt is unlisted"):
        bundle.verified()


def test_verify_request_raises_when_no_request_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no request"):
        verify_request(spark, str(tmp_path / "nowhere"))
