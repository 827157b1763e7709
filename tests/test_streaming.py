"""Test that streaming matches batch results regardless of file splits, ordering or retries."""

import os
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from claimspan import plans, streaming
from claimspan.operators import claims_feed
from claimspan.plans.loading.claims import PANEL, REJECTED_CLAIMS, read_batched_feed
from claimspan.runtime import checkpoint
from claimspan.sources.csv_files import DELIVERY_WRITE_OPTIONS
from claimspan.sources.tables import CLAIM_WEEKS, CLAIMS_FEED, PERSON_IDS
from claimspan.sources.warehouse import Warehouse
from claimspan.streaming import monitors
from claimspan.streaming.inbox import ClaimsFileSource
from claimspan.streaming.panel import REJECTED_DELIVERIES
from tests.awkward_tables import generate_edge_case_tables
from tests.stops import stop_before_step
from tests.support import (
    claim_weeks,
    make_feed_record,
    make_table_df,
    rows,
    write_source,
    write_table,
)

FEED = generate_edge_case_tables()["claims_feed"]


class StreamTestHarness:
    """Writes Parquet files to a streaming input directory and provides an empty warehouse."""

    def __init__(self, base_dir):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.inbox = ClaimsFileSource(str(self.folder), "parquet", files_per_batch=1)
        self.warehouse = str(base_dir / "warehouse")

    def deliver(self, records):
        path = self.folder / f"delivery-{len(os.listdir(self.folder))}.parquet"
        write_table(path, CLAIMS_FEED, records)
        return path

    def deliver_with_a_crash(self, run_job, step: int = 0):
        """Process the shuffled feed as three files, injecting one failure on the second."""
        shuffled_records = Random(3).sample(FEED, len(FEED))
        self.deliver(shuffled_records[0::3])
        run_job()
        self.deliver(shuffled_records[1::3])
        with stop_before_step(step), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_job()
        self.deliver(shuffled_records[2::3])
        return run_job()


@pytest.fixture
def agency(tmp_path):
    return StreamTestHarness(tmp_path)


@pytest.fixture(scope="module")
def certified(spark):
    return claims_feed.extract_certifications(
        make_table_df(spark, CLAIMS_FEED, FEED)
    ).collect()


def collect_panel_by_ssn_hash(warehouse: Warehouse):
    return rows(
        warehouse.read(PANEL)
        .join(warehouse.read(PERSON_IDS), "ssn_id", "left")
        .drop("ssn_id")
    )


def test_streaming_panel_matches_batch_load(spark, agency, awkward_source):
    def run_job():
        return streaming.stream_weekly_load(
            spark, agency.inbox, awkward_source, agency.warehouse
        )

    agency.deliver_with_a_crash(run_job, step=8)
    stream_warehouse = Warehouse(spark, agency.warehouse)
    batch_warehouse = Warehouse(spark)
    plans.load_claims(spark, awkward_source, batch_warehouse.folder.root)
    assert collect_panel_by_ssn_hash(stream_warehouse) == collect_panel_by_ssn_hash(
        batch_warehouse
    )
    quarantined_df = stream_warehouse.read(REJECTED_DELIVERIES).drop("delivery")
    assert rows(quarantined_df) == rows(batch_warehouse.read(REJECTED_CLAIMS))


def test_replayed_file_does_not_overwrite_correction(spark, agency, tmp_path):
    original = [make_feed_record("ann", "20201219", "122620", total_pay="500")]
    correction = [make_feed_record("ann", "20201219", "010921", total_pay="100")]
    for records in [original, correction, original]:
        agency.deliver(records)
    source = write_source(tmp_path / "source")
    panel_df = streaming.stream_weekly_load(
        spark, agency.inbox, source, agency.warehouse
    )
    assert rows(panel_df, "certification_week", "total_pay") == [
        (date(2021, 1, 9), 100)
    ]


def test_streaming_load_succeeds_without_occupation_crosswalk(
    spark, agency, tmp_path, caplog
):
    source = tmp_path / "source"
    write_table(source / CLAIM_WEEKS.file_name, CLAIM_WEEKS, claim_weeks(1, [1]))
    write_table(source / PERSON_IDS.file_name, PERSON_IDS, [{"ssn_id": 1, "ssn": "al"}])
    agency.deliver([make_feed_record("bo", "20201219", "122620", total_pay="5")])
    panel_df = streaming.stream_weekly_load(
        spark, agency.inbox, str(source), agency.warehouse
    )
    assert rows(panel_df, "ssn", "ssn_id", "total_pay") == [
        ("al", 1, 100),
        ("bo", 2, 5),
    ]
    assert "occupation_codes" in caplog.text


def test_new_record_updates_one_state_key_and_replay_updates_none(
    spark, agency, monkeypatch
):
    applied_changes = []
    apply_changes = monitors.apply_changes

    def record_and_apply_changes(warehouse, changes_df, batch_id):
        changes_df = checkpoint(changes_df)
        applied_changes.append(rows(changes_df.drop("week_end_date")))
        apply_changes(warehouse, changes_df, batch_id)

    monkeypatch.setattr(monitors, "apply_changes", record_and_apply_changes)
    agency.deliver(
        [
            make_feed_record(f"p{n}", "20201219", "122620", total_pay="10")
            for n in range(50)
        ]
    )
    agency.deliver([make_feed_record("p0", "20201219", "010221", total_pay="3")])
    agency.deliver(
        [
            make_feed_record(f"p{n}", "20201219", "122620", total_pay="10")
            for n in range(50)
        ]
    )
    totals_df = streaming.stream_weekly_counts(spark, agency.inbox, agency.warehouse)
    assert applied_changes == [[(1, 0, 1, 10)] * 50, [(0, 1, 0, -7)], []]
    assert rows(totals_df) == [(date(2020, 12, 19), 50, 1, 493)]


@pytest.mark.parametrize("step", [0, 2])
def test_weekly_counts_match_brute_force(spark, agency, certified, step):
    versions_by_week = defaultdict(lambda: defaultdict(list))
    for ssn, week, batch_date, pay in certified:
        versions_by_week[week][ssn].append((batch_date, pay is not None, pay))
    expected = []
    for week, versions_by_ssn in versions_by_week.items():
        payments = [
            max(versions)[2]
            for versions in versions_by_ssn.values()
            if max(versions)[1]
        ]
        recertified_count = sum(
            max(versions)[0] > min(versions)[0] for versions in versions_by_ssn.values()
        )
        expected.append(
            (
                week,
                len(versions_by_ssn),
                recertified_count,
                sum(payments) if payments else None,
            )
        )

    def run_job():
        return streaming.stream_weekly_counts(spark, agency.inbox, agency.warehouse)

    assert rows(agency.deliver_with_a_crash(run_job, step)) == sorted(expected)


def test_batch_quality_counts_each_row_exactly_once(spark, agency):
    def run_job():
        return streaming.stream_batch_quality(spark, agency.inbox, agency.warehouse)

    actual = rows(agency.deliver_with_a_crash(run_job, step=2))
    assert actual == rows(
        claims_feed.summarize_batch_quality(make_table_df(spark, CLAIMS_FEED, FEED))
    )
    assert sum(row[1] for row in actual) == len(FEED)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_spells_match_brute_force(spark, agency, certified):
    spells = []
    for ssn, week in sorted({(row.ssn, row.week_end_date) for row in certified}):
        if spells and spells[-1][0] == ssn and (week - spells[-1][2]).days <= 7:
            spells[-1] = (ssn, spells[-1][1], week, spells[-1][3] + 1)
        else:
            spells.append((ssn, week, week, 1))

    def run_job():
        return streaming.stream_claimant_spells(spark, agency.inbox, agency.warehouse)

    assert rows(agency.deliver_with_a_crash(run_job)) == spells


def test_late_arriving_file_fills_gap_and_merges_spells(spark, agency):
    def compute_spell_lengths():
        spells_df = streaming.stream_claimant_spells(
            spark, agency.inbox, agency.warehouse
        )
        return rows(spells_df, "week_count")

    assert compute_spell_lengths() == []
    agency.deliver(
        [make_feed_record("ann", week, "122620") for week in ["20200328", "20200411"]]
    )
    assert compute_spell_lengths() == [(1,), (1,)]
    os.utime(
        agency.deliver([make_feed_record("ann", "20200404", "010921")]), (1e9, 1e9)
    )
    assert compute_spell_lengths() == [(3,)]


def test_ingestion_is_lossless_and_idempotent(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV parsing edge cases.
    fragments = [
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "NA",
        "007",
        "é😀",
        "#",
        "\0",
        "\ufeff",
    ]
    rng = Random(4)

    def generate_random_text():
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(4)))])

    records = FEED + [
        {column: generate_random_text() for column in CLAIMS_FEED.columns}
        for _ in range(300)
    ]
    file_source = ClaimsFileSource(str(tmp_path / "inbox"))
    warehouse_dir = str(tmp_path / "warehouse")
    for batch in [records[::2], records[1::2]]:
        writer = make_table_df(spark, CLAIMS_FEED, batch).write.options(
            **DELIVERY_WRITE_OPTIONS
        )
        writer.mode("append").csv(str(tmp_path / "inbox"))
        streaming.ingest_claim_files(spark, file_source, warehouse_dir)
    totals_df = streaming.ingest_claim_files(spark, file_source, warehouse_dir)

    assert rows(CLAIMS_FEED.read(spark, warehouse_dir)) == rows(
        make_table_df(spark, CLAIMS_FEED, records)
    )
    expected_feed_df = claims_feed.with_batch_date(
        make_table_df(spark, CLAIMS_FEED, records)
    )
    assert rows(read_batched_feed(spark, warehouse_dir)) == rows(expected_feed_df)
    assert any(
        tmp_path.glob("warehouse/claims_feed.parquet/certification_week=2020-12-26")
    )
    values = [record[column] for record in records for column in CLAIMS_FEED.columns]
    distinct_rows = {
        tuple(record[column] for column in CLAIMS_FEED.columns) for record in records
    }
    char_count = sum(len(value or "") for value in values)
    expected = (
        len(records),
        len(distinct_rows),
        values.count(None),
        values.count(""),
        char_count,
    )
    assert totals_df.groupBy().sum().first() == expected


def test_ingestion_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    header = ",".join(reversed(list(CLAIMS_FEED.columns)))
    (tmp_path / "inbox" / "swapped.csv").write_text(f"{header}\n{',' * 31}\n")
    with pytest.raises(StreamingQueryException):
        streaming.ingest_claim_files(
            spark, ClaimsFileSource(str(tmp_path / "inbox")), str(tmp_path / "raw")
        )
