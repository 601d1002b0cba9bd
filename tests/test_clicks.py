"""Tests for the clickstream jobs. All visitors, addresses and malformed records are synthetic."""

from datetime import datetime

from tests.support import (
    encoded,
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    table,
    write_lines,
    write_parquet,
)
from weirline.plans.clicks import enrichment, offers
from weirline.plans.clicks.enrichment import CLICK_RECORD_SCHEMA
from weirline.streaming.runs import await_all
from weirline.streaming.sinks import read_output, write_batch


def make_click_rows(*payloads: dict | str, batch: str = "r") -> list[tuple]:
    return [
        (f"{batch}{i}", datetime(2024, 6, 1), encoded(payload))
        for i, payload in enumerate(payloads)
    ]


def test_click_is_encoded_as_one_quoted_csv_line(spark):
    valid_payload = '{"id": 1.50, "user_id": null, "city": " \\"Old\\" Town", "browser": "Surf (iPad)", "traffic_source": "Bing"}'
    expected_line = '"1.50","","",""," ""Old"" Town","","Surf (iPad)","Yes","Bing","Search Engine","",""\n'
    invalid_payloads = ["not json", {"browser": None}, {"traffic_source": 5}]
    results = collect_sorted_rows(
        enrichment.encode_enriched_lines(
            table(
                spark,
                make_click_rows(valid_payload, *invalid_payloads),
                CLICK_RECORD_SCHEMA,
            )
        )
    )
    assert [row[1:] for row in results] == [
        ("Ok", encoded(expected_line)),
        *[("ProcessingFailed", encoded(payload)) for payload in invalid_payloads],
    ]


def test_traffic_source_uses_first_matching_category(spark):
    categories = {
        "Google Email": "Search Engine",
        "YouTube": "Social Media",
        "Email news": "Email",
        "google": "Direct",
    }
    clicks_df = table(
        spark,
        make_click_rows(*[{"traffic_source": source} for source in categories]),
        CLICK_RECORD_SCHEMA,
    )
    assert (
        dict(
            collect_sorted_rows(
                enrichment.classify_clicks(clicks_df).select(
                    "traffic_source", "traffic_source_category"
                )
            )
        )
        == categories
    )


def test_event_load_and_enrichment_resume_without_duplicates(spark, tmp_path):
    for batch, payloads in {
        "a": [{"id": " 1 "}, {"id": "x-1"}],
        "b": [{"id": 2, "user_id": ""}],
    }.items():
        write_parquet(
            tmp_path / "records" / f"{batch}.parquet",
            make_click_rows(*payloads, batch=batch),
            CLICK_RECORD_SCHEMA,
        )
        load_query = enrichment.start_event_load(
            spark,
            **make_job_paths(tmp_path, "records", "table", "rejects", "checkpoint"),
        )
        enrichment_query = enrichment.start_enrichment(
            spark,
            **make_job_paths(tmp_path, "records", "output"),
            checkpoint=str(tmp_path / "other"),
        )
        await_all([load_query, enrichment_query])
    assert collect_sorted_rows(
        read_output(spark, str(tmp_path / "table"), "id bigint, user_id bigint")
    ) == [(1, None), (2, None)]
    assert collect_sorted_rows(
        read_output(spark, str(tmp_path / "rejects"), "record_id string, status string")
    ) == [("a1", "bad_id")]
    assert collect_sorted_rows(
        read_output(spark, str(tmp_path / "output"), "record_id string")
    ) == [("a0",), ("a1",), ("b0",)]


def test_offers_use_current_purchase_history_for_each_batch(spark, tmp_path):
    def run_batch(batch: str, *history_lines: str) -> list[tuple]:
        write_lines(
            tmp_path / "landing" / "purchase_history" / f"{batch}.csv",
            "user_id,total_amount_spent",
            *history_lines,
        )
        clicks = make_click_rows(
            *[{"user_id": user_id} for user_id in ("1", "2", "3", "3", 3, "3 ")],
            "broken",
            batch=batch,
        )
        write_parquet(
            tmp_path / "records" / f"{batch}.parquet", clicks, CLICK_RECORD_SCHEMA
        )
        await_all(
            [
                offers.start_offers(
                    spark,
                    **make_job_paths(
                        tmp_path,
                        "records",
                        "landing",
                        "output",
                        "rejects",
                        "checkpoint",
                    ),
                )
            ]
        )
        return collect_sorted_rows(
            read_output(spark, str(tmp_path / "output"), offers.MESSAGE_SCHEMA)
        )

    first_batch_offers = [
        ("3", '{"user_id":"3","discount_percentage":30}', record_id)
        for record_id in ("a2", "a3")
    ]
    assert run_batch("a", "1,100", "2,100.99", "3,101") == first_batch_offers
    assert run_batch("b", "1,500", "3,0", "1,unknown") == [
        ("1", '{"user_id":"1","discount_percentage":30}', "b0"),
        *first_batch_offers,
    ]
    assert collect_sorted_rows(
        read_output(spark, str(tmp_path / "rejects"), "record_id string")
    ) == [("a6",), ("b6",)]


def test_replayed_batch_creates_no_new_files_for_downstream_streams(spark, tmp_path):
    write_batch(spark.range(3), str(tmp_path), 0)
    original_files = list_relative_paths(tmp_path, "*.parquet")
    write_batch(spark.range(3), str(tmp_path), 0)
    assert (
        original_files and list_relative_paths(tmp_path, "*.parquet") == original_files
    )
