from datetime import date

import pytest

from tests.support import make_job_paths, collect_sorted_rows, write_lines
from weirline.plans.rentals.metrics import REPORTS, publish_rental_metrics


def test_all_reports_are_overwritten_from_csv(spark, tmp_path):
    source_dir = tmp_path / "source"
    write_lines(
        source_dir / "rentals" / "june.csv",
        "rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,total_amount",
        "1,u1,v1,2024-06-01 23:00:00,2024-06-02 00:30:00.9,7,10",
        "2,u1,v1,2024-06-01 10:00:00,2024-06-01 09:30:00,7,30",
        "3,u1,v2,,2024-06-01 09:30:00,7,NaN",
        "4,stranger,v1,2024-06-02 10:00:00,2024-06-02 11:00:00,99,1000",
    )
    write_lines(source_dir / "users" / "all.csv", "user_id", "u1", "u2")
    write_lines(
        source_dir / "locations" / "all.csv", "name,location_id", '"North, 1",7'
    )
    write_lines(
        source_dir / "vehicles" / "all.csv", "vehicle_id,vehicle_type", "v1,van", "v2,"
    )
    for _ in range(2):
        publish_rental_metrics(spark, **make_job_paths(tmp_path, "source", "output"))

    assert {
        name: collect_sorted_rows(spark.read.parquet(str(tmp_path / "output" / name)))
        for name in REPORTS
    } == {
        "transaction_metrics": [(date(2024, 6, 1), 2, 40.0, 20.0, 1.5, -0.5, 0.5)],
        "user_metrics": [("u1", 3, 40.0, 20.0, 1.0, 30.0, 10.0)],
        "location_metrics": [("7", 40.0, 3, 20.0, 30.0, 10.0, 2)],
        "vehicle_metrics": [
            (None, None, 1, None, None, None, None),
            ("van", 40.0, 2, 20.0, 30.0, 10.0, 0.5),
        ],
    }


def test_missing_inputs_fail_the_job(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_rental_metrics(spark, **make_job_paths(tmp_path, "source", "output"))
    write_lines(tmp_path / "source" / "rentals" / "june.csv", "user_id", "u1")
    with pytest.raises(ValueError, match="total_amount"):
        publish_rental_metrics(spark, **make_job_paths(tmp_path, "source", "output"))
