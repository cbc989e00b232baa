"""Tests for the command-line interface."""

import pytest

from floorpulse.cli import JOBS, main
from floorpulse.incremental.readings import KeyedReadings
from floorpulse.plans.catalog import discover_queries
from floorpulse.plans.definitions import load_sql_definitions
from tests.compare import assert_matches_sql


@pytest.fixture
def small_dir(data_root):
    return data_root / "sf0.001"


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


@pytest.mark.parametrize("job", JOBS)
def test_stream_job_requires_path_arguments(job, capsys):
    with pytest.raises(SystemExit):
        main(["stream", job])
    assert "required: --source, --target, --progress" in capsys.readouterr().err


def test_merge_output_matches_reference_sql(spark, small_dir, tmp_path):
    source = small_dir / "telemetry_batches.parquet"
    main(["merge", "readings", f"--source={source}", f"--target={tmp_path}"], spark)
    assert_matches_sql(
        KeyedReadings(spark, tmp_path).read(),
        load_sql_definitions()["readings_merge"],
        small_dir,
    )


def test_query_output_matches_reference_sql(spark, small_dir, tmp_path):
    main(["query", "status_bits", str(small_dir), f"--output={tmp_path}/out"], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        load_sql_definitions()["status_bits"],
        small_dir,
    )
