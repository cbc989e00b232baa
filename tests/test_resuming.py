"""Test that streaming jobs return the same results with split input, an injected failure and a restart."""

import inspect
from itertools import pairwise

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from floorpulse.cli import JOBS
from floorpulse.plans.catalog import discover_queries
from floorpulse.plans.definitions import load_sql_definitions
from floorpulse.storage.folders import Folder
from tests.compare import assert_same_rows, run_sql
from tests.rows import Landing, load
from tests.threads import run_checks_concurrently

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if "replay(" in inspect.getsource(query)
}


def get_time_column(table):
    return "arrived_at" if "arrived_at" in table.column_names else "polled_at"


def stream_pieces(table, borders):
    """Split a table at each boundary timestamp, midway through the rows that share that timestamp."""
    time_col = get_time_column(table)
    table = table.sort_by(
        [
            (name, "ascending")
            for name in (time_col, "msg_id")
            if name in table.column_names
        ]
    )
    split_indices = [
        sum(
            pc.sum(compare(table[time_col], boundary)).as_py()
            for compare in (pc.less, pc.less_equal)
        )
        // 2
        for boundary in borders
    ]
    return [
        table[start:end] for start, end in pairwise([0, *split_indices, len(table)])
    ]


def poll_pieces(polls, borders):
    """Split a poll table so that each poll stays in one chunk and arrives no later than the rows it applies to."""
    chunk_ids = sum(
        pc.greater(polls["polled_at"], boundary).to_numpy() for boundary in borders
    )
    return [polls.filter(chunk_ids == chunk_id) for chunk_id in range(len(borders) + 1)]


class FaultInjectingReplay:
    """Test double for `replay` that runs a job three times, failing the second run after it publishes one output."""

    def __init__(self, base_dir, monkeypatch):
        self.folder, self.doomed = base_dir, set()
        original_publish = Folder.publish

        def publish_then_crash(directory, *args):
            original_publish(directory, *args)
            if directory.path.rpartition("/")[0] in self.doomed:
                raise OSError("made-up crash")

        monkeypatch.setattr(Folder, "publish", publish_then_crash)

    def __call__(self, job_class, spark, data_dir, **others):
        job_dir = self.folder / job_class.__name__
        feed = load(data_dir, job_class.feed)
        timestamps = feed[get_time_column(feed)].sort()
        boundaries = [timestamps[len(feed) // 5], timestamps[len(feed) * 3 // 5]]
        inputs = {
            "source": (
                Landing(job_dir, job_class.feed),
                stream_pieces(feed, boundaries),
            )
        }
        for option, table in others.items():
            split_fn = poll_pieces if table.endswith("_polls") else stream_pieces
            inputs[option] = Landing(job_dir, table), split_fn(
                load(data_dir, table), boundaries
            )

        def land_and_run(chunk_id):
            paths = {
                option: landing.add(chunks[chunk_id]).path
                for option, (landing, chunks) in inputs.items()
            }
            return job_class(
                spark, target=job_dir / "target", progress=job_dir / "progress", **paths
            ).run()

        land_and_run(0)
        self.doomed.add(str(job_dir / "target"))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            land_and_run(1)
        self.doomed.remove(str(job_dir / "target"))
        return land_and_run(2)


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_dir, tmp_path_factory):
    sql = load_sql_definitions()
    expected = {
        name: (
            run_sql(sql[name], awkward_dir)
            if name in sql
            else query(spark, awkward_dir)
        )
        for name, query in STREAMING_QUERIES.items()
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        replay = FaultInjectingReplay(tmp_path_factory.mktemp("resumed"), monkeypatch)
        for query in STREAMING_QUERIES.values():
            monkeypatch.setattr(inspect.getmodule(query), "replay", replay)
        yield from run_checks_concurrently(
            request,
            lambda name: assert_same_rows(
                STREAMING_QUERIES[name](spark, awkward_dir), expected[name]
            ),
        )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_is_unchanged_after_crash_recovery(resumed, name):
    resumed[name].result()


def test_every_job_is_covered():
    assert len(STREAMING_QUERIES) == len(JOBS)


@pytest.mark.parametrize("step", [1, -1], ids=["stored order", "reversed"])
@pytest.mark.parametrize(
    "query",
    [
        "stream_window_stats",
        "stream_line_load",
        "stream_fault_context",
        "stream_device_sessions",
    ],
)
def test_window_results_are_independent_of_batch_order(
    spark, odd_dir, tmp_path, monkeypatch, query, step
):
    def write_in_quarters(table_name):
        table = load(odd_dir, table_name)
        landing = Landing(tmp_path, table_name)
        for quarter in range(4)[::step]:
            landing.add(
                table[len(table) * quarter // 4 : len(table) * (quarter + 1) // 4]
            )
        return landing.path

    def replay(job_class, spark, data_dir, **others):
        paths = {
            option: write_in_quarters(name)
            for option, name in {"source": job_class.feed, **others}.items()
        }
        paths |= {name: tmp_path / name for name in ("target", "progress")}
        return job_class(spark, files_per_batch=1, **paths).run()

    monkeypatch.setattr(inspect.getmodule(STREAMING_QUERIES[query]), "replay", replay)
    assert_same_rows(
        STREAMING_QUERIES[query](spark, odd_dir),
        run_sql(load_sql_definitions()[query], odd_dir),
    )
