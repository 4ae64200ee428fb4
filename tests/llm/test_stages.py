"""Tests for scratch cleanup between stages and for resuming and recomputing materialized stages."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from doorgrid.llm.stages import apply_stages, stage_table, materialize_stages
from doorgrid.storage.scratch import materialize
from tests.support import get_parquet_mtimes, collect_sorted_rows


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


STAGES = [
    ("even", make_filter_stage("id % 2 = 0")),
    ("small", make_filter_stage("id < 5")),
]


def test_deletes_intermediate_scratch_files_but_keeps_input_and_result(spark):
    files = []

    def record_input_files(spark, docs, data_dir):
        files.extend(Path(urlparse(file).path) for file in docs.inputFiles())
        return docs

    docs = materialize(spark.range(10))
    assert collect_sorted_rows(
        apply_stages([*STAGES, ("last", record_input_files)], docs, "")
    ) == [(0,), (2,), (4,)]
    assert files and not any(file.exists() for file in files)
    assert docs.count() == 10


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    failing_stages = [
        STAGES[0],
        ("small", make_filter_stage("id < 8 or raise_error('stopped') is null")),
    ]
    with pytest.raises(Exception, match="stopped"):
        materialize_stages(failing_stages, spark.range(10), "", str(tmp_path), "first")
    mtimes_before = get_parquet_mtimes(tmp_path / "even")
    assert mtimes_before and not stage_table(spark, str(tmp_path), "small").exists

    resumed_df = materialize_stages(STAGES, spark.range(10), "", str(tmp_path), "first")
    assert collect_sorted_rows(resumed_df) == [(0,), (2,), (4,)]
    assert get_parquet_mtimes(tmp_path / "even") == mtimes_before


def test_stage_reruns_when_inputs_or_upstream_stages_change(spark, tmp_path):
    def run_stages(stages, start_id, input_version):
        return collect_sorted_rows(
            materialize_stages(
                stages, spark.range(start_id, 10), "", str(tmp_path), input_version
            )
        )

    assert run_stages(STAGES, 0, "first") == [(0,), (2,), (4,)]
    assert run_stages(STAGES, 3, "second") == [(4,)]
    assert run_stages(STAGES[1:], 3, "second") == [(3,), (4,)]
    assert run_stages(STAGES, 10, "third") == []
