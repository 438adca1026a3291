"""Reliability queries against their DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest

from drivefleet.plans import reliability as rel
from tests.conftest import assert_same_rows, data_folder

CASES = [
    (rel.daily_vault_failures_job, rel.DAILY_VAULT_FAILURES_SQL),
    (rel.preview_daily_vault_failures_job, rel.PREVIEW_DAILY_VAULT_FAILURES_SQL),
    (rel.top_failing_models_job, rel.TOP_FAILING_MODELS_SQL),
    (rel.top_failing_vaults_job, rel.TOP_FAILING_VAULTS_SQL),
    (rel.vault_failure_ranking_job, rel.VAULT_FAILURE_RANKING_SQL),
    (rel.model_failure_share_job, rel.MODEL_FAILURE_SHARE_SQL),
    (rel.power_on_hours_summary_job, rel.POWER_ON_HOURS_SUMMARY_SQL),
    (rel.power_on_hours_summary_earliest_job, rel.POWER_ON_HOURS_SUMMARY_EARLIEST_SQL),
    (rel.power_on_hours_summary_by_drive_job, rel.POWER_ON_HOURS_SUMMARY_BY_DRIVE_SQL),
    (rel.power_on_hours_floor_rank_job, rel.POWER_ON_HOURS_FLOOR_RANK_SQL),
    (rel.hours_quantiles_by_model_job, rel.HOURS_QUANTILES_BY_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_folder(folder)
    assert_same_rows(job(spark, root), sql, root)
