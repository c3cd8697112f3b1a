"""A stopped migration continues from its finished stages, and only over the same inputs."""

from __future__ import annotations

import logging

import pytest

from marquee.config import MigrationConfig
from marquee.plans.run import MigrationRun
from marquee.sources.tables import INPUT_TABLES, read_table


def test_resuming_reuses_stages_and_refuses_changed_inputs(spark, small_dir, scratch, caplog):
    for name in INPUT_TABLES:
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/in/{name}.parquet")
    opened = lambda **other: MigrationRun.open(spark, f"{scratch}/in", work_dir=f"{scratch}/run", **other)
    caplog.set_level(logging.INFO, "marquee.plans.run")

    def built(run, last):
        caplog.clear()
        run.run_through(last)
        return {record.args[0] for record in caplog.records if record.msg.startswith("stage")}

    first = built(opened(), "golden_contacts")
    assert first
    rest = built(opened(resume=True), "line_links")
    assert rest and not rest & first
    assert built(opened(resume=True), "line_links") == set()

    with pytest.raises(ValueError, match="configuration"):
        opened(resume=True, config=MigrationConfig(amount="sum")).golden_contacts()
    rules = read_table(spark, small_dir, "label_rules")
    rules.filter("rule_id > 1").write.mode("overwrite").parquet(f"{scratch}/in/label_rules.parquet")
    with pytest.raises(ValueError, match="label_rules; use"):
        opened(resume=True).golden_contacts()
    with pytest.raises(ValueError, match="label_rules; use"):  # its finished stages could be taken for the new run's
        opened().golden_contacts()
