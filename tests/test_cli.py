"""The command-line entry points signal failed checks through the exit status."""

from __future__ import annotations

import os

from scorestar import cli


def test_check_fails_on_dirty_extracts_unless_warn(spark, sf001):
    assert cli.main(["check", sf001]) == 1
    assert cli.main(["check", sf001, "--warn"]) == 0


def test_refresh_writes_and_fails(spark, sf001, tmp_dir):
    assert cli.main(["refresh", sf001, tmp_dir]) == 1
    assert os.path.isdir(os.path.join(tmp_dir, "tables", "rpt_proficiency_trends"))
    assert os.path.isdir(os.path.join(tmp_dir, "dashboard_data"))
