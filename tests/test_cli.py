"""The command-line runner lists every job and runs one over a data folder."""

from __future__ import annotations

import contextlib
import io

from tripmart.__main__ import main


def test_runs_a_job(spark, root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["weather_today", "--data", f"{root}/sf0.001", "--as-of", "2024-02-15", "--show", "3"])
    assert "weather_condition" in out.getvalue()
