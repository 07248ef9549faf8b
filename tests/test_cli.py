"""The command line runs a job and writes its result."""

import os
import tempfile

from tidemark.__main__ import main


def test_explain_prints_the_plan(spark, sf001, capsys):
    assert main(["explain", "total_sales", "--source", sf001]) == 0
    assert "Physical Plan" in capsys.readouterr().out
