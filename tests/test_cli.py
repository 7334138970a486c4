"""The command-line entry point: parameter parsing and job dispatch."""

import tempfile

import pytest

from salesmart.__main__ import _value, main
from tests.conftest import data_dir


def test_parameter_values():
    assert _value("147") == 147 and _value("none") is None and _value("True") is True
    assert _value("2024-01-01") == "2024-01-01"


def test_runs_a_job_and_writes_its_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["top_pairs_by_count", data_dir("sf0.001"), "--output", out, "--param", "limit=3"])
    assert spark.read.parquet(out).count() == 3


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
