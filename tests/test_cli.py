"""Test the command-line interface."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.cli import main
from forecourt.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])


@pytest.mark.parametrize("job", ["acceptance_suite"])
def test_exits_nonzero_when_checks_fail(job):
    assert main(["run", job, "--namespace", "vacant"]) == 1


@pytest.mark.parametrize("job", ["release_service_model"])
def test_exits_nonzero_when_model_fails_quality_gate(spark, tiny, tmp_path, job):
    noise = F.pmod(F.xxhash64("service_order_id"), F.lit(100_000))
    orders_df = spark.read.parquet(f"{tiny}/fact_service_orders.parquet")
    amount_columns = "labor_cost_usd", "total_usd"
    noisy_df = orders_df.withColumns(
        {name: F.col(name) + noise for name in amount_columns}
    )
    noisy_df.write.parquet(str(tmp_path / "fact_service_orders.parquet"))
    command = [
        "run",
        job,
        "--show",
        "0",
        "--set",
        'forest={"tree_count": 3, "max_depth": 5}',
    ]
    assert [
        main([*command, "--source", source]) for source in (tiny, str(tmp_path))
    ] == [0, 1]


@pytest.mark.parametrize(
    "arguments",
    [
        ["expired"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
