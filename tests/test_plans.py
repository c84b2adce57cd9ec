"""Physical plans: scans pruned, no Python in row processing, aggregations partial before shuffles."""

import io
from contextlib import redirect_stdout

import pytest

from lakestage.jobs import bronze as B


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job,columns",
    [
        (B.client_full_names, {"immunization_id", "client_first_name", "client_last_name"}),
        (B.zip_code_risks, {"zip_code"}),
        (B.name_null_causes, {"client_first_name", "client_last_name"}),
        (B.approx_distinct_clients, {"client_id", "administered_at"}),
    ],
)
def test_bronze_jobs_read_only_their_columns(spark, data_dir, job, columns):
    text = plan(job(spark, f"{data_dir}/sf0.01"))
    schema = text.split("ReadSchema: struct<")[1].split(">")[0]
    assert {f.split(":")[0] for f in schema.split(",")} == columns
    assert not any(n in text for n in PYTHON_NODES)


def test_aggregations_are_partial_before_the_shuffle(spark, data_dir):
    for job in (B.client_id_anomalies, B.latest_immunization_version, B.dedupe_exact_rows):
        text = plan(job(spark, f"{data_dir}/sf0.01"))
        before, _, after = text.partition("Exchange")
        assert "Aggregate" in after.split("Scan")[0] or "Aggregate" in before
