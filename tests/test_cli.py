"""End-to-end tests of the CLI commands that publish tables from a directory of CSV extracts."""

import pyarrow.parquet as pq
import pytest

from shelfcast import cli
from shelfcast.streaming.ledger import SalesLedger
from tests import shop

DAYS = 90


def execute(spark, command_line):
    return cli.execute(spark, cli.parse_arguments(command_line.split()))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("extracts")
    requests = [{"request_id": 1, "skus": ["s1"]}, {"request_id": 2, "skus": []}]
    shop.write_tables(
        source_dir, policy_inputs=[shop.policy_row("A", 0)], score_requests=requests
    )
    return shop.write_csv_extracts(source_dir, **shop.make_valid_extracts(DAYS))


def test_stream_stops_after_processing_available_data(spark, source, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        shop.table("sales_daily", shop.sales("S0", [1, 2])),
        tmp_path / "landing" / "1.parquet",
    )
    path_args = (
        f"--landing {tmp_path}/landing --static {source} --output {tmp_path}/job"
    )
    assert execute(spark, f"stream --job category-demand {path_args}") == 0
    assert SalesLedger(spark, f"{tmp_path}/job").result().count() == 2
