"""Fixture for inspecting which columns a job would shuffle if its tables were large."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import settings


@pytest.fixture
def shuffles(spark):
    """Yield a function that runs a job and returns the input columns of each shuffle.

    Inspects the plans of the DataFrames the job writes or returns, with automatic broadcast joins suppressed.
    """

    def get_shuffle_columns(job, *args):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy:
            result = job(*args)
        with redirect_stdout(io.StringIO()) as plans:
            for df in (
                *(call.args[0]._df for call in write_spy.call_args_list),
                result,
            ):
                if isinstance(df, DataFrame):
                    df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", plans.getvalue())
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield get_shuffle_columns
