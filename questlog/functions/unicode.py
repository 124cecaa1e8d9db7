"""Unicode normalisation, the one text operation Spark has no built-in for."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfkd(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))


def nfkd(col: Column) -> Column:
    """NFKD compatibility decomposition (Arrow-batched, vectorised per batch)."""
    return _nfkd(col)


# Ship this module with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
