from collections.abc import Iterable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "bits component_id contaminated copies digest document host id kept key lines n n_words place rule score seed "
    "size start target tokens toxic variant verdict words _salt _group _range _right_doc_id"
).split()


@pytest.fixture(autouse=True)
def salting_from_few_rows(monkeypatch):
    monkeypatch.setattr("landfall.llm.corpus.DOCUMENTS_PER_SALT", 5)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for DataFrames with ids (default 0, 1, ...), the given text columns and ``CLASHING_COLUMNS``."""

    def make_df(
        id_column: str,
        ids: Iterable[int | None] | None = None,
        **columns: Sequence[str | None]
    ) -> DataFrame:
        num_rows = len(next(iter(columns.values())))
        arrays = {
            id_column: pa.array(range(num_rows) if ids is None else ids, pa.int64())
        }
        arrays |= {
            name: pa.array(values, pa.string()) for name, values in columns.items()
        }
        arrays |= {
            name: pa.array(["extra"] * num_rows, pa.string())
            for name in CLASHING_COLUMNS
        }
        return spark.createDataFrame(pa.table(arrays)).coalesce(3)

    return make_df


@pytest.fixture(scope="session")
def documents(table):
    return lambda texts, ids=None, **columns: table(
        "doc_id", ids, text=texts, **columns
    )
