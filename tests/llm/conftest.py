import os
import sys

import pytest

# Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, ROOT)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Write small tables given as name=(rows, schema) and return their folder."""

    def write(**tables):
        folder = str(tmp_path_factory.mktemp("tables"))
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from texts, with ids from 0."""
    return lambda texts: spark.createDataFrame(
        [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)], DOCUMENT)
