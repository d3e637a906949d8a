"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barflow.llm.tokenizer import default_tokenizer_path
from barflow.sources.folders import materialise_to_scratch
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return materialise_to_scratch(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
        "odd-documents",
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialise_to_scratch(make_documents_df(spark, []), "no-documents")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def texts_by_id(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that converts text to token ids using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
