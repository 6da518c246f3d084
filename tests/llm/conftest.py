"""Fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from spanline.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
