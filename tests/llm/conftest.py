"""Shared fixtures for the corpus tests. All texts are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from chartloom.llm.byte_vocabulary import load_vocabulary, tokenizer_path
from chartloom.llm.frames import BROADCAST_ROWS_SETTING
from chartloom.llm.jobs import BYTE_TOKENIZER
from chartloom.session import session_settings
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_DOCUMENTS, make_df
from tests.support import LOW_THRESHOLD_CONF
from tests.support.compare import read_parquet_records


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return null, blank, very long, duplicate and unusual rows, with columns that collide with internal names."""
    rows = random.Random(1).sample(EDGE_CASE_DOCUMENTS, len(EDGE_CASE_DOCUMENTS))
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    colliding_cols = (f"'own' AS `{name}`" for name in CLASHING_NAMES)
    make_df(spark, rows).repartition(3).selectExpr("*", *colliding_cols).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_records(sample, "documents")
    }


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture
def as_if_huge(spark):
    """Simulate a large dataset by disabling broadcasts and limiting tasks to fewer than a dozen rows."""
    with session_settings(spark, {**LOW_THRESHOLD_CONF, BROADCAST_ROWS_SETTING: "0"}):
        yield
