import os

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import SCHEMA

# Column names used by the operators themselves, plus two that require quoting.
CONFLICTING_COLUMNS = """
    row key added others hash record members place document number line id count numbers fingerprint mask leader
    size first copy shuffle_key removed_lines kept keep_id n_words Score predicted lang_pred replacements words ids part
    draw rate bad cells _column1 a.b `c""".split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from tuples of its leading columns; the rest are null."""
    return lambda rows: frame(SCHEMA, rows)


@pytest.fixture(scope="session")
def cluttered(documents):
    """Like `documents`, but add extra columns whose names collide with those used by the operators."""
    return lambda rows: documents(rows).select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
