import os

import pytest
from pyspark.sql import functions as F

CLASHING = ("_id", "id", "mark", "spans", "size", "component", "row", "upto", "sure", "draws", "hash", "place", "_source", "_", "_m")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, source) rows; extra columns with names that operators use themselves come along."""

    def build(rows):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "web", 7) for r in rows]
        table = spark.createDataFrame(rows, "doc_id long, text string, source string, count int")
        return table.withColumns({c: F.lit(7) for c in CLASHING}).repartition(3)

    return build
