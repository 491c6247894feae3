"""Fixtures for a reference tokenizer and a Spark session that plans small tables like large ones."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from assaylake.llm import recipe


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(recipe.document_encoder().path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.END_ID,
    ]


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session with shuffle joins, no partition coalescing, and Arrow batches small enough to split groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
