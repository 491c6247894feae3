"""Small test corpora. All words, pages and chats are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from assaylake.sources.literal import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """body bucket code copies family fingerprint first group ids keep_id kept key label length offset part pool
rank score shared start text_hash ticket _key _rank _lookup_key""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa an el is or um".split()


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return "".join(
        generate_word(rng) + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(words)
    ).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents covering nulls, empty and very long text, duplicate rows and ids, and whitespace variants."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, prose(4, 60_000)),
        (5, "z" * 30_000),
        (6, prose(6)),
        (6, prose(6)),
        (7, prose(7)),
        (7, prose(70)),
        (None, prose(7)),
        (None, prose(8)),
        (None, None),
        (-9, prose(6).replace(" ", " \x0b")),
        (
            2**62,
            "Ünïcödé 漢字 🧿 İ ß é \x00 it's <|endoftext|> <|ENDOFTEXT|> ▁two  spaces",
        ),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
