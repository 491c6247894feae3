"""Tests comparing the skew-resistant operators with native Spark or brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    levenshtein,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from assaylake.operators import ordered
from assaylake.operators.components import assign_connected_components
from assaylake.operators.frequent import estimate_frequent_values
from assaylake.operators.joins import as_of_join, lookup_join
from assaylake.operators.ordered import BEFORE, UNBOUNDED_FRAME, OrderedGroups
from assaylake.operators.similarity import (
    MAX_SHORT_TEXT_LENGTH,
    generate_candidate_pairs,
    find_similar_texts,
)
from assaylake.session import configure
from tests.builders import values
from tests.comparison import assert_same_rows


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def many_partitions(spark):
    """Return a session that shuffles small inputs into many partitions, as it would large inputs."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", 12)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("keys", [["key"], []])
def test_chunked_windows_match_native_windows(many_partitions, keys):
    rng = Random(1)
    df = make_df(
        many_partitions,
        key=rng.choices(["hot", None, *"abcdefgh"], weights=[12, 6] + [1] * 8, k=600),
        place=rng.sample(range(600), 600),
        value=rng.choices([None, None, -5, 0, 3, 8], k=600),
    )
    value = col("value")
    value_struct = struct("value")
    groups = OrderedGroups.of(df, keys, ["place"])
    chunked = groups.with_columns(
        number=ordered.row_number(),
        running=ordered.sum_over(value),
        total=ordered.sum_over(value, UNBOUNDED_FRAME),
        peak=ordered.max_over(value * col("place")),
        earlier_peak=ordered.max_over(value * col("place"), BEFORE),
        previous=ordered.lag(value_struct),
        following=ordered.lead(value_struct),
    )
    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = df.withColumns(
        {
            "number": row_number().over(window),
            "running": F.sum(value).over(window),
            "total": F.sum(value).over(window.rowsBetween(*UNBOUNDED_FRAME)),
            "peak": F.max(value * col("place")).over(window),
            "earlier_peak": F.max(value * col("place")).over(
                window.rowsBetween(*BEFORE)
            ),
            "previous": lag(value_struct).over(window),
            "following": lead(value_struct).over(window),
        }
    )
    assert_same_rows(chunked.rows, expected_df)
    assert max(values(groups.chunks.groupBy("_chunk").count(), "count")) < 100


def test_lookup_join_splits_skewed_partition(many_partitions):
    for name in (
        "autoBroadcastJoinThreshold",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ):
        many_partitions.conf.set(f"spark.sql.{name}", "1")
    many_partitions.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    join_key = when(col("id") % 3 != 0, col("id")).alias("key")
    df = many_partitions.range(30_000, numPartitions=10).select(
        join_key, sha2(col("id").cast("string"), 256)
    )
    joined_pdf = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(joined_pdf) == 30_000 and joined_pdf["count"].max() == 10_000
    assert joined_pdf.task.value_counts().max() < 5_000


def test_as_of_join_finds_latest_change_on_or_before_each_day(spark):
    rng = Random(2)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(20)]
    changes = {(key, day): rng.random() for key in "ab" for day in rng.sample(days, 5)}
    lookups = [(rng.choice("abc"), rng.choice(days)) for _ in range(200)]
    actual_df = as_of_join(
        make_df(
            spark, key=[key for key, _ in lookups], day=[day for _, day in lookups]
        ),
        make_df(
            spark,
            key=[key for key, _ in changes],
            day=[day for _, day in changes],
            value=list(changes.values()),
        ),
        *("key", "day", "value"),
    )

    def find_latest_change(key: str, day: date) -> tuple | None:
        return max(
            (change for change in changes if change[0] == key and change[1] <= day),
            default=None,
        )

    expected = [
        (key, day, changes.get(find_latest_change(key, day))) for key, day in lookups
    ]
    assert values(actual_df, "key", "day", "value") == sorted(expected, key=repr)


def test_connected_components_match_min_label_propagation(spark):
    rng = Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        (member, f"chain {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in range(2000, 2200)]
    edges += [
        (rng.randrange(300), rng.choice([None, f"random {rng.randrange(200)}"]))
        for _ in range(600)
    ]

    labels = {
        node: member
        for member, link_key in sorted(edges, key=lambda edge: -edge[0])
        for node in (member, link_key)
    }
    while any(
        link_key and labels[member] != labels[link_key] for member, link_key in edges
    ):
        for member, link_key in edges:
            if link_key:
                labels[member] = labels[link_key] = min(
                    labels[member], labels[link_key]
                )

    members, link_keys = zip(*edges)
    components_df = assign_connected_components(
        make_df(spark, member=members, via=link_keys), "member", "via", "group"
    )
    assert values(components_df, "member", "group") == sorted(
        ((member, labels[member]) for member in members), key=repr
    )


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_find_similar_texts_matches_brute_force(spark):
    rng, alphabet = Random(4), "abé😀 "

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    lengths = [
        1,
        3,
        7,
        *range(MAX_SHORT_TEXT_LENGTH - 1, MAX_SHORT_TEXT_LENGTH + 5),
        47,
        90,
    ]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    blocks = {
        block: sorted({apply_random_edits(original) for _ in range(40)})
        for block, original in enumerate(originals)
    }
    expected = [
        (block, first, second, distance)
        for block, texts in blocks.items()
        for first, second in combinations(texts, 2)
        if (distance := edit_distance(first, second)) <= 2
    ]
    block, text = zip(
        *((block, text) for block, texts in blocks.items() for text in texts * 2)
    )
    actual_df = find_similar_texts(make_df(spark, block=block, text=text))
    assert values(actual_df, "block", "text", "other_text", "edits") == sorted(
        expected, key=repr
    )


def test_finds_all_similar_pairs_among_many_long_near_duplicates(spark):
    rng = Random(6)

    def make_random_string() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(5)))

    templates = [
        "the trustees of the family trust of {}{}",
        "{}" + "and sons " * 20 + "{}",
        "a" * 33 + "{}a{}",
    ]
    texts_df = make_df(
        spark,
        text=[
            template.format(make_random_string(), make_random_string())
            for template in templates
            for _ in range(70)
        ],
    ).distinct()
    pairs_df = texts_df.join(
        texts_df.toDF("other_text"), col("text") < col("other_text")
    )
    expected_df = pairs_df.withColumn("edits", levenshtein("text", "other_text")).where(
        "edits <= 2"
    )
    assert_same_rows(
        find_similar_texts(texts_df.withColumn("block", lit(0))).drop("block"),
        expected_df,
    )


def test_candidate_pairs_stay_bounded_for_long_texts_with_common_prefix(spark):
    rng = Random(7)
    names = [
        "the trustees of the family trust of "
        + "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(1500)
    ]
    assert generate_candidate_pairs(
        make_df(spark, text=names, block=[0] * len(names))
    ).count() < 200 * len(names)


def test_frequency_estimates_stay_within_error_bound(spark):
    rng = Random(5)
    ids = [str(int(rng.paretovariate(0.4))) for _ in range(60_000)] + [None] * 5000
    estimates_df = estimate_frequent_values(
        make_df(spark, id=ids).repartition(2), ["id"], 0.01
    )
    estimates = dict(values(estimates_df, "value", "estimated_rows"))
    exact_counts = Counter(filter(None, ids))
    assert len(estimates) <= 200 < len(exact_counts)
    assert all(
        0 <= count - estimates.get(value, 0) <= 0.01 * len(ids)
        for value, count in exact_counts.items()
    )
