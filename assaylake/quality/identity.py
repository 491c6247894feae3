"""Entity resolution for customers with multiple ids, which the duplicate key check cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring,
    trim,
    when,
)

from assaylake.functions.text import is_blank, trimmed_lower
from assaylake.operators.components import assign_connected_components
from assaylake.operators.joins import lookup_join
from assaylake.operators.similarity import find_similar_texts
from assaylake.session import materialize

MIN_NAME_LENGTH = 6
MIN_PHONE_DIGITS = 7


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Find pairs of customers in the same city whose names are within a case-insensitive edit distance of two.

    Distinct names are matched first and then joined back to customers, so only matching pairs are generated.
    """
    normalized = customers.where(~is_blank("city")).select(
        trimmed_lower("city").alias("block"),
        lower("customer_name").alias("text"),
        struct("customer_id", "email").alias("one"),
    )
    candidates = materialize(normalized.where(length("text") >= MIN_NAME_LENGTH))
    shared_names = candidates.groupBy("block", "text").count().where("count > 1")
    name_pairs = find_similar_texts(candidates).union(
        shared_names.select("block", "text", "text", lit(0))
    )
    other_candidates = candidates.toDF("block", "other_text", "other")
    customer_pairs = name_pairs.join(candidates, ["block", "text"]).join(
        other_candidates, ["block", "other_text"]
    )
    return customer_pairs.where(
        "edits > 0 OR one.customer_id < other.customer_id"
    ).select(
        least("one.customer_id", "other.customer_id").alias("customer_id"),
        greatest("one.customer_id", "other.customer_id").alias("other_customer_id"),
        "edits",
        (col("one.email") == col("other.email")).alias("same_email"),
    )


def cluster_by_contact(valid_df: DataFrame) -> DataFrame:
    """Assign each customer id to a cluster of ids linked by a shared email or phone, directly or transitively.

    Placeholders are ignored: emails without ``@`` or ending in ``.invalid``, and phone numbers that are too short
    or repeat a single digit.
    """
    email = trimmed_lower("email")
    digits = regexp_replace("phone", "[^0-9]", "")
    is_email = email.contains("@") & ~email.endswith(".invalid")
    is_phone = (length(digits) >= MIN_PHONE_DIGITS) & (
        replace(digits, substring(digits, 1, 1)) != ""
    )
    contact = explode(array(when(is_email, email), when(is_phone, digits)))
    edges = materialize(
        valid_df.select(
            trim("customer_id").alias("customer_id"), contact.alias("contact")
        ).distinct()
    )
    members = (
        assign_connected_components(edges, "customer_id", "contact", "cluster_id")
        .drop("contact")
        .distinct()
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["cluster_id"])
