"""Two example trade feeds, showing that a new feed only needs an entity declaration."""

from assaylake.entities import Entity, Field, not_negative, one_of, positive

TRADE_CUSTOMER = Entity(
    "customer",
    key=("c_custkey",),
    fields=(
        Field("c_custkey", "bigint"),
        Field("c_name", required=True),
        Field("c_nationkey", "int"),
        Field("c_acctbal", "double", rule=not_negative),
        Field("c_mktsegment"),
    ),
)

LINE_ITEM = Entity(
    "lineitem",
    key=("l_orderkey", "l_linenumber"),
    fields=(
        Field("l_orderkey", "bigint"),
        Field("l_partkey", "bigint", required=True),
        Field("l_suppkey", "bigint"),
        Field("l_linenumber", "int"),
        Field("l_quantity", "double", rule=positive),
        Field("l_extendedprice", "double", required=True, rule=not_negative),
        Field("l_discount", "double"),
        Field("l_tax", "double"),
        Field("l_returnflag", rule=one_of("A", "N", "R")),
        Field("l_linestatus"),
        Field("l_shipdate", "timestamp_ntz", required=True),
    ),
)

TRADE_FEEDS = (TRADE_CUSTOMER, LINE_ITEM)
