"""Sales channel resolution by prioritised key rules.

A rule builds a lookup key from up to four parts, each a slice of one of the
row's fields (``$$field:start,length``) or a literal.  The first rule (by
priority, then number) whose key names a channel node valid on the lookup
date wins; otherwise the distributor's root node, otherwise -1.

Candidates come from an equi-join on the distributor code, with each row
exploded into its own code and '*', so rules for every distributor never
turn into a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.warehouse import channel_nodes, root_key, unique_codes
from fundloom.session import broadcast_if_small, materialize


FIELDS = ("agencyno", "requestno", "tradeaccount", "areacode", "netno", "capitalmode", "bk_region")
PART_RE = r"^\$\$([A-Za-z_]+):([0-9]+),([0-9]+)$"


def parsed_rules(rules: DataFrame) -> DataFrame:
    """Rules with each of the four key parts split into field, start, length or literal."""
    cols = []
    for i in range(1, 5):
        e = F.col(f"rule_exp{i}")
        is_field = e.rlike(PART_RE)
        cols += [
            F.when(is_field, F.regexp_extract(e, PART_RE, 1)).alias(f"f{i}"),
            F.when(is_field, F.regexp_extract(e, PART_RE, 2).cast("int")).alias(f"s{i}"),
            F.when(is_field, F.regexp_extract(e, PART_RE, 3).cast("int")).alias(f"l{i}"),
            F.when(~is_field | e.isNull(), F.coalesce(F.lower(e), F.lit(""))).alias(f"lit{i}"),
        ]
    e2 = F.col("rule_exp2")
    cols.append((e2.isNotNull() & ~e2.rlike(PART_RE)).alias("part2_literal"))
    return rules.select("ag_split_ruleno", F.col("agencyno").alias("r_agencyno"), "rule_name",
                        F.col("priority").cast("int").alias("priority"), F.col("effective_from").alias("r_from"),
                        F.col("effective_to").alias("r_to"), *cols)


def _field_value(name: Column) -> Column:
    v = F.lit(None).cast("string")
    for f in FIELDS:
        src = F.concat(F.lit("N"), F.col(f)) if f == "bk_region" else F.col(f)
        v = F.when(name == f, src).otherwise(v)
    return v


def _part(i: int) -> Column:
    f, s, ln, lit = F.col(f"f{i}"), F.col(f"s{i}"), F.col(f"l{i}"), F.col(f"lit{i}")
    v = _field_value(f)
    bad = v.isNull() | (F.length(v) < s - 1)
    return F.when(f.isNull(), lit).when(bad, F.lit(None).cast("string")).otherwise(F.substring(v, s, ln))


def channel_key() -> Column:
    """The rule's key for the row: four parts joined by '.', null when a field is missing or short."""
    return F.concat(_part(1), F.lit("."), _part(2), F.lit("."), _part(3), F.lit("."), _part(4))


def candidates(rows: DataFrame, rules: DataFrame, date_col: str | None, gate_market: bool = True) -> DataFrame:
    """Rows paired with their candidate rules and the key each rule builds.

    ``date_col`` tests rule validity (None ignores it).  Rows whose market
    flag is not '9' only see '*' rules; rows with '9' skip '*' rules named 'S'.
    Rules named T_L or C_L are never candidates.
    """
    r = parsed_rules(rules).filter(~F.col("rule_name").isin("T_L", "C_L"))
    x = rows.withColumn("_ak", F.explode(F.array(F.col("agencyno"), F.lit("*"))))
    j = x.join(r, F.col("_ak") == F.col("r_agencyno"))
    if date_col is not None:
        j = j.filter((F.col(date_col) >= F.col("r_from")) & (F.col(date_col) <= F.col("r_to")))
    if gate_market:
        nine = F.col("marketioflag") == "9"
        star = F.col("r_agencyno") == "*"
        j = j.filter(F.when(nine, ~(star & (F.col("rule_name") == "S"))).otherwise(star))
    return j.withColumn("channel_key", channel_key()).drop("_ak")


def resolve(rows: DataFrame, id_col: str, rules: DataFrame, org_tree: DataFrame, date_col: str,
            validity_col: str | None, lookup_date: Column | None = None, extra_skip: Column | None = None) -> DataFrame:
    """First mapped rule per row, else the distributor's root node, else -1.

    Output: id_col, sk_agency, ag_split_ruleno, channel_key, node_level.
    """
    nodes = materialize(unique_codes(channel_nodes(org_tree)))
    n = nodes.select(F.col("node_code").alias("_nc"), F.col("sk_node").alias("_nn"),
                           F.col("node_level").alias("_nl"), F.col("effective_from").alias("_nf"),
                           F.col("effective_to").alias("_nt"))
    c = candidates(rows, rules, validity_col)
    if extra_skip is not None:
        c = c.filter(~extra_skip)
    d = lookup_date if lookup_date is not None else F.col(date_col)
    c = c.withColumn("_ld", d)
    hit = c.join(n, (F.col("channel_key") == F.col("_nc")) & (F.col("_ld") >= F.col("_nf")) & (F.col("_ld") <= F.col("_nt")))
    best = hit.groupBy(id_col).agg(F.min_by(F.struct(F.col("_nn").alias("sk_agency"), "ag_split_ruleno", "channel_key",
                                                     F.col("_nl").alias("node_level")),
                                            F.struct("priority", "ag_split_ruleno")).alias("_w"))
    base = rows.select(id_col, "agencyno", F.col(date_col).alias("_rd"))
    j = base.join(best, id_col, "left")
    # Sent to every task if few: dealt by code, all rows of a distributor would be in one task.
    j = j.join(broadcast_if_small(n), (root_key(F.col("agencyno")) == F.col("_nc")) & (F.col("_rd") >= F.col("_nf")) & (F.col("_rd") <= F.col("_nt")), "left")
    return j.select(
        id_col,
        F.coalesce(F.col("_w.sk_agency"), F.col("_nn"), F.lit(-1).cast("bigint")).alias("sk_agency"),
        F.col("_w.ag_split_ruleno").alias("ag_split_ruleno"),
        F.when(F.col("_w.sk_agency").isNotNull(), F.col("_w.channel_key"))
        .when(F.col("_nn").isNotNull(), root_key(F.col("agencyno"))).alias("channel_key"),
        F.coalesce(F.col("_w.node_level"), F.col("_nl")).alias("node_level"))
