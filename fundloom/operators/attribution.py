"""Attribution: credit trades, balances, holdings and lots to branches and managers.

A rule names up to twelve attributes that must equal the fact's, a channel
and a region subtree, a priority, a ratio and a validity.  Matching is a
hash join, not a nested loop:

* Rules are cut into pieces on which the versions of their channel and
  region nodes stay the same (``prepare_match_rules``).  A node with no
  version on a piece makes the rule a wildcard there.
* Each piece is keyed on its most selective bound test (an account, a
  serial, a product, a subtree, ...).  A subtree test becomes an equality:
  a node lies in a subtree exactly when its ancestor at the subtree root's
  depth is that root.  Facts are exploded once per key kind in use (at most
  one per test and tree depth), so the join is a broadcast hash join.
* The other bound tests and the date test run on the candidate pairs only.

The waterfall runs per fact over its rules sorted by (priority, rule id) as an
``aggregate`` fold inside the JVM.  A few rules use up most facts, however many
apply.  So it takes the rules in rounds of growing size, and a fact is tested
against those of a round only if the earlier ones left something of it; no pairs
are stored.  Intervals (holdings, lots) are cut at every boundary of the rules
that they meet; the fold runs once per segment and equal adjacent segments are
merged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fundloom.functions.codes import open_end, share_class, unwild_key, unwild_text, wild_text
from fundloom.operators import hierarchy as H
from fundloom.session import broadcast_if_small, materialize

EPS = 1e-7
FIRST_RULES = 32  # rules in the first round of a waterfall
WRITTEN_OUT = 2  # rounds whose rules become conditions of the query

# (rule column, fact column, kind) for the wildcard-or-equal tests.
EQ_TESTS = (
    ("dk_tano", "f_tano"),
    ("cserialno", "f_cserialno"),
    ("sk_account", "f_account"),
    ("sk_product", "f_product"),
    ("sk_tradeacco_reg", "f_tradeacco"),
    ("agencyno", "f_agencyno"),
    ("netno", "f_netno"),
    ("dk_marketioflag", "f_mkt"),
    ("dk_share_type", "f_share"),
    ("dk_cust_type", "f_cust"),
    ("sk_invpty_type", "f_cust"),
    ("sk_product_type", "f_ptype"),
)
KEY_RULE_COLUMNS = ("sk_account", "sk_product", "sk_tradeacco_reg")

SHARE_TYPE = "struct<area_rule_id:string,sk_org:bigint,manager:bigint,share:double>"


# --------------------------------------------------------------------------- facts

def standard_facts(df: DataFrame, products: DataFrame, cserial_col: str | None = "cserialno",
                   market_col: str | None = "marketioflag", cust_col: str = "dk_cust_type") -> DataFrame:
    """Add the fact columns the matcher reads (``f_*``) to trades, balances or lots."""
    p = products.select(F.col("sk_product").alias("_p_prod"), F.col("product_type").alias("f_ptype"))
    out = df.join(p, F.col("sk_product") == F.col("_p_prod"), "left").drop("_p_prod")
    return out.select(
        "*",
        F.col("dk_tano").alias("f_tano"),
        (F.col(cserial_col) if cserial_col else F.lit(None).cast("string")).alias("f_cserialno"),
        F.col("sk_account").alias("f_account"),
        F.col("sk_product").alias("f_product"),
        F.col("sk_tradeacco_reg").alias("f_tradeacco"),
        F.col("agencyno").alias("f_agencyno"),
        F.col("netno").alias("f_netno"),
        (F.col(market_col) if market_col else F.lit(None).cast("string")).alias("f_mkt"),
        share_class("dk_share_type").alias("f_share"),
        F.col(cust_col).alias("f_cust"),
        F.when(F.col("sk_agency") != -1, F.col("sk_agency")).alias("f_agency"),
        F.when(F.col("sk_region") != -1, F.col("sk_region")).alias("f_region"),
    )


def tree_timelines(org_tree: DataFrame, with_bounds: bool = False) -> DataFrame:
    """Node timelines of the CHANNEL and REGION trees (see ``hierarchy.node_timeline``)."""
    if with_bounds:
        return H.node_timeline(H.epoch_chains(org_tree, ["CHANNEL", "REGION"]), with_bounds)
    return H.timelines(org_tree, ["CHANNEL", "REGION"])


def _node_pieces(df: DataFrame, node_col: str, timeline: DataFrame, tree: str, prefix: str,
                 lo: str, hi: str, point: bool) -> DataFrame:
    """Cut rows at the changes of their node's chain.

    Rows whose node is null keep one piece with a null path.  ``lo``/``hi``
    are the row's inclusive date range (equal for point facts).
    """
    t = broadcast_if_small(timeline.filter(F.col("dk_tree") == tree)).select(
        F.col("sk_node").alias(f"{prefix}_n"), F.col("valid_from").alias(f"{prefix}_tf"),
        F.col("valid_to").alias(f"{prefix}_tt"), F.col("path").alias(f"{prefix}_path"),
        F.col("depth").alias(f"{prefix}_depth"), F.col("lval").alias(f"{prefix}_lval"),
        F.col("rval").alias(f"{prefix}_rval"))
    cond = (F.col(node_col) == F.col(f"{prefix}_n")) & (F.col(f"{prefix}_tf") <= F.col(hi)) & (
        F.col(f"{prefix}_tt") >= F.col(lo))
    j = df.join(t, cond, "left")
    if not point:
        hit = F.col(f"{prefix}_n").isNotNull()
        j = j.withColumn(lo, F.when(hit, F.greatest(lo, f"{prefix}_tf")).otherwise(F.col(lo))).withColumn(
            hi, F.when(hit, F.least(hi, f"{prefix}_tt")).otherwise(F.col(hi)))
    return j.drop(f"{prefix}_n", f"{prefix}_tf", f"{prefix}_tt")


# --------------------------------------------------------------------------- rules

def normalise_rules(rules: DataFrame) -> DataFrame:
    """Rules with wildcards turned into nulls; the payload columns are kept."""
    cols = []
    for rc, _ in EQ_TESTS:
        c = F.col(rc)
        cols.append((unwild_key(c) if rc in KEY_RULE_COLUMNS else unwild_text(c)).alias(rc))
    return rules.select(
        "area_rule_id", F.col("priority").cast("bigint").alias("priority"),
        F.col("ratio").cast("double").alias("ratio_d"), "ratio",
        (F.col("dk_anal_dymic") == "Y").alias("dyn"), "dk_anal_dymic",
        "sk_org", F.col("sk_invpty_of_custmngr").alias("manager"),
        "dk_org_tree", "dk_custmngr_type", "effective_from", "effective_to",
        unwild_key(F.col("sk_agency")).alias("sk_agency"), unwild_key(F.col("sk_region")).alias("sk_region"),
        unwild_text(F.col("dk_agency_type")).alias("dk_agency_type"), *cols)


def prepare_match_rules(rules: DataFrame, timeline: DataFrame, use_cserialno: bool = True,
                        use_marketioflag: bool = True, end_exclusive: bool = False,
                        scope: str | None = None) -> DataFrame:
    """Rule pieces ready for the mask join.

    Rules naming an agency type never apply (facts carry none); holdings
    drop rules naming a confirmation serial or market flag.  ``scope`` keeps
    only rules whose distributor is exactly that code.  Coverage is the
    inclusive validity, or ``[from, to)`` with ``end_exclusive`` (an open end
    stays open).
    """
    r = normalise_rules(rules).filter(F.col("dk_agency_type").isNull())
    if not use_cserialno:
        r = r.filter(F.col("cserialno").isNull())
    if not use_marketioflag:
        r = r.filter(F.col("dk_marketioflag").isNull())
    if scope is not None:
        r = r.filter(F.col("agencyno") == scope)
    end = F.col("effective_to")
    if end_exclusive:
        end = F.when(end == open_end(), end).otherwise(F.date_sub(end, 1))
    r = r.withColumn("r_from", F.col("effective_from")).withColumn("r_to", end).filter(
        F.col("r_from") <= F.col("r_to"))
    r = _node_pieces(r, "sk_agency", timeline, "CHANNEL", "ra", "r_from", "r_to", point=False)
    r = _node_pieces(r, "sk_region", timeline, "REGION", "rr", "r_from", "r_to", point=False)
    mask_cols = [F.col(rc).isNotNull().alias(f"m_{i}") for i, (rc, _) in enumerate(EQ_TESTS)]
    return materialize(r.select(
        "*", *mask_cols,
        F.coalesce(F.col("ra_depth"), F.lit(0)).alias("m_ag"),
        F.coalesce(F.col("rr_depth"), F.lit(0)).alias("m_rg"),
        *[F.col(rc).cast("string").alias(f"k_{i}") for i, (rc, _) in enumerate(EQ_TESTS)],
        F.when(F.col("ra_depth").isNotNull(), F.col("sk_agency")).alias("k_ag"),
        F.when(F.col("rr_depth").isNotNull(), F.col("sk_region")).alias("k_rg"),
    ))


# Order in which a rule's bound tests are tried as its join key: the first
# bound one in this order (most selective first) becomes the equi-join key,
# the others are checked on the candidate pairs.
KEY_ORDER = ("sk_tradeacco_reg", "sk_account", "cserialno", "sk_product", "netno", "agencyno", "AGENCY", "REGION",
             "dk_tano", "sk_product_type", "dk_share_type", "dk_cust_type", "sk_invpty_type", "dk_marketioflag")


def _key_choice(prepared: DataFrame) -> DataFrame:
    """Add ``key_kind`` (position in KEY_ORDER, -1 when nothing is bound), ``key_depth`` and ``key_value``."""
    idx = {rc: i for i, (rc, _) in enumerate(EQ_TESTS)}
    kind = F.lit(-1)
    value = F.lit(None).cast("string")
    depth = F.lit(0)
    for pos in reversed(range(len(KEY_ORDER))):
        name = KEY_ORDER[pos]
        if name == "AGENCY":
            bound, v, dep = F.col("k_ag").isNotNull(), F.col("k_ag").cast("string"), F.col("m_ag")
        elif name == "REGION":
            bound, v, dep = F.col("k_rg").isNotNull(), F.col("k_rg").cast("string"), F.col("m_rg")
        else:
            i = idx[name]
            bound, v, dep = F.col(f"k_{i}").isNotNull(), F.col(f"k_{i}"), F.lit(0)
        kind = F.when(bound, F.lit(pos)).otherwise(kind)
        value = F.when(bound, v).otherwise(value)
        depth = F.when(bound, dep).otherwise(depth)
    return prepared.withColumn("key_kind", kind).withColumn("key_value", value).withColumn("key_depth", depth)


def _fact_key_value(kind: int, depth: int) -> Column:
    name = KEY_ORDER[kind]
    if name == "AGENCY":
        return F.try_element_at(F.col("fa_path"), F.lit(depth)).cast("string")
    if name == "REGION":
        return F.try_element_at(F.col("fr_path"), F.lit(depth)).cast("string")
    fact_col = dict(EQ_TESTS)[name]
    return F.col(fact_col).cast("string")


def _fact_keys(kinds: list[tuple]) -> Column:
    """One (kind, depth, value) per join-key kind in use; a fact without the value gets no row for it."""
    items = [F.struct(F.lit(k).alias("kind"), F.lit(d).alias("depth"),
                      (F.lit("*") if k < 0 else _fact_key_value(k, d)).alias("value")) for k, d in kinds]
    if not items:
        return F.array().cast("array<struct<kind:int,depth:int,value:string>>")
    return F.filter(F.array(*items), lambda x: x["value"].isNotNull())


def _residual() -> Column:
    """Every bound test of the rule against the fact (wildcards are null on the rule side)."""
    cond = F.lit(True)
    for i, (_, fc) in enumerate(EQ_TESTS):
        rk = F.col(f"r_k_{i}")
        cond = cond & (rk.isNull() | (rk == F.col(fc).cast("string")))
    ag = F.col("r_k_ag").isNull() | (F.try_element_at(F.col("fa_path"), F.col("r_m_ag")) == F.col("r_k_ag"))
    rg = F.col("r_k_rg").isNull() | (F.try_element_at(F.col("fr_path"), F.col("r_m_rg")) == F.col("r_k_rg"))
    return cond & ag & rg


def match(facts: DataFrame, rules: DataFrame, timeline: DataFrame, lo: str, hi: str, point: bool,
          how: str = "left", **rule_opts) -> DataFrame:
    """Pair facts with applicable rule pieces.

    ``facts`` carry ``f_*`` columns (``standard_facts``) and an inclusive
    date range ``[lo, hi]`` (``lo == hi`` for point facts).  Interval facts are
    cut at their own node changes first, so each output row also has the
    piece's range in ``lo``/``hi``.  With ``how='left'`` facts without a rule
    keep one row with null rule columns.  Rule columns are prefixed ``r_``.

    Each rule piece is joined on its most selective bound test (``KEY_ORDER``);
    a fact is exploded once per key kind in use (a handful), and the other
    tests run on the candidate pairs only.
    """
    prepared = _key_choice(prepare_match_rules(rules, timeline, **rule_opts))
    # The key kinds in use: at most one per entry of KEY_ORDER and tree depth.
    kinds = [(r["key_kind"], r["key_depth"]) for r in
             prepared.select("key_kind", "key_depth").distinct().orderBy("key_kind", "key_depth").collect()]
    rp = broadcast_if_small(materialize(prepared.select(
        F.col("key_kind").alias("r_kind"), F.col("key_depth").alias("r_depth"),
        F.coalesce(F.col("key_value"), F.lit("*")).alias("r_value"),
        *[F.col(f"k_{i}").alias(f"r_k_{i}") for i in range(len(EQ_TESTS))],
        F.col("k_ag").alias("r_k_ag"), F.col("k_rg").alias("r_k_rg"), F.col("m_ag").alias("r_m_ag"),
        F.col("m_rg").alias("r_m_rg"),
        F.col("r_from"), F.col("r_to"), F.col("area_rule_id").alias("r_area_rule_id"),
        F.col("priority").alias("r_priority"), F.col("ratio_d").alias("r_ratio"),
        F.col("ratio").alias("r_ratio_dec"), F.col("dk_anal_dymic").alias("r_dk_anal_dymic"),
        F.col("dyn").alias("r_dyn"), F.col("sk_org").alias("r_sk_org"), F.col("manager").alias("r_manager"))))
    f = _node_pieces(facts, "f_agency", timeline, "CHANNEL", "fa", lo, hi, point)
    f = _node_pieces(f, "f_region", timeline, "REGION", "fr", lo, hi, point)
    f = f.withColumn("_fk", F.explode_outer(_fact_keys(kinds)))
    cond = (F.col("_fk.kind") == F.col("r_kind")) & (F.col("_fk.depth") == F.col("r_depth")) & (
        F.col("_fk.value") == F.col("r_value")) & _residual()
    if point:
        cond = cond & (F.col(lo) >= F.col("r_from")) & (F.col(lo) <= F.col("r_to"))
    else:
        cond = cond & (F.col("r_from") <= F.col(hi)) & (F.col("r_to") >= F.col(lo))
    j = f.join(rp, cond, how)
    drop = ["_fk", "r_kind", "r_depth", "r_value", "r_m_ag", "r_m_rg", "r_k_ag", "r_k_rg"] + [
        f"r_k_{i}" for i in range(len(EQ_TESTS))] + [c for c in j.columns if c.startswith(("fa_", "fr_"))]
    return j.drop(*drop)


# --------------------------------------------------------------------------- folds

def _emit(acc: Column, r: Column, share: Column) -> Column:
    return F.concat(acc["out"], F.array(F.struct(
        r["area_rule_id"].alias("area_rule_id"), r["sk_org"].alias("sk_org"),
        r["manager"].alias("manager"), share.alias("share"))))


def _start(policy: str) -> Column:
    """The state of a waterfall before its first rule."""
    out = F.array().cast(f"array<{SHARE_TYPE}>").alias("out")
    left, pp = F.lit(1.0).alias("left"), F.lit(None).cast("bigint").alias("pp")
    if policy == "tiered":
        return F.struct(left, F.lit(1.0).alias("tier"), pp, F.lit(False).alias("stopped"), out)
    return F.struct(left, F.lit(0.0).alias("tier"), pp, F.lit(None).cast("string").alias("pid"), F.lit(False).alias("pdyn"), out)


def priority_waterfall(sorted_rules: Column, state: Column | None = None) -> Column:
    """Shares by the priority waterfall with dynamic tiers.

    left = 1, tier_left = 0; for each rule while left > 1e-7: a dynamic rule
    following a dynamic rule of equal priority and another id takes
    max(tier_left, left) x ratio, any other takes min(left, ratio); a rule
    opening a priority that is dynamic sets tier_left = left; then left -=
    share.  Goes on from ``state``, the result for the rules before these.
    Returns a struct with left, out (array of shares) and what the next rules need.
    """

    def step(acc, r):
        same = (r["priority"] == acc["pp"]) & (r["area_rule_id"] != acc["pid"]) & r["dyn"] & acc["pdyn"]
        share = F.when(same, F.greatest(acc["tier"], acc["left"]) * r["ratio"]).otherwise(
            F.least(acc["left"], r["ratio"]))
        opens = acc["pp"].isNull() | (r["priority"] != acc["pp"])
        tier = F.when(opens & r["dyn"], acc["left"]).otherwise(acc["tier"])
        nxt = F.struct((acc["left"] - share).alias("left"), tier.alias("tier"), r["priority"].alias("pp"),
                       r["area_rule_id"].alias("pid"), r["dyn"].alias("pdyn"), _emit(acc, r, share).alias("out"))
        return F.when(acc["left"] > EPS, nxt).otherwise(acc)

    return F.aggregate(sorted_rules, _start("priority") if state is None else state, step)


def tiered_waterfall(sorted_rules: Column, state: Column | None = None) -> Column:
    """Shares by tiers: each rule takes its ratio of what was left when its tier began (see ``priority_waterfall``)."""

    def step(acc, r):
        opens = acc["pp"].isNull() | (r["priority"] != acc["pp"])
        stop = acc["stopped"] | (opens & (acc["left"] <= EPS))
        tier = F.when(opens, acc["left"]).otherwise(acc["tier"])
        share = tier * r["ratio"]
        nxt = F.struct((acc["left"] - share).alias("left"), tier.alias("tier"), r["priority"].alias("pp"),
                       F.lit(False).alias("stopped"), _emit(acc, r, share).alias("out"))
        halted = F.struct(acc["left"].alias("left"), acc["tier"].alias("tier"), acc["pp"].alias("pp"),
                          F.lit(True).alias("stopped"), acc["out"].alias("out"))
        return F.when(stop, halted).otherwise(nxt)

    return F.aggregate(sorted_rules, _start("tiered") if state is None else state, step)


def _fold(policy: str):
    if policy == "priority":
        return priority_waterfall
    if policy == "tiered":
        return tiered_waterfall
    raise ValueError(f"unknown policy {policy!r}")


def _with_remainder(result: Column) -> Column:
    """The fold's shares plus a remainder share (rule null, owner -1) when left > 1e-7."""
    rem = F.array(F.struct(F.lit(None).cast("string").alias("area_rule_id"), F.lit(-1).cast("bigint").alias("sk_org"),
                           F.lit(None).cast("bigint").alias("manager"), result["left"].alias("share")))
    return F.when(result["left"] > EPS, F.concat(result["out"], rem)).otherwise(result["out"])


# --------------------------------------------------------------------------- drivers

def _rounds(rules: DataFrame, timeline: DataFrame, policy: str, **rule_opts) -> list[Callable[[DataFrame], DataFrame]]:
    """The rounds of a waterfall: each adds ``_rules``, its sorted rule pieces that apply to a fact within [_lo, _hi].

    The first round has ``FIRST_RULES`` rules, each later one four times as many.  A fact of which nothing is left has no
    ``_rules`` in it.  Only tiers are taken whole, so there such a fact goes on as long as the priority that used it up does.
    """
    order = F.dense_rank().over(Window.orderBy("priority", "area_rule_id"))
    rule = F.struct("priority", "area_rule_id", F.col("ratio_d").alias("ratio"), "dyn", "sk_org", "manager",
                    F.col("r_from").alias("f"), F.col("r_to").alias("t"))
    tests = F.struct("k_ag", "m_ag", "k_rg", "m_rg", *[f"k_{i}" for i in range(len(EQ_TESTS))])
    pieces = materialize(prepare_match_rules(rules, timeline, **rule_opts).select(
        F.floor(F.log(4.0, 1 + 3 * (order - 1) / FIRST_RULES)).alias("round"), rule.alias("rule"), tests.alias("tests")))
    found = pieces.groupBy("round").agg(F.min("rule.priority").alias("first")).orderBy("round").collect()
    none = F.array().cast(ArrayType(pieces.schema["rule"].dataType))

    def of_round(number: int, first: int) -> Callable[[DataFrame], DataFrame]:
        visited = pieces.filter(F.col("round") == number)
        more = F.col("_state.left") > EPS
        if policy == "tiered":
            more = more | F.col("_state.pp").eqNullSafe(F.lit(first).cast("bigint"))
        if number < WRITTEN_OUT:
            few = _written_out(visited.orderBy("rule").collect(), visited.schema["rule"].dataType)
            return lambda f: f.withColumn("_rules", F.when(more, few).otherwise(none))
        many = visited.agg(F.array_sort(F.collect_list(F.struct("rule", "tests")))).scalar()
        applicable = F.transform(F.filter("_round", _applies), lambda r: r["rule"])
        return lambda f: f.withColumn("_round", F.when(more, many)).withColumn("_rules", F.coalesce(applicable, none))

    return [of_round(*r) for r in found]


def _written_out(pieces: list[Row], kind: StructType) -> Column:
    """Those of a few rule pieces that apply to the fact, each tested by a condition of its own that Spark compiles.

    Most facts need no other rules, and most rules test one or two columns, so this costs far less than ``_applies``.
    """
    def piece(rule: Row, tests: Row) -> Column:
        cond = (F.col("_hi") >= F.lit(rule["f"])) & (F.col("_lo") <= F.lit(rule["t"]))
        for node, depth, path in (("k_rg", "m_rg", "fr_path"), ("k_ag", "m_ag", "fa_path")):
            if tests[node] is not None:
                cond = cond & (F.try_element_at(path, F.lit(tests[depth])) == tests[node])
        for i in range(len(EQ_TESTS)):
            if tests[f"k_{i}"] is not None:
                cond = cond & (F.col(f"_f_{i}") == F.lit(tests[f"k_{i}"]))
        return F.when(cond, F.struct(*[F.lit(rule[c.name]).cast(c.dataType).alias(c.name) for c in kind]))

    return F.array_compact(F.array(*[piece(r["rule"], r["tests"]) for r in pieces]))


def _applies(piece: Column) -> Column:
    """Whether a rule piece applies to the fact within [_lo, _hi]."""
    rule, tests = piece["rule"], piece["tests"]
    cond = (rule["f"] <= F.col("_hi")) & (rule["t"] >= F.col("_lo"))
    cond = cond & (tests["k_rg"].isNull() | (F.try_element_at(F.col("fr_path"), tests["m_rg"]) == tests["k_rg"]))
    cond = cond & (tests["k_ag"].isNull() | (F.try_element_at(F.col("fa_path"), tests["m_ag"]) == tests["k_ag"]))
    for i in range(len(EQ_TESTS)):
        cond = cond & (tests[f"k_{i}"].isNull() | (tests[f"k_{i}"] == F.col(f"_f_{i}")))
    return cond


def _ready(facts: DataFrame, carried: list[str], timeline: DataFrame, point: bool, policy: str) -> DataFrame:
    """Facts over [_lo, _hi] with what the rules test, cut where their tree nodes change, before their first rule."""
    f = _node_pieces(facts, "f_agency", timeline, "CHANNEL", "fa", "_lo", "_hi", point)
    f = _node_pieces(f, "f_region", timeline, "REGION", "fr", "_lo", "_hi", point)
    tests = [F.col(fc).cast("string").alias(f"_f_{i}") for i, (_, fc) in enumerate(EQ_TESTS)]
    return f.select(*carried, "_lo", "_hi", "fa_path", "fr_path", *tests, _start(policy).alias("_state"))


def split_points(facts: DataFrame, key: list[str], date_col: str, rules: DataFrame, timeline: DataFrame,
                 policy: str = "priority", keep: list[str] | None = None, **rule_opts) -> DataFrame:
    """Attribute point facts on ``date_col``: one row per fact and share.

    ``key`` identifies a fact; ``keep`` are fact columns carried to the
    output.  Output: key, keep, area_rule_id, sk_org, sk_invpty_of_custmngr,
    div_ratio.
    """
    carried = [*key, *[c for c in (keep or []) if c not in key]]
    f = facts.withColumn("_lo", F.col(date_col)).withColumn("_hi", F.col(date_col))
    f = _ready(f, carried, timeline, True, policy)
    for visit in _rounds(rules, timeline, policy, **rule_opts):
        f = visit(f).withColumn("_state", _fold(policy)(F.col("_rules"), F.col("_state")))
    return f.select(*carried, F.explode(_with_remainder(F.col("_state"))).alias("_x")).select(
        *carried, "_x.area_rule_id", "_x.sk_org", F.col("_x.manager").alias("sk_invpty_of_custmngr"),
        F.col("_x.share").alias("div_ratio"))


def split_intervals(facts: DataFrame, key: list[str], from_col: str, to_excl_col: str, rules: DataFrame,
                    timeline: DataFrame, policy: str = "priority", **rule_opts) -> DataFrame:
    """Attribute facts held on ``[from, to)``, per day, merged into maximal ranges.

    Each fact is cut at every boundary of the rules that it meets (and of its own
    tree nodes); the waterfall runs once per segment with the rules covering
    it.  Adjacent segments with the same share for the same rule are merged.
    Output: key, area_rule_id, sk_org, sk_invpty_of_custmngr, valid_from,
    valid_to (exclusive), div_ratio.
    """
    f = facts.filter(F.col(from_col) < F.col(to_excl_col)).withColumn("_lo", F.col(from_col)).withColumn(
        "_hi", F.date_sub(F.col(to_excl_col), 1))
    f = _ready(f, key, timeline, False, policy)
    carried = [c for c in f.columns if c not in ("_lo", "_hi", "_state")]
    starts = F.flatten(F.transform("_rules", lambda r: F.array(r["f"], F.date_add(r["t"], 1))))
    starts = F.filter(starts, lambda day: (day > F.col("_lo")) & (day <= F.col("_hi")))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("_lo"), starts)))
    for visit in _rounds(rules, timeline, policy, **rule_opts):
        f = visit(f).withColumn("_starts", starts)
        # There always is a start. The outer form keeps Spark from checking that, for which it would do all earlier rounds again.
        f = f.select(*carried, "_hi", "_state", "_rules", "_starts", F.posexplode_outer("_starts").alias("_i", "_lo")).withColumn(
            "_hi", F.coalesce(F.date_sub(F.try_element_at("_starts", F.col("_i") + 2), 1), "_hi"))
        covering = F.filter("_rules", lambda r: (r["f"] <= F.col("_lo")) & (r["t"] >= F.col("_hi")))
        f = f.select(*carried, "_lo", "_hi", _fold(policy)(covering, F.col("_state")).alias("_state"))
    rows = f.select(*key, F.col("_lo").alias("sf"), F.date_add("_hi", 1).alias("st"),
                    F.explode(_with_remainder(F.col("_state"))).alias("_x")).select(
        *key, "sf", "st", "_x.area_rule_id", "_x.sk_org", "_x.manager", F.col("_x.share").alias("share"))
    return merge_ranges(rows, key + ["area_rule_id"], "sf", "st", ["share"], ["sk_org", "manager"]).select(
        *key, "area_rule_id", "sk_org", F.col("manager").alias("sk_invpty_of_custmngr"),
        F.col("sf").alias("valid_from"), F.col("st").alias("valid_to"), F.col("share").alias("div_ratio"))


def merge_ranges(rows: DataFrame, key: list[str], lo: str, hi_excl: str, same: list[str],
                 carry: list[str] | None = None) -> DataFrame:
    """Merge touching ``[lo, hi)`` ranges of one key whose ``same`` columns are equal."""
    carry = carry or []
    w = Window.partitionBy(*key).orderBy(lo)
    cont = F.lag(hi_excl).over(w) == F.col(lo)
    for c in same:
        cont = cont & F.lag(c).over(w).eqNullSafe(F.col(c))
    g = rows.withColumn("_new", F.when(cont, 0).otherwise(1)).withColumn("_grp", F.sum("_new").over(w))
    return g.groupBy(*key, "_grp").agg(
        F.min(lo).alias(lo), F.max(hi_excl).alias(hi_excl),
        *[F.first(c).alias(c) for c in same + carry]).drop("_grp")


# --------------------------------------------------------------------------- rule preparation report

def prepare_rules_report(rules: DataFrame, org_tree: DataFrame, w1: str, w2: str) -> DataFrame:
    """Rules cut by the versions of their nodes within window ``[w1, w2]``, with bounds."""
    tl = tree_timelines(org_tree, with_bounds=True)
    r = normalise_rules(rules)
    lo, hi = F.lit(w1).cast("date"), F.lit(w2).cast("date")
    r = r.withColumn("r_from", F.greatest(F.col("effective_from"), lo)).withColumn(
        "r_to", F.least(F.col("effective_to"), hi)).filter(F.col("r_from") <= F.col("r_to"))
    r = _node_pieces(r, "sk_agency", tl, "CHANNEL", "ra", "r_from", "r_to", point=False)
    r = _node_pieces(r, "sk_region", tl, "REGION", "rr", "r_from", "r_to", point=False)
    missing = (F.col("sk_agency").isNotNull() & F.col("ra_depth").isNull()) | (
        F.col("sk_region").isNotNull() & F.col("rr_depth").isNull())
    return r.select(
        "area_rule_id", F.col("r_from").alias("valid_from"), F.col("r_to").alias("valid_to"),
        "sk_agency", "sk_region", "agencyno",
        F.col("ra_lval").alias("agency_lval"), F.col("ra_rval").alias("agency_rval"),
        F.col("rr_lval").alias("region_lval"), F.col("rr_rval").alias("region_rval"),
        missing.alias("node_missing"))
