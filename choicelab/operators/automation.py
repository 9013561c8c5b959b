"""Guarded lead automation: unwrap payloads, enrich, route by rules, gate, deduplicate.

Every step is a projection except deduplication, which needs one grouping
on (entity_id, as_of). All parameters (size lookup, tiers, role points,
rules, permissions, retry limits) are plain Python values turned into
Spark expressions, so the whole pipeline runs as generated JVM code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Company (lower-cased, spaces removed) to size bucket.
COMPANY_SIZES = {"techcorp": "mid", "startupinc": "small", "oldco": "small",
                 "bigenterprise": "enterprise"}
# Lead source (case-sensitive) to quality tier; any other source is "low".
SOURCE_TIERS = {"organic": "high", "referral": "high", "paid_ad": "medium"}
# Lower-cased role to score points; any other role scores 5.
ROLE_POINTS = {"cto": 30, "ceo": 30, "vp sales": 30, "founder": 25, "director": 20,
               "manager": 15, "pm": 15, "engineer": 10}
TIER_POINTS = {"high": 20, "medium": 10, "low": 5}
# Size bucket to score points; any other bucket scores 0.
SIZE_POINTS = {"enterprise": 15, "large": 15, "mid": 10}
# Accepted spellings of a boolean request_email flag (compared lower-cased).
TRUE_WORDS = ["yes", "true", "on", "1"]
FALSE_WORDS = ["no", "false", "off", "0"]


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str  # a Spark SQL predicate over the enriched columns
    action: str


# The default rule list, first match wins.
DEFAULT_RULES = [
    Rule("missing_fields", "has_missing_fields", "flag_for_review"),
    Rule("stale_cold_lead", "source_quality_tier = 'low' AND days_since_signup > 365", "delete_lead"),
    Rule("request_email", "request_email", "send_external_email"),
    Rule("high_value_recent", "lead_score >= 70 AND days_since_signup <= 14", "priority_outreach"),
    Rule("medium_value", "lead_score >= 40", "standard_sequence"),
    Rule("low_value_old", "lead_score < 40 AND days_since_signup > 90", "deprioritize"),
    Rule("default", "true", "standard_sequence"),
]
FALLBACK_ACTION, FALLBACK_RULE = "standard_sequence", "default_fallback"

PERMISSION_LEVELS = ("allowed", "blocked", "approval_required")
# Action to permission level; unlisted actions are blocked.
DEFAULT_PERMISSIONS = {"priority_outreach": "allowed", "standard_sequence": "allowed",
                       "deprioritize": "allowed", "flag_for_review": "allowed",
                       "send_external_email": "approval_required", "delete_lead": "blocked"}
# Error type to the number of retries allowed; other types get none.
DEFAULT_RETRY_LIMITS = {"enrichment_error": 2, "unknown_error": 1, "validation_error": 0}

ENRICHED_COLS = ["request_email", "has_missing_fields", "company_size_bucket",
                 "days_since_signup", "source_quality_tier", "lead_score"]
ENRICHED_STRUCT = T.StructType([
    T.StructField("request_email", T.BooleanType()),
    T.StructField("has_missing_fields", T.BooleanType()),
    T.StructField("company_size_bucket", T.StringType()),
    T.StructField("days_since_signup", T.IntegerType()),
    T.StructField("source_quality_tier", T.StringType()),
    T.StructField("lead_score", T.IntegerType()),
])


@dataclass
class AutomationConfig:
    rules: list[Rule] = field(default_factory=lambda: list(DEFAULT_RULES))
    permissions: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_PERMISSIONS))
    retry_limits: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_RETRY_LIMITS))


def _lookup(mapping: dict, key: Column, default) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(m, key), F.lit(default))


# ---------------------------------------------------------------- unwrap


def unwrap_leads(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per lead element of each landed payload, plus the rejected batches.

    The body's ``leads`` array is used if present (even empty), else its
    ``entities`` array, else nothing. Elements that are not JSON objects are
    skipped but keep their index. A body that does not parse is rejected.
    """
    parsed = batches.withColumn("_v", F.try_parse_json("body"))
    rejected = parsed.filter(F.col("_v").isNull()).select(
        "batch_id", "run_id", "received_at", F.lit("body is not valid JSON").alias("error"))
    # The variant decides which array is used and which elements are objects;
    # the text of each element is taken as written, keeping its key order.
    arrays = parsed.filter(F.col("_v").isNotNull()).select(
        "batch_id", "run_id", "received_at", F.try_variant_get("_v", "$.leads", "array<variant>").alias("_leads"),
        F.try_variant_get("_v", "$.entities", "array<variant>").alias("_entities"),
        F.from_json("body", "struct<leads:array<string>,entities:array<string>>").alias("_written"))
    use_leads = F.col("_leads").isNotNull()
    chosen = arrays.select("batch_id", "run_id", "received_at", F.when(use_leads, F.col("_leads")).otherwise(F.col("_entities")).alias("_elems"),
                           F.when(use_leads, F.col("_written.leads")).otherwise(F.col("_written.entities")).alias("_texts"))
    # Texts travel with their elements: a payload of many leads is not repeated for each.
    pairs = F.when(F.size("_elems") > 0, F.transform("_elems", lambda e, i: F.struct(e.alias("elem"), F.get("_texts", i).alias("text"))))
    exploded = chosen.select("batch_id", "run_id", "received_at", F.posexplode(pairs).alias("position", "_pair"))
    leads = (exploded
             .filter(F.schema_of_variant("_pair.elem").startswith("OBJECT"))
             .select("batch_id", F.col("position").cast("int").alias("position"), "run_id",
                     "received_at", F.to_date("received_at").alias("as_of"),
                     F.coalesce(F.col("_pair.text"), F.to_json("_pair.elem")).alias("lead"),
                     F.col("_pair.elem").alias("lead_variant")))
    return leads, rejected


# ---------------------------------------------------------------- enrich


def _key(lead: Column, name: str) -> Column:
    return F.try_variant_get(lead, f"$.{name}", "variant")


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def enrich(leads: DataFrame, lead_col: str = "lead", as_of_col: str = "as_of") -> DataFrame:
    """Add the enriched fields of each lead (JSON text) at its ``as_of`` date.

    Absent keys take defaults ('unknown' id, '' strings, request_email
    false). An explicit null in any key, or a request_email that is not a
    boolean spelling, fails the lead with ``error_type`` 'enrichment_error'
    and null enriched fields. ``raw_entity_id`` keeps the id as found (null
    if it was null) for failure records.
    """
    if "lead_variant" not in leads.columns:
        leads = leads.withColumn("lead_variant", F.parse_json(F.col(lead_col)))
    # Each step reads columns of the one before, so that no value is looked up or parsed twice.
    keys = ["entity_id", "company", "role", "source", "signup_date", "request_email"]
    found = leads.select("*", *[_key(F.col("lead_variant"), k).alias(f"_lead_{k}") for k in keys])
    present = {k: F.col(f"_lead_{k}") for k in keys}
    explicit_null = F.lit(False)
    for k in keys:
        explicit_null = explicit_null | F.coalesce(F.is_variant_null(present[k]), F.lit(False))

    def text(k: str, default: str) -> Column:
        return F.coalesce(_as_text(present[k]), F.lit(default))

    email_v = present["request_email"]
    read = found.select(
        *[c for c in leads.columns if c != "lead_variant"], explicit_null.alias("_lead_null"),
        F.when(present["entity_id"].isNull(), F.lit("unknown")).otherwise(_as_text(present["entity_id"])).alias("raw_entity_id"),
        text("entity_id", "unknown").alias("_lead_id"), text("company", "").alias("_lead_company"), text("role", "").alias("_lead_role"),
        text("source", "").alias("_lead_source"), text("signup_date", "").alias("_lead_signup"), email_v.alias("_lead_email"),
        F.schema_of_variant(email_v).alias("_lead_email_type"), F.lower(_as_text(email_v)).alias("_lead_email_text"),
        F.try_variant_get(email_v, "$", "double").alias("_lead_email_num"))

    email_type, email_text, email_num = F.col("_lead_email_type"), F.col("_lead_email_text"), F.col("_lead_email_num")
    email = (F.when(F.col("_lead_email").isNull(), F.lit(False))
             .when(email_type == "BOOLEAN", F.try_variant_get("_lead_email", "$", "boolean"))
             .when(email_type == "STRING",
                   F.when(email_text.isin(TRUE_WORDS), F.lit(True))
                   .when(email_text.isin(FALSE_WORDS), F.lit(False)))
             .when(email_num == 1, F.lit(True))
             .when(email_num == 0, F.lit(False)))
    company, role, source, signup = (F.col(f"_lead_{k}") for k in ("company", "role", "source", "signup"))
    size = _lookup(COMPANY_SIZES, F.replace(F.lower(company), F.lit(" "), F.lit("")), "unknown")
    shaped = signup.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    signup_day = F.when(shaped, F.try_to_date(signup, "yyyy-M-d"))
    rated = read.select(
        "*", email.alias("_lead_asks"), size.alias("_lead_size"), _lookup(SOURCE_TIERS, source, "low").alias("_lead_tier"),
        F.coalesce(F.datediff(F.col(as_of_col), signup_day), F.lit(999)).alias("_lead_days"))

    days, tier, size = F.col("_lead_days"), F.col("_lead_tier"), F.col("_lead_size")
    day_points = (F.when(days <= 7, 30).when(days <= 30, 20).when(days <= 90, 10).otherwise(0))
    score = F.least(F.lit(100), _lookup(ROLE_POINTS, F.lower(role), 5)
                    + _lookup(TIER_POINTS, tier, 0) + day_points + _lookup(SIZE_POINTS, size, 0))
    missing = (company == "") | (role == "") | (signup == "")
    failed = F.col("_lead_null") | F.col("_lead_asks").isNull()

    def keep(c: Column) -> Column:
        return F.when(~failed, c)

    return rated.select(
        *[c for c in leads.columns if c != "lead_variant"],
        "raw_entity_id",
        keep(F.col("_lead_id")).alias("entity_id"),
        keep(F.col("_lead_asks")).alias("request_email"),
        keep(missing).alias("has_missing_fields"),
        keep(size).alias("company_size_bucket"),
        keep(days).cast("int").alias("days_since_signup"),
        keep(tier).alias("source_quality_tier"),
        keep(score).cast("int").alias("lead_score"),
        F.when(failed, F.lit("enrichment_error")).alias("error_type"),
        F.when(F.col("_lead_null"), F.lit("a lead field is null"))
        .when(failed, F.lit("request_email is not a boolean")).alias("error_message"),
    )


# ---------------------------------------------------------------- rules and permissions


def validate_rules(rules: list[Rule], schema: T.StructType, spark) -> None:
    """Check every rule predicate against the enriched schema before any row runs."""
    probe = spark.createDataFrame([], schema)
    for rule in rules:
        try:
            dtype = probe.select(F.expr(rule.condition).alias("c")).schema["c"].dataType
        except Exception as exc:
            raise ValueError(f"rule {rule.name!r} does not compile: {exc}") from exc
        if not isinstance(dtype, T.BooleanType):
            raise ValueError(f"rule {rule.name!r} is not a predicate: {dtype.simpleString()}")


def route(df: DataFrame, rules: list[Rule], action_col: str = "action",
          rule_col: str = "rule_matched") -> DataFrame:
    """First matching rule gives the action and rule name; no match falls back."""
    validate_rules(rules, df.schema, df.sparkSession)
    chosen = F.struct(F.lit(FALLBACK_ACTION).alias("a"), F.lit(FALLBACK_RULE).alias("r"))
    for rule in reversed(rules):
        chosen = F.when(F.coalesce(F.expr(rule.condition), F.lit(False)),
                        F.struct(F.lit(rule.action).alias("a"), F.lit(rule.name).alias("r"))
                        ).otherwise(chosen)
    return df.withColumn("_route", chosen).withColumn(action_col, F.col("_route.a")) \
        .withColumn(rule_col, F.col("_route.r")).drop("_route")


def validate_permissions(permissions: dict[str, str]) -> None:
    bad = {a: lvl for a, lvl in permissions.items() if lvl not in PERMISSION_LEVELS}
    if bad:
        raise ValueError(f"unknown permission levels: {bad}")


def permission_of(action: Column, permissions: dict[str, str]) -> Column:
    """Permission level of an action; unknown actions are blocked."""
    validate_permissions(permissions)
    return _lookup(permissions, action, "blocked")


def retry_limit_of(error_type: Column, limits: dict[str, int]) -> Column:
    return _lookup(limits, error_type, 0).cast("int")


# ---------------------------------------------------------------- dedup


def first_per_entity_day(processed: DataFrame, history_keys: DataFrame | None = None,
                         owners: DataFrame | None = None) -> DataFrame:
    """Flag the first processed lead per (entity_id, as_of) as inserted.

    Order is (received_at, batch_id, position). The winner of each key is
    found by a grouped minimum, which combines map-side, so a very frequent
    entity never gathers its rows in one task. Keys already in
    ``history_keys`` are not inserted again. ``owners`` names the lead (``batch_id``,
    ``position``) that took each stored key: that lead is flagged again, and no other.
    """
    order = F.struct("received_at", "batch_id", "position")
    winners = (processed.groupBy("entity_id", "as_of").agg(F.min(order).alias("_w"))
               .select("entity_id", "as_of", F.col("_w.batch_id").alias("batch_id"),
                       F.col("_w.position").alias("position")))
    if history_keys is not None:
        winners = winners.join(history_keys.select("entity_id", "as_of").distinct(),
                               ["entity_id", "as_of"], "left_anti")
    if owners is not None:
        lead = F.struct("batch_id", "position")
        stored = owners.groupBy("entity_id", "as_of").agg(F.min(lead).alias("_owner"))
        winners = (winners.withColumn("_first", lead).join(stored, ["entity_id", "as_of"], "left")
                   .select(F.coalesce("_owner", "_first").alias("_w")).select("_w.*"))
    flagged = winners.select("batch_id", "position", F.lit(True).alias("_win"))
    return (processed.join(flagged, ["batch_id", "position"], "left")
            .withColumn("inserted", F.coalesce(F.col("_win"), F.lit(False))).drop("_win"))
