"""Data tests on the models and audits of the stored and topic tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.json import REQUIRED_KEYS, decode_payload, object_keys
from clickmill.operators import funnel
from clickmill.schemas import EVENT_TYPES
from clickmill.session import stored

STAGING_MODEL = "stg_events"
MART_MODEL = "fct_conversion_funnel"

# Reference statements in SQL of the audits that need no JSON parsing, used to test them.
DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM event_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
"""

REPLAY_DUPLICATES_SQL = """
SELECT src_partition, src_offset, count(*) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT event_json) AS distinct_payloads
FROM raw_events
WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL
GROUP BY src_partition, src_offset
HAVING count(*) >= 2
"""

OFFSET_COVERAGE_SQL = """
SELECT src_partition, min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       count(DISTINCT src_offset) AS stored_offsets,
       max(src_offset) - min(src_offset) + 1 - count(DISTINCT src_offset) AS missing_offsets,
       count(*) AS stored_rows
FROM raw_events
WHERE src_partition IS NOT NULL AND src_offset IS NOT NULL
GROUP BY src_partition
"""

# The declared not-null tests: staging columns, then mart columns.
STAGING_NOT_NULL = ("user_id", "session_id", "event_type", "sku", "price", "event_at")
MART_NOT_NULL = ("total_visitors", "total_adds", "total_purchases", "overall_conversion_pct")


def _failures(model: str, test: str, counts: dict[str, Column]) -> list[Column]:
    return [
        F.struct(F.lit(model).alias("model"), F.lit(name).alias("column_name"), F.lit(test).alias("test"),
                 F.coalesce(count, F.lit(0)).cast("long").alias("failures"))
        for name, count in counts.items()
    ]


def data_tests(staged: DataFrame, mart: DataFrame | None = None) -> DataFrame:
    """The eleven declared tests: ``model, column_name, test, failures``.

    Ten columns must not be null; the accepted-values test counts distinct
    unknown event types. ``mart`` is the stored funnel mart. Without it, the
    mart that ``staged`` gives is tested. Staging is read once: a first
    aggregate per user and type feeds the null counts and the mart alike.
    """
    keys = ("user_id", "event_type")
    per_type = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in STAGING_NOT_NULL if c not in keys],
    )
    unknown = F.when(~F.col("event_type").isin(*EVENT_TYPES), F.col("event_type"))
    counts = per_type.agg(
        *[F.sum(F.when(F.col(c).isNull(), F.col("rows")) if c in keys else F.col(c)).alias(f"null_{c}")
          for c in STAGING_NOT_NULL],
        F.count_distinct(unknown).alias("unknown_types"),
        *funnel.totals_per_type(),
    )
    tests = _failures(STAGING_MODEL, "not_null", {c: F.col(f"null_{c}") for c in STAGING_NOT_NULL})
    tests += _failures(STAGING_MODEL, "accepted_values", {"event_type": F.col("unknown_types")})
    if mart is None:
        counts = counts.select("*", *funnel.mart_rates())
        tests += _failures(MART_MODEL, "not_null", {c: F.col(c).isNull().cast("long") for c in MART_NOT_NULL})
        return counts.select(F.inline(F.array(*tests)))
    nulls = mart.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MART_NOT_NULL])
    mart_tests = _failures(MART_MODEL, "not_null", {c: F.col(c) for c in MART_NOT_NULL})
    return counts.select(F.inline(F.array(*tests))).unionByName(nulls.select(F.inline(F.array(*mart_tests))))


def dq_not_null(staged: DataFrame, mart: DataFrame | None = None) -> DataFrame:
    """Null counts for the ten not-null tests: six staging and four mart columns."""
    return data_tests(staged, mart).where(F.col("test") == "not_null").select(
        "model", "column_name", F.col("failures").alias("null_rows")
    )


def dq_accepted_values(parsed: DataFrame, accepted: tuple[str, ...] = EVENT_TYPES) -> DataFrame:
    """Non-null event types outside the accepted values, with their row counts."""
    bad = parsed.where(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*accepted))
    return bad.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))


def dq_report(staged: DataFrame, mart: DataFrame | None = None) -> DataFrame:
    """The eleven declared tests with failure counts and pass/fail."""
    return data_tests(staged, mart).withColumn("passed", F.col("failures") == 0)


def suspect_key_variants(parsed: DataFrame) -> DataFrame:
    """User ids and SKUs that differ from another value only by case or outer spaces.

    Rows are first counted per exact value (partial aggregation keeps the
    shuffle to distinct values); variants are then grouped by their
    normalised form, where each group holds only a handful of spellings.
    """
    # Unicode white space, plus the separator controls Python also strips.
    outer_space = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
    per_value = parsed.select(
        F.explode(F.array(
            F.struct(F.lit("user_id").alias("field"), F.col("user_id").alias("variant")),
            F.struct(F.lit("sku").alias("field"), F.col("sku").alias("variant")),
        )).alias("kv")
    ).select("kv.field", "kv.variant").where(F.col("variant").isNotNull())
    counts = per_value.groupBy("field", "variant").agg(F.count(F.lit(1)).alias("rows"))
    normalized = counts.withColumn(
        "normalized", F.lower(F.regexp_replace("variant", outer_space, ""))
    )
    shared = normalized.groupBy("field", "normalized").agg(
        F.count(F.lit(1)).alias("_variants")
    ).where(F.col("_variants") >= 2)
    return normalized.join(shared, ["field", "normalized"], "left_semi").select(
        "field", "normalized", "variant", "rows"
    )


def extra_key_inventory(messages: DataFrame) -> DataFrame:
    """Top-level keys carried beyond the six required ones, per key name.

    Each record contributes its distinct extra keys once; the aggregate by key
    name has one partial row per key per task.
    """
    objects = decode_payload(messages.select("published_at", "value"), fields=()).where("decoded")
    keys = objects.select(
        "published_at",
        F.explode(F.array_except(object_keys(F.col("value")),
                                 F.array(*[F.lit(k) for k in REQUIRED_KEYS]))).alias("key_name"),
    )
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts published in two or more records, compared byte for byte.

    Payloads can be kilobytes long and almost all are unique, so grouping the
    full text would shuffle the whole topic. Instead a first aggregate counts
    records per 64-bit hash and length (a few bytes per record); only records
    whose hash repeats are read again and grouped by their exact text, which
    also removes any hash collision.
    """
    valued = messages.select("value", "published_at").where(F.col("value").isNotNull())
    fingerprint = [F.xxhash64("value").alias("_h"), F.length("value").alias("_n")]
    repeated = (
        valued.select(*fingerprint)
        .groupBy("_h", "_n")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= 2)
        .select("_h", "_n")
    )
    candidates = valued.select("*", *fingerprint).join(stored(repeated, "repeated_payloads"), ["_h", "_n"], "left_semi")
    grouped = candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )
    return grouped.where(F.col("copies") >= 2)


def _positioned(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("src_partition").isNotNull() & F.col("src_offset").isNotNull())


def replay_duplicates(raw: DataFrame) -> DataFrame:
    """Source positions stored more than once, with copies, ingest span and distinct payloads.

    Positions are counted on the narrow key columns first; payload texts are
    compared only for the few positions stored twice or more.
    """
    keys = ["src_partition", "src_offset"]
    positioned = _positioned(raw)
    repeated = stored(positioned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).where(F.col("copies") >= 2), "repeated_positions")
    payloads = positioned.select(*keys, "event_json").join(repeated, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct("event_json").alias("distinct_payloads")
    )
    return repeated.join(payloads, keys).select(*repeated.columns, "distinct_payloads")


def offset_coverage(raw: DataFrame) -> DataFrame:
    """Per partition: stored offset range, distinct offsets, gaps and rows.

    Two aggregates: by (partition, offset), then by partition. Topics have
    few partitions, so the second level relies on partial aggregation: each
    task sends one row per partition.
    """
    per_offset = _positioned(raw).groupBy("src_partition", "src_offset").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_partition = per_offset.groupBy("src_partition").agg(
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("stored_offsets"),
        F.sum("_rows").cast("long").alias("stored_rows"),
    )
    return per_partition.select(
        "src_partition",
        "min_offset",
        "max_offset",
        "stored_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("stored_offsets")).alias("missing_offsets"),
        "stored_rows",
    )


def dedupe_raw_events(raw: DataFrame) -> DataFrame:
    """The raw table with one row per source position (earliest ingest wins, then the least payload).

    Rows without a position are all kept, exact repeats included: content is
    never used to de-duplicate. Replays are a small share of the table, so
    positions stored more than once are found on the key columns alone;
    rows at other positions pass through where they are read, and only the
    repeated positions' rows are shuffled to pick the earliest copy.
    """
    keys = ["src_partition", "src_offset"]
    columns = ["event_json", "ingested_at", *keys]
    repeated = stored(
        _positioned(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).select(*keys),
        "repeated_positions",
    )
    others = raw.select(*columns).join(repeated, keys, "left_anti")  # rows without a position match no key
    earliest = raw.join(repeated, keys, "left_semi").groupBy(*keys).agg(
        F.min(F.struct("ingested_at", "event_json")).alias("_row")
    ).select("_row.event_json", "_row.ingested_at", *keys)
    return others.select(*columns).unionByName(earliest)
