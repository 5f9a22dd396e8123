"""Data observability computed from the data itself.

Layer metrics are row counts and latest times per (domain, stage); alert
rules are column expressions over those metrics and over a daily volume
history; alert transitions and health come from an ordered evaluation
history.  Every step is an aggregate or a window over small, pre-aggregated
series (one row per domain and day), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

C = F.col

DOMAIN_NAMES = ("inventory", "procurement", "sales")
STAGES = ("bronze", "silver", "quarantine", "staging", "fact", "snapshot")
# Expected refresh interval per stage, in seconds.
EXPECTED_SECONDS = {"bronze": 600, "silver": 1800, "staging": 1800, "fact": 3600}
WARNING_FACTOR, CRITICAL_FACTOR = 2, 5
VOLUME_WINDOW, VOLUME_MIN_SAMPLES = 6, 3
VOLUME_CRITICAL_RATIO, VOLUME_WARNING_RATIO = 0.2, 0.5
QUARANTINE_WARNING, QUARANTINE_CRITICAL = 1, 5
GAP_CRITICAL_MIN_BRONZE = 5


def stage_metric(df: DataFrame, domain: str, stage: str, time_col: str) -> DataFrame:
    """(domain, stage, row_count, last_update) of one layer, in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.max(time_col).alias("last_update")).select(
        F.lit(domain).alias("domain"), F.lit(stage).alias("stage"), C("row_count").cast("bigint"), C("last_update")
    )


def classified_stage_metrics(classified: DataFrame, domain: str, loaded_at) -> DataFrame:
    """Bronze, Silver, quarantine and staging metrics of one domain in a single aggregate.

    ``classified`` has one row per Bronze delivery with its quarantine
    reasons; Silver rows are those without reasons, and staging holds exactly
    the Silver rows, stamped with ``loaded_at``.
    """
    ok = F.size("quarantine_reasons") == 0
    ts = C("source_kafka_timestamp")
    agg = classified.agg(
        F.count(F.lit(1)).alias("b_n"), F.max(ts).alias("b_t"),
        F.count_if(ok).alias("s_n"), F.max(F.when(ok, ts)).alias("s_t"),
        F.count_if(~ok).alias("q_n"), F.max(F.when(~ok, ts)).alias("q_t"),
    )
    staged_at = F.when(C("s_n") > 0, F.lit(loaded_at).cast("timestamp"))
    stages = F.array(
        F.struct(F.lit("bronze").alias("stage"), C("b_n").alias("row_count"), C("b_t").alias("last_update")),
        F.struct(F.lit("silver").alias("stage"), C("s_n").alias("row_count"), C("s_t").alias("last_update")),
        F.struct(F.lit("quarantine").alias("stage"), C("q_n").alias("row_count"), C("q_t").alias("last_update")),
        F.struct(F.lit("staging").alias("stage"), C("s_n").alias("row_count"), staged_at.alias("last_update")),
    )
    return agg.select(F.explode(stages).alias("m")).select(
        F.lit(domain).alias("domain"), C("m.stage"), C("m.row_count").cast("bigint").alias("row_count"), C("m.last_update")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_reconciliation(metrics: DataFrame) -> DataFrame:
    """Per domain, gaps between consecutive layers and the unexplained Bronze gap."""
    wide = metrics.groupBy("domain").pivot("stage", list(STAGES)).agg(F.first("row_count"))
    unexplained = C("bronze") - C("silver") - C("quarantine")
    severity = (
        F.when((C("silver") == 0) & (C("bronze") >= GAP_CRITICAL_MIN_BRONZE), F.lit("CRITICAL"))
        .when(unexplained > 0, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return wide.select(
        "domain",
        (C("bronze") - C("silver")).alias("bronze_silver_gap"),
        (C("silver") - C("staging")).alias("silver_staging_gap"),
        (C("staging") - C("fact")).alias("staging_fact_gap"),
        (C("fact") - C("snapshot")).alias("fact_snapshot_gap"),
        unexplained.alias("unexplained_gap"),
        severity.alias("severity"),
    )


def freshness_alerts(metrics: DataFrame, as_of) -> DataFrame:
    """Lag of each layer's latest update against its expected interval."""
    expected = F.create_map(*[x for k, v in EXPECTED_SECONDS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    as_of_ts = F.lit(as_of).cast("timestamp")
    lag_micros = F.unix_micros(as_of_ts) - F.unix_micros(C("last_update"))
    lag = F.greatest(F.lit(0).cast("bigint"), F.floor(lag_micros / F.lit(1_000_000)).cast("bigint"))
    rows = metrics.filter(C("stage").isin(*EXPECTED_SECONDS)).select(
        "domain", "stage", "last_update", expected[C("stage")].alias("expected_seconds"),
        F.when(C("last_update").isNotNull(), lag).alias("lag_seconds"),
    )
    status = (
        F.when(C("lag_seconds").isNull(), F.lit("IDLE"))
        .when(C("lag_seconds") > C("expected_seconds") * CRITICAL_FACTOR, F.lit("CRITICAL"))
        .when(C("lag_seconds") > C("expected_seconds") * WARNING_FACTOR, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return rows.withColumn("status", status)


def daily_volume(bronze: DataFrame, topic_domains: dict[str, str]) -> DataFrame:
    """Deliveries per domain and UTC day, with 0 for empty days between first and last."""
    domain = None
    for topic, name in topic_domains.items():
        domain = F.when(C("source_topic") == topic, F.lit(name)) if domain is None else domain.when(C("source_topic") == topic, F.lit(name))
    counts = (
        bronze.select(domain.alias("domain"), F.to_date("source_kafka_timestamp").alias("day"))
        .filter(C("domain").isNotNull())
        .groupBy("domain", "day")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    spans = counts.groupBy("domain").agg(F.min("day").alias("__first"), F.max("day").alias("__last"))
    days = spans.select("domain", F.explode(F.sequence("__first", "__last")).alias("day"))
    return days.join(counts, ["domain", "day"], "left").select(
        "domain", "day", F.coalesce(C("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def volume_anomalies(volume: DataFrame) -> DataFrame:
    """Each day against the mean of up to six previous days (needs three, mean above 0)."""
    prev = Window.partitionBy("domain").orderBy("day").rowsBetween(-VOLUME_WINDOW, -1)
    out = volume.withColumn("samples", F.count("row_count").over(prev).cast("int")).withColumn(
        "baseline", F.avg(C("row_count").cast("double")).over(prev)
    )
    sum_prev = F.sum("row_count").over(prev)
    out = out.withColumn("__sum", sum_prev)
    # Exact thresholds: count <= ratio x mean  <=>  count x samples x 10 <= ratio x 10 x sum.
    scaled = C("row_count") * C("samples") * 10
    severity = (
        F.when((C("samples") < VOLUME_MIN_SAMPLES) | C("baseline").isNull() | ~(C("baseline") > 0), F.lit("NONE"))
        .when(scaled <= C("__sum") * int(VOLUME_CRITICAL_RATIO * 10), F.lit("CRITICAL"))
        .when(scaled <= C("__sum") * int(VOLUME_WARNING_RATIO * 10), F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return out.withColumn("severity", severity).select("domain", "day", "row_count", "samples", "baseline", "severity")


def quarantine_alerts(counts: DataFrame) -> DataFrame:
    """(domain, quarantine_count) -> severity: >= 5 critical, >= 1 warning."""
    sev = (
        F.when(C("quarantine_count") >= QUARANTINE_CRITICAL, F.lit("CRITICAL"))
        .when(C("quarantine_count") >= QUARANTINE_WARNING, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )
    return counts.select("domain", C("quarantine_count").cast("bigint"), sev.alias("severity"))


def quarantine_breakdown(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per (domain, event_type, reason); a row counts under each of its reasons."""
    return (
        quarantine.select("domain", "event_type", "dedupe_key", F.explode("quarantine_reasons").alias("reason"))
        .groupBy("domain", "event_type", "reason")
        .agg(F.count(F.lit(1)).alias("quarantined_rows"), F.count_distinct("dedupe_key").alias("distinct_events"))
    )


def compliance_alerts(licences: DataFrame, violations: DataFrame) -> DataFrame:
    """The licence-expiry rule and the controlled-substance rule, one row each."""
    per_supplier = licences.select("supplier_id", "license_status").distinct()
    counts = per_supplier.agg(
        F.count_distinct(F.when(C("license_status") == "EXPIRED", C("supplier_id"))).alias("expired"),
        F.count_distinct(F.when(C("license_status") == "CRITICAL", C("supplier_id"))).alias("critical"),
        F.count_distinct(F.when(C("license_status") == "WARNING", C("supplier_id"))).alias("warning"),
    )
    licence = counts.select(
        F.lit("supplier_license_expiry").alias("rule"),
        F.when(C("expired") > 0, F.lit("CRITICAL"))
        .when(C("critical") > 0, F.lit("CRITICAL"))
        .when(C("warning") > 0, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
        .alias("severity"),
        F.when(C("expired") > 0, C("expired"))
        .when(C("critical") > 0, C("critical"))
        .when(C("warning") > 0, C("warning"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("affected"),
    )
    rx = violations.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("controlled_substance_compliance").alias("rule"),
        F.when(C("n") > 0, F.lit("CRITICAL")).otherwise(F.lit("OK")).alias("severity"),
        C("n").cast("bigint").alias("affected"),
    )
    return licence.unionByName(rx)


def volume_alert_evaluations(anomalies: DataFrame) -> DataFrame:
    """One evaluation per day: (day, alert_id, severity) for every domain present that day.

    severity is null when the domain's volume alert is absent (OK or NONE).
    """
    return anomalies.select(
        "day",
        F.concat(F.lit("volume:"), C("domain")).alias("alert_id"),
        F.when(C("severity").isin("WARNING", "CRITICAL"), C("severity")).alias("severity"),
    )


def alert_transitions(evaluations: DataFrame) -> DataFrame:
    """ACTIVE when an alert appears or changes severity; RESOLVED when it first disappears.

    ``evaluations`` has (day, alert_id, severity); every distinct day is one
    evaluation, and an alert without a present row on a day is absent.  Each
    present row is compared with the same alert on the previous and the next
    evaluation day (two equi-joins), so only present rows are ever touched.
    """
    days = evaluations.select("day").distinct()
    order = Window.orderBy("day")
    # One row per evaluation day: small and bounded by the length of the history.
    calendar = days.select("day", F.lag("day").over(order).alias("__prev_day"), F.lead("day").over(order).alias("__next_day"))
    present = evaluations.filter(C("severity").isNotNull()).select("day", "alert_id", "severity")
    rows = present.join(F.broadcast(calendar), "day")
    before = present.select(C("alert_id").alias("__a1"), C("day").alias("__d1"), C("severity").alias("__prev_sev"))
    after = present.select(C("alert_id").alias("__a2"), C("day").alias("__d2"))
    rows = rows.join(before, (C("alert_id") == C("__a1")) & (C("__prev_day") == C("__d1")), "left").join(
        after, (C("alert_id") == C("__a2")) & (C("__next_day") == C("__d2")), "left"
    )
    activated = rows.filter(C("__prev_sev").isNull() | (C("__prev_sev") != C("severity"))).select(
        "alert_id", "day", F.lit("ACTIVE").alias("transition"), "severity"
    )
    resolved = rows.filter(C("__next_day").isNotNull() & C("__d2").isNull()).select(
        "alert_id", C("__next_day").alias("day"), F.lit("RESOLVED").alias("transition"), "severity"
    )
    return activated.unionByName(resolved)


def health_summary(transitions: DataFrame) -> DataFrame:
    """Active alerts (last transition ACTIVE) by severity, and the worst one overall."""
    last = transitions.groupBy("alert_id").agg(
        F.max_by("transition", "day").alias("last_transition"),
        F.max_by("severity", "day").alias("severity"),
        F.max("day").alias("last_day"),
    )
    active = C("last_transition") == "ACTIVE"
    counts = last.agg(
        F.count_if(active & (C("severity") == "CRITICAL")).alias("critical_count"),
        F.count_if(active & (C("severity") == "WARNING")).alias("warning_count"),
        F.sort_array(F.collect_list(F.when(active, C("alert_id")))).alias("active_alerts"),
        F.max("last_day").alias("last_transition_day"),
    )
    return counts.select(
        F.when(C("critical_count") > 0, F.lit("CRITICAL"))
        .when(C("warning_count") > 0, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
        .alias("overall_status"),
        C("critical_count").cast("bigint"),
        C("warning_count").cast("bigint"),
        "active_alerts",
        "last_transition_day",
    )
