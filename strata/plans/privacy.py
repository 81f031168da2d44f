"""Privacy jobs: erasure and its verification, subject export, consent,
marketing audience, retention, PII scan, role views, access audit and the
customer profile."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    ARRIVAL, is_present, tidy_email, tidy_name, tidy_phone, trimmed, utc_date, utc_month,
)
from strata.operators import governance as gov
from strata.operators.quality import sigma_stats
from strata.operators.sessions import session_totals
from strata.operators.temporal import ROWS_PER_KEY_TASK, key_parts, running_count
from strata.plans import retail
from strata.plans.quality_jobs import quality_triage
from strata.session import workspace
from strata.sources.files import read_layer, write_table
from strata.sources.tables import read_table

log = logging.getLogger("strata")

ERASABLE = ("customer_feed", "order_feed", "consent_events")
RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
RETENTION_AS_OF = dt.date(2025, 6, 30)

#: Inactivity that ends an access session; a gap of exactly this stays in it.
SESSION_GAP_SECONDS = 30 * 60


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "privacy_requests")


def lineage_stamp(spark: SparkSession, root: str, at: dt.datetime = RUN_TIME,
                  version: str = "1.0.0") -> DataFrame:
    """Silver orders stamped with layer, run time and job version."""
    silver = retail.silver_orders_base(read_table(spark, root, "order_feed"))
    return gov.lineage_stamp(silver.select("order_id"), "silver", version, at)


def erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Remove every row of customers who asked for erasure and audit it.

    Erased copies go to new paths, since a Parquet table cannot be
    rewritten in place by a plan that reads it; this is the only job that
    changes Bronze. The audit counts the source and the written copy
    themselves (Parquet answers both from file footers), so a stage that is
    run again after a lost executor cannot inflate them.
    """
    subject_ids = gov.subjects(_requests(spark, root), "erasure")
    base = workspace(spark, "erasure")
    audit = []
    for table in ERASABLE:
        src = read_table(spark, root, table)
        write_table(gov.without_subjects(src, subject_ids), f"{base}/{table}")
        rows_before, rows_after = src.count(), read_layer(spark, f"{base}/{table}").count()
        audit.append((table, rows_before, rows_before - rows_after, rows_after))
        log.info("erasure %s: %s rows removed", table, rows_before - rows_after)
    schema = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
    write_table(spark.createDataFrame(audit, schema), f"{base}/_audit")
    return read_layer(spark, f"{base}/_audit")


def _count_remaining(df: DataFrame, subject_ids: DataFrame, name: str) -> DataFrame:
    flagged = gov.flag_subjects(df.select("customer_id"), subject_ids)
    return flagged.agg(F.count_if("_is_subject").cast("bigint").alias("remaining_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("rows_after")).select(
        F.lit(name).alias("table_name"), "remaining_rows", "rows_after")


def erasure_verification(spark: SparkSession, root: str) -> DataFrame:
    """After erasure, count subject rows left in every layer table (none)."""
    subject_ids = gov.subjects(_requests(spark, root), "erasure")
    erased = {t: gov.without_subjects(read_table(spark, root, t), subject_ids) for t in ERASABLE}
    cust, orders = erased["customer_feed"], erased["order_feed"]
    silver_c = retail.silver_customers(cust)
    tables = {
        "bronze.customers": cust,
        "bronze.orders": orders,
        "bronze.consent_events": erased["consent_events"],
        "silver.customers": silver_c,
        "silver.orders": retail.silver_orders(orders, cust),
        "gold.customer_metrics": retail.gold_customer_metrics(
            retail.completed_orders(retail.silver_orders_base(orders)), silver_c),
    }
    parts = [_count_remaining(df, subject_ids, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The tables that hold records of customers, and when each record came in.
SUBJECT_TABLES = {"customer_feed": "ingested_at", "order_feed": "ingested_at", "consent_events": "recorded_at"}


#: Timestamps to the microsecond, as they are held.
JSON_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_subject_documents(records: DataFrame, path: str, rows_per_file: int = ROWS_PER_KEY_TASK) -> DataFrame:
    """Write one document per subject and return the manifest that binds its files together.

    ``records`` is a written table with ``subject_id``, ``table_name``,
    ``seen_at`` and ``record``. A subject's document is the JSON-lines file in
    its own folder, or several files of about ``rows_per_file`` records if it is
    very long, so no task writes all of a large one. The manifest, also
    written, has one row per subject: its files with their rows, the rows per
    table and the first date. It is made from the files as they lie there.
    """
    parts = F.broadcast(key_parts(records, "subject_id", rows_per_file))
    part = F.pmod(F.xxhash64("record"), F.coalesce("_parts", F.lit(1)))
    (records.join(parts, "subject_id", "left").withColumn("part", part).drop("_parts").repartition("subject_id", "part")
     .write.options(**JSON_FORMAT).partitionBy("subject_id", "part").json(f"{path}/documents"))
    # Spark gives paths as URLs, in which a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.concat(F.lit("documents/"), F.element_at(F.split(full, "/documents/"), -1))
    written = (records.sparkSession.read.schema(records.schema).options(**JSON_FORMAT).json(f"{path}/documents")
               .select("subject_id", "table_name", "seen_at", name.alias("file")))
    per_file = written.groupBy("subject_id", "file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seen_at").alias("first_seen"),
        *[F.count_if(F.col("table_name") == t).alias(t) for t in SUBJECT_TABLES])
    manifest = per_file.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("file", "rows"))).alias("files"), F.min("first_seen").alias("first_seen"),
        *[F.sum(t).alias(t) for t in SUBJECT_TABLES])
    write_table(manifest, f"{path}/manifest")
    return read_layer(records.sparkSession, f"{path}/manifest")


def subject_export(spark: SparkSession, root: str) -> DataFrame:
    """Everything held on each customer who asked for access, as one document each, and a summary of those."""
    subject_ids = gov.subjects(_requests(spark, root), "access")
    base, records = workspace(spark, "subject-export"), []
    for table, ts in SUBJECT_TABLES.items():
        df = read_table(spark, root, table)
        matched = df.join(subject_ids, gov.subject_key(df["customer_id"]) == subject_ids["subject_id"], "inner")
        records.append(matched.select("subject_id", F.lit(table).alias("table_name"), F.col(ts).alias("seen_at"),
                                      F.to_json(F.struct(*df.columns), JSON_FORMAT).alias("record")))
    write_table(records[0].unionByName(records[1]).unionByName(records[2]), f"{base}/records")
    manifest = write_subject_documents(read_layer(spark, f"{base}/records"), base)
    return manifest.select(F.col("subject_id").alias("customer_id"), F.col("customer_feed").alias("customer_rows"),
                           F.col("order_feed").alias("order_rows"), F.col("consent_events").alias("consent_rows"), "first_seen")


def consent_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest marketing preference per customer and channel."""
    return gov.latest_preference(read_table(spark, root, "consent_events"), ["customer_id", "channel"])


def _email_opt_outs(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "consent_events").filter(F.col("channel").isin("email", "all"))
    latest = gov.latest_preference(events, ["customer_id"])
    return latest.filter(F.col("preference") == "opt_out").select("customer_id")


def _opt_out_filter(spark: SparkSession, root: str) -> DataFrame:
    customers = retail.silver_customers(read_table(spark, root, "customer_feed"))
    return customers.join(_email_opt_outs(spark, root), "customer_id", "left_anti")


def opt_out_filter(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers minus those whose latest email preference is opt-out."""
    return _opt_out_filter(spark, root).select("customer_id", "name", "email")


def marketing_audience(spark: SparkSession, root: str) -> DataFrame:
    """Customers that may get marketing email: email, no opt-out, no erasure."""
    allowed = _opt_out_filter(spark, root).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    erasure = gov.subjects(_requests(spark, root), "erasure", exclude_status=())
    return gov.without_subjects(allowed, erasure).select("customer_id", "email")


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per Silver customer: spend, segment, consent, privacy."""
    orders = read_table(spark, root, "order_feed")
    customers = retail.silver_customers(read_table(spark, root, "customer_feed"))
    metrics = retail.gold_customer_metrics(retail.completed_orders(retail.silver_orders_base(orders)))
    opted = _email_opt_outs(spark, root).withColumn("email_opted_out", F.lit(True))
    requested = (_requests(spark, root).select(gov.subject_key("customer_id").alias("subject_id")).distinct())
    joined = (customers.select("customer_id", "name", "email", "state")
              .join(metrics.select("customer_id", "total_spent", "order_count", "last_order_date",
                                   "customer_segment"), "customer_id", "left")
              .join(opted, "customer_id", "left"))
    flagged = gov.flag_subjects(joined, requested, flag="has_privacy_request")
    return flagged.select(
        "customer_id", "name", "email", "state",
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "last_order_date", "customer_segment",
        F.coalesce("email_opted_out", F.lit(False)).alias("email_opted_out"),
        "has_privacy_request")


def retention_policy(spark: SparkSession, root: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    """Rows per layer labelled active, archive, expired or unknown."""
    orders = read_table(spark, root, "order_feed")
    silver = retail.silver_orders_base(orders)
    gold = retail.gold_monthly_revenue(retail.completed_orders(silver))
    parts = [
        orders.select(F.lit("bronze").alias("layer"),
                      gov.retention_label(F.col("order_date"), as_of, 84).alias("retention_status")),
        silver.select(F.lit("silver").alias("layer"),
                      gov.retention_label(F.col("order_date"), as_of, 36).alias("retention_status")),
        gold.select(F.lit("gold").alias("layer"),
                    gov.retention_label(F.to_date(F.concat("month", F.lit("-01"))), as_of, 12, 24)
                    .alias("retention_status")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("layer", "retention_status").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def pii_scan(spark: SparkSession, root: str) -> DataFrame:
    """Which customer-feed columns hold emails, phones or ids, and their label."""
    df = read_table(spark, root, "customer_feed")
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return gov.pii_shares(df, cols)


def _labelled(spark: SparkSession, root: str, table: str, label: str) -> list[str]:
    # The policy table is a fixed contract of a few dozen rows; the column
    # names it lists decide the projection.
    rows = (read_table(spark, root, "column_policies")
            .filter((F.col("table_name") == table) & (F.col("label") == label))
            .select("column_name").collect())
    return [r[0] for r in rows]


def role_view(spark: SparkSession, root: str, tenant: str = "TX") -> DataFrame:
    """Silver customers as a data reader of one tenant sees them."""
    customers = retail.silver_customers(read_table(spark, root, "customer_feed"))
    cols = ["customer_id", "name", "email", "phone", "signup_date", "city", "state"]
    rows = customers.filter(F.col("state") == tenant).select(*cols)
    return gov.mask_columns(rows, _labelled(spark, root, "silver.customers", "Highly Confidential"))


def pii_reads_flag(log_df: DataFrame, policies: DataFrame) -> DataFrame:
    """Mark successful reads and exports touching a PII column of their table.

    The PII columns of each table are gathered into one small map from the
    fixed policy table and broadcast, so the log is never exploded.
    """
    pii = (policies.filter(F.col("is_pii"))
           .groupBy("table_name").agg(F.collect_set("column_name").alias("cols"))
           .agg(F.map_from_entries(F.collect_list(F.struct("table_name", "cols"))).alias("_pii")))
    joined = log_df.crossJoin(F.broadcast(pii))
    action = F.lower(F.col("action"))
    touches = F.coalesce(F.arrays_overlap(F.col("columns_read"), F.col("_pii")[F.col("table_name")]), F.lit(False))
    is_pii = F.col("succeeded") & action.isin("read", "export") & touches
    return joined.withColumn("_action", action).withColumn("is_pii_read", is_pii).drop("_pii")


def access_events(spark: SparkSession, root: str) -> DataFrame:
    """The access log with redelivered events removed and PII reads marked."""
    events = read_table(spark, root, "access_log").dropDuplicates(["event_id"])
    return pii_reads_flag(events, read_table(spark, root, "column_policies"))


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, PII reads, failures, deletions and unusual PII volume."""
    ev = access_events(spark, root)
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
        F.count_if("is_pii_read").cast("bigint").alias("pii_reads"),
        F.count_if(~F.col("succeeded")).cast("bigint").alias("failed_attempts"),
        F.count_if(F.col("_action") == "delete").cast("bigint").alias("deletions"))
    stats = sigma_stats(per_user.withColumn("_p", F.col("pii_reads").cast("double")), "_p")
    flagged = per_user.crossJoin(F.broadcast(stats.select("threshold")))
    return flagged.select("user_id", "total_events", "pii_reads", "failed_attempts", "deletions",
                          F.coalesce(F.col("pii_reads") > F.col("threshold"), F.lit(False)).alias("unusual_pii"))


def access_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's access events grouped into sessions split by 30 idle minutes.

    One row per session with its first and last event time, events, PII
    reads and failed attempts. Sessions are found without windowing a whole
    user at once: events are windowed per user and hour and summed into
    segments, and only the segments are stitched into sessions, so the log
    is read once and a busy service account does not load one task.
    """
    events = access_events(spark, root)
    sessions = session_totals(events, ["user_id"], "event_ts", SESSION_GAP_SECONDS, {
        "pii_reads": F.col("is_pii_read").cast("bigint"),
        "failed": (~F.col("succeeded")).cast("bigint")})
    return sessions.select("user_id", "session_start", "session_end", "events",
                           F.col("pii_reads").cast("bigint").alias("pii_reads"),
                           F.col("failed").cast("bigint").alias("failed"))


def consent_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Preference events of one customer and channel, recorded in the same
    second, that give opposite answers, with the answer that stands.

    One row per such (customer, channel, second): the events, opt-ins and
    opt-outs in it, and the resolved preference by the rule of the current
    consent state (latest instant first, an opt-out at a tie). Events are
    combined per group in each task before the shuffle.
    """
    events = read_table(spark, root, "consent_events")
    pref = events.withColumn("_pref", gov.normalized_preference()).filter(F.col("_pref").isNotNull())
    second = F.date_trunc("second", F.col("recorded_at"))
    grouped = pref.groupBy("customer_id", "channel", second.alias("recorded_second")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("_pref") == "opt_in").cast("bigint").alias("opt_ins"),
        F.count_if(F.col("_pref") == "opt_out").cast("bigint").alias("opt_outs"),
        F.count_distinct("_pref").alias("_answers"),
        F.max_by("_pref", F.struct(F.col("recorded_at"), F.col("_pref") == "opt_out"))
        .alias("resolved_preference"))
    return grouped.filter(F.col("_answers") > 1).drop("_answers")


def retention_violations(orders: DataFrame, years: int = 3) -> DataFrame:
    """Silver orders held beyond ``years`` at the end of a month, for each month in which that number grows.

    An order dated before the month that began ``years`` ago counts from the
    end of that month on, or of the month in which it was ingested if later.
    """
    overdue = F.add_months(F.trunc("order_date", "month"), 12 * years)
    held = F.trunc(utc_date("ingested_at"), "month")
    return running_count(orders, F.greatest(overdue, held), "retention_violations")


def compliance_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per month: PII reads and readers, failed accesses, erasure requests, data quality and overdue orders."""
    access = (access_events(spark, root)
              .groupBy(utc_month("event_ts").alias("month"), "user_id")
              .agg(F.count_if("is_pii_read").alias("_pii"), F.count_if(~F.col("succeeded")).alias("_failed"))
              .groupBy("month").agg(F.sum("_pii").alias("pii_reads"), F.count_if(F.col("_pii") > 0).alias("pii_users"),
                                    F.sum("_failed").alias("failed_attempts")))
    erasures = (read_table(spark, root, "privacy_requests")
                .filter(F.lower(F.trim("request_type")) == "erasure")
                .groupBy(utc_month("received_at").alias("month")).agg(F.count(F.lit(1)).alias("deletion_requests")))
    quality = quality_triage(spark, root).select(F.col("slice").alias("month"), "quality_score", F.lit(True).alias("_fed"))
    months = access.join(erasures, "month", "full").join(quality, "month", "full")
    overdue = retention_violations(retail.silver_orders_base(read_table(spark, root, "order_feed")))
    # All sides have one row a month. A month without a new violation keeps the last count.
    joined = months.withColumn("_shown", F.lit(True)).join(
        overdue.withColumn("month", F.date_format("month", "yyyy-MM")), "month", "full")
    so_far = F.max("retention_violations").over(Window.orderBy("month"))
    counts = ["pii_reads", "pii_users", "failed_attempts", "deletion_requests", "retention_violations"]
    filled = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in counts}
    return (joined.withColumn("retention_violations", so_far).filter("_shown").withColumns(filled)
            .select("month", *counts[:4], "quality_score", "retention_violations"))


#: Contact data that a breach can expose.
PERSONAL_COLUMNS = ("name", "email", "phone")


def breach_notification(spark: SparkSession, root: str, account: str = "svc_reporting",
                        since: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                        until: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers whose personal data a compromised account read, what was exposed, since when, and where to write.

    A value is exposed by the first read of its column at or after its
    arrival. Values and reads are lined up per column and day, so no task takes
    the whole incident; a value without a later read that day falls to the
    first read of a following day.
    """
    policies = read_table(spark, root, "column_policies").filter(F.col("is_pii") & F.col("column_name").isin(*PERSONAL_COLUMNS))
    instant = lambda t: F.lit(t).cast("timestamp")
    reads = (access_events(spark, root)
             .filter(F.col("is_pii_read") & (F.col("user_id") == account) & (F.col("event_ts") >= instant(since))
                     & (F.col("event_ts") < instant(until)))
             .select("table_name", "event_ts", F.explode(F.array_distinct("columns_read")).alias("column_name"))
             .join(F.broadcast(policies.select("table_name", "column_name")), ["table_name", "column_name"], "left_semi")
             .select("column_name", F.col("event_ts").alias("at")).distinct())
    feed = read_table(spark, root, "customer_feed")
    keyed = feed.filter(is_present(feed, "customer_id"))
    arrived = keyed.groupBy("customer_id").agg(*[F.min(F.when(is_present(feed, c), F.col("ingested_at"))).alias(c) for c in PERSONAL_COLUMNS])
    values = (arrived.unpivot(["customer_id"], list(PERSONAL_COLUMNS), "column_name", "at")
              .filter(F.col("at") < instant(until)).withColumn("at", F.greatest("at", instant(since))))
    day = utc_date("at").alias("day")
    # One row per column and day of the incident.
    first = reads.groupBy("column_name", day).agg(F.min("at").alias("_first"))
    later = Window.partitionBy("column_name").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    span = values.select("column_name", day).distinct().join(first, ["column_name", "day"], "full")
    following = F.broadcast(span.withColumn("_next_day", F.min("_first").over(later)).drop("_first"))
    mixed = values.select("customer_id", "column_name", "at", day, F.lit(None).cast("timestamp").alias("read")).unionByName(
        reads.select(F.lit(None).cast("string").alias("customer_id"), "column_name", "at", day, F.col("at").alias("read")))
    ahead = Window.partitionBy("column_name", "day").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    exposed = (mixed.withColumn("_same_day", F.min("read").over(ahead)).filter("customer_id is not null")
               .join(following, ["column_name", "day"], "left")
               .withColumn("exposed_at", F.coalesce("_same_day", "_next_day")).filter("exposed_at is not null")
               .groupBy("customer_id").agg(F.sort_array(F.collect_set("column_name")).alias("exposed_columns"),
                                           F.min("exposed_at").alias("first_exposed_at")))
    email = F.lower(F.trim("email"))
    contact = keyed.groupBy("customer_id").agg(F.max_by(email, F.struct(*ARRIVAL)).alias("email"))
    return exposed.join(contact, "customer_id", "left").select(
        "customer_id", "exposed_columns", "first_exposed_at", F.when(F.col("email") != "", F.col("email")).alias("contact_email"))


def standardize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Name, phone and email of every Silver customer in one format, and which phones and emails are unusable."""
    customers = retail.silver_customers(read_table(spark, root, "customer_feed"))
    status = lambda raw, tidy: (F.when(F.coalesce(trimmed(raw), F.lit("")) == "", "missing")
                                .when(F.col(tidy).isNotNull(), "valid").otherwise("invalid"))
    tidy = customers.withColumns({"_name": tidy_name("name"), "_phone": tidy_phone("phone"), "_email": tidy_email("email")})
    return tidy.select("customer_id", F.col("_name").alias("name"), F.col("_phone").alias("phone"),
                       status("phone", "_phone").alias("phone_status"), F.col("_email").alias("email"),
                       status("email", "_email").alias("email_status"))
