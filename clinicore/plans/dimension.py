"""The patient dimension: keyed upserts, duplicate-person clusters and golden records.

In an upsert a later row for a patient id replaces the earlier one. "Later" is
input order (source file, then row index) within a batch, and batch order
across merges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.functions.parsing import DEFAULT_AS_OF, parse_number
from clinicore.functions.text import strip_unicode
from clinicore.operators.graph import connected_components, star_edges
from clinicore.operators.sequence import last_per_key
from clinicore.sources.warehouse import Warehouse, new_token

ORDER_COLUMNS = ["_batch", "src_file", "src_row"]


def latest_per_key(rows: DataFrame, key: str, batch: int = 1) -> DataFrame:
    """One row per non-null key: the last in input order. Keeps ordering columns."""
    tagged = rows.where(F.col(key).isNotNull()).withColumn("_batch", F.lit(batch).cast("long"))
    latest = last_per_key(tagged, key, ORDER_COLUMNS)
    return latest.select(*rows.columns, "_batch")


def split_in_order(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows up to the middle of the last source file, and the later ones."""
    here = F.struct("src_file", "src_row")
    last = rows.agg(F.max(here).alias("p")).select("p.*").first()
    cut = F.struct(F.lit(last["src_file"]).alias("src_file"), F.lit((last["src_row"] or 0) // 2).alias("src_row"))
    return rows.where(here <= cut), rows.where(here > cut)


def merge_by_key(existing: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace rows of ``existing`` with the same key; others stay.

    ``existing`` carries ``_batch``, ``src_file`` and ``src_row`` of the rows it
    holds; ``updates`` gets the next batch number, so its rows win.
    """
    if existing is None:
        return latest_per_key(updates, key, batch=1)
    next_batch = existing.agg(F.coalesce(F.max("_batch"), F.lit(0)).alias("b")).first()["b"] + 1
    fresh = latest_per_key(updates, key, batch=next_batch)
    both = existing.select(*fresh.columns).unionByName(fresh)
    return last_per_key(both, key, ORDER_COLUMNS).select(*fresh.columns)


def upsert_table(warehouse: Warehouse, name: str, updates: DataFrame, key: str, token: str | None = None) -> DataFrame:
    """Merge ``updates`` into warehouse table ``name`` by ``key`` and return the stored result.

    The merged table is written as a new snapshot and swapped in atomically, so
    readers never see a half-merged table; the new snapshot is written before
    the old one stops being current, so the read of the old content stays valid.
    """
    existing = warehouse.read(name) if warehouse.exists(name) else None
    merged = merge_by_key(existing, updates, key)
    warehouse.write(name, merged, token or new_token())
    return warehouse.read(name)


# -- duplicate patients ------------------------------------------------------------------


def contact_keys(patients_kept: DataFrame) -> DataFrame:
    """(key, patient_id) rows: parsed phone numbers and normalized emails, before any fill."""
    phone = parse_number("contact_number")
    email = F.lower(strip_unicode("email"))
    rows = patients_kept.where(F.col("patient_id").isNotNull())
    phones = rows.where(phone.isNotNull()).select(F.concat(F.lit("phone:"), phone.cast("string")).alias("key"), "patient_id")
    emails = rows.where(email.isNotNull() & (email != "")).select(F.concat(F.lit("email:"), email).alias("key"), "patient_id")
    return phones.unionByName(emails)


def duplicate_clusters(patients_kept: DataFrame) -> DataFrame:
    """Patient ids linked (transitively) to another id through a shared phone or email.

    Returns patient_id, cluster_id (smallest id of the cluster) and cluster_size.
    """
    comps = connected_components(star_edges(contact_keys(patients_kept), "key", "patient_id"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("patient_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


GOLDEN_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "contact_number",
    "address",
    "insurance_provider",
    "insurance_number",
    "email",
)


def golden_records(patients_parsed: DataFrame, clusters: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One trusted record per person: each field taken from the best source row that has it.

    ``patients_parsed`` holds kept, parsed, unfilled patient rows with input
    positions. A person is a cluster of linked ids, or a single id. Rows are
    ranked by completeness (present fields), then by latest registration date,
    then by latest input position; for each field the best-ranked row holding a
    value wins, so one sparse newest row cannot blank out good older data.
    Placeholder birth dates (before 1900-01-02) and ones after ``as_of`` count as absent.
    The registration date is the earliest one seen.
    """
    rows = patients_parsed.where(F.col("patient_id").isNotNull())
    dob = F.col("date_of_birth")
    rows = rows.withColumn(
        "date_of_birth", F.when((dob >= F.lit("1900-01-02").cast("date")) & (dob <= F.lit(as_of)), dob)
    )
    person = rows.join(clusters.select("patient_id", "cluster_id"), "patient_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "patient_id")
    )
    present = sum((F.col(c).isNotNull().cast("int") for c in GOLDEN_FIELDS), F.lit(0))
    rank = F.struct(present.alias("_p"), F.col("registration_date").alias("_r"), F.col("src_file"), F.col("src_row"))
    person = person.withColumn("_rank", rank)
    picks = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_rank"), F.col(c).alias("v")))).getField("v").alias(c) for c in GOLDEN_FIELDS]
    return person.groupBy("cluster_id").agg(
        F.count_distinct("patient_id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        *picks,
        F.min("registration_date").alias("registration_date"),
    )
