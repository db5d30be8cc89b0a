"""Stored clean tables that follow each new extract by handling only what changed.

Extracts arrive whole, but most of their rows are those of the last one. A stored table is
therefore cut into parts, by month of its event date and by hash of its id, and a small
manifest names the folder of each part with a fingerprint of its raw rows. A load reads the
extract once for the fingerprints; only parts whose fingerprint is new are parsed and
written, the folders of all others stay as they are.

Parts hold parsed rows whose gaps are still open. The medians and modes that close them are in the
manifest and applied on reading, so a changed median rewrites nothing. The manifest is
replaced atomically, and earlier ones stay readable: readers see one load or the next, an interrupted
load leaves the stored table as it was, and ``signed_rows`` compares any two loads by the parts
in which they differ. Monthly revenue remembers which load of the bills it reflects and adds the
changed bills since then, however many loads or interruptions lie between.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.functions.parsing import LARGEST_EXACT, exact_money, month_label, parse_date
from clinicore.operators.cleaning import drop_incomplete_rows, fill_values
from clinicore.plans.clean import drop_sparse, fill_statistics_of, parse_columns
from clinicore.plans.concurrent import run_all
from clinicore.plans.specs import SPECS, TableSpec
from clinicore.sources.warehouse import Warehouse, new_token

EVENT_DATES = {"appointments": "appointment_date", "bills": "bill_date", "patients": "registration_date", "treatments": "treatment_date"}
REVENUE, TOTALS = "monthly_billed_revenue", "_monthly_bill_totals"
MARK = ("n_rows", "mark_a", "mark_b")


@dataclass(frozen=True)
class Load:
    """One committed state of a stored table: its parts by folder, and the values that fill gaps."""

    parts: dict[str, tuple]  # folder -> (part, n_rows, mark_a, mark_b)
    fills: dict[str, object]


def part_label(spec: TableSpec, buckets: int) -> Column:
    """Part of a raw row: month of its event date, where the table has one, and hash bucket of its id."""
    date = EVENT_DATES.get(spec.name)
    month = F.coalesce(month_label(parse_date(date)), F.lit("undated")) if date else F.lit("all")
    return F.concat_ws("_", F.lit("part"), month, F.pmod(F.xxhash64(spec.key), F.lit(buckets)).cast("string"))


def fingerprints(spec: TableSpec, rows: DataFrame) -> dict[str, tuple]:
    """Per part, its rows and two sums of their hashes: equal for equal rows in any order.

    One small record per part reaches the driver, as many as there are months times buckets.
    """
    cells = [F.coalesce(c, F.lit("\0")) for c in spec.columns]  # a hash skips nulls
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(m) for seed, m in enumerate(MARK[1:])]
    found = rows.groupBy("part").agg(F.count(F.lit(1)).alias(MARK[0]), *sums)
    return {r["part"]: tuple(r[m] for m in MARK) for r in found.collect()}


def statistic_columns(spec: TableSpec) -> list[str]:
    return [*spec.median_fill, *spec.mode_fill]


def read_load(warehouse: Warehouse, name: str, snapshot: str | None) -> Load:
    """The state that a manifest snapshot describes; an empty one for None."""
    if snapshot is None:
        return Load({}, {})
    rows = warehouse.spark.read.parquet(warehouse.snapshot_dir(name, snapshot)).collect()
    fills = {c: rows[0][f"fill_{c}"] for c in statistic_columns(SPECS[name])} if rows else {}
    return Load({r["folder"]: (r["part"], *(r[m] for m in MARK)) for r in rows}, fills)


def stored_rows(spark: SparkSession, spec: TableSpec, folders: list[str]) -> DataFrame:
    """Parsed rows of the given parts, with their gaps."""
    schema = spec.clean_schema_ddl()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def finished(spec: TableSpec, rows: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Close the gaps of stored rows and apply the table's rule on incomplete ones."""
    filled = fill_values(rows, {**fills, **spec.constant_fill})
    return drop_incomplete_rows(filled, spec.columns) if spec.drop_incomplete else filled


def read_clean(warehouse: Warehouse, name: str, snapshot: str | None = None) -> DataFrame:
    """The clean table as of its last load, or as of an earlier ``snapshot``."""
    load = read_load(warehouse, name, snapshot or warehouse.current_snapshot(name))
    return finished(SPECS[name], stored_rows(warehouse.spark, SPECS[name], list(load.parts)), load.fills)


def load_extract(warehouse: Warehouse, name: str, raw: DataFrame, buckets: int = 1) -> list[str]:
    """Bring one stored table up to date with a whole raw extract; returns the parts that it wrote.

    Choose ``buckets`` so that a month's share of one bucket is worth rewriting for one changed
    row, and keep it: with another number all parts are new.
    """
    spec, spark = SPECS[name], warehouse.spark
    held = {part: (folder, tuple(mark)) for folder, (part, *mark) in read_load(warehouse, name, warehouse.current_snapshot(name)).parts.items()}
    rows = drop_sparse(spec, raw).withColumn("part", part_label(spec, buckets))
    found = fingerprints(spec, rows)
    changed = sorted(part for part, mark in found.items() if part not in held or held[part][1] != mark)
    if not changed and len(found) == len(held) and warehouse.exists(name):
        return []
    target = f"{warehouse.table_dir(name)}/parts/{new_token()}"
    if changed:
        parsed = parse_columns(spec, rows.where(F.col("part").isin(changed))).select(*spec.columns, "part")
        # Gathers each part in few files, and splits a large one over several tasks.
        parsed.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(target)
    folders = {part: f"{target}/part={part}" if part in changed else held[part][0] for part in found}
    medians, modes = fill_statistics_of(spec, stored_rows(spark, spec, list(folders.values())), spec.columns)
    values = [({**medians, **modes})[c] for c in statistic_columns(spec)]
    types = "".join(f", fill_{c} {spec.clean_types[c]}" for c in statistic_columns(spec))
    manifest = [(folders[part], part, *mark, *values) for part, mark in found.items()]
    schema = f"folder string, part string, n_rows bigint, mark_a decimal(38,0), mark_b decimal(38,0){types}"
    warehouse.write(name, spark.createDataFrame(manifest, schema).coalesce(1))
    return changed


def signed_rows(warehouse: Warehouse, name: str, before: str | None, after: str | None) -> DataFrame:
    """Clean rows in which two loads may differ, with ``copies``: -1 for each of the earlier one, 1 for each of the later.

    Reads the parts in which the loads differ and, of the others, rows with a gap that is now filled otherwise.
    """
    spec, spark = SPECS[name], warehouse.spark
    old, new = read_load(warehouse, name, before), read_load(warehouse, name, after)

    def signed(folders: list[str], load: Load, sign: int, gap: Column | None = None) -> DataFrame:
        rows = stored_rows(spark, spec, folders)
        return finished(spec, rows if gap is None else rows.where(gap), load.fills).withColumn("copies", F.lit(sign))

    sides = signed([f for f in old.parts if f not in new.parts], old, -1).unionByName(signed([f for f in new.parts if f not in old.parts], new, 1))
    same = [f for f in old.parts if f in new.parts]
    refilled = [F.col(c).isNull() for c in statistic_columns(spec) if old.fills.get(c) != new.fills.get(c)]
    if same and refilled:
        gap = F.greatest(F.lit(False), *refilled)
        sides = sides.unionByName(signed(same, old, -1, gap)).unionByName(signed(same, new, 1, gap))
    return sides


def count_changes(spec: TableSpec, rows: DataFrame) -> tuple[int, int]:
    """How many rows only the earlier load holds, and only the later one, from :func:`signed_rows`; copies count.

    Rows are told apart by two hashes of all their cells, like parts by their fingerprints.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) if t != "double" else F.coalesce(F.col(c) + 0.0, F.lit(float("-inf"))) for c, t in spec.clean_types.items()]
    marks = [F.xxhash64(F.lit(seed), *cells).alias(m) for seed, m in enumerate(MARK[1:])]
    changes = rows.select(*marks, "copies").groupBy(*MARK[1:]).agg(F.sum("copies").alias("copies"))
    removed, added = changes.agg(F.sum(F.greatest(-F.col("copies"), F.lit(0))), F.sum(F.greatest("copies", F.lit(0)))).first()
    return removed or 0, added or 0


def bill_totals(bills: DataFrame) -> DataFrame:
    """Signed totals of ``bills`` with their ``copies`` by month; amounts too large for exact sums stay apart, by value."""
    huge = F.when(F.abs("amount") >= LARGEST_EXACT, F.col("amount")).alias("huge")
    exact = F.when(F.abs("amount") < LARGEST_EXACT, exact_money("amount")).otherwise(0)
    rows = bills.select(month_label("bill_date").alias("month"), huge, F.col("copies").alias("n_bills"), exact.alias("amount"))
    added = F.sum((F.col("amount") * F.col("n_bills")).cast("decimal(38,3)")).cast("decimal(38,3)")
    return rows.groupBy("month", "huge").agg(F.sum("n_bills").alias("n_bills"), added.alias("exact"))


def update_revenue(warehouse: Warehouse) -> None:
    """Add the bills that changed since the load which the stored revenue reflects."""
    bills = warehouse.current_snapshot("bills")
    token = bills.replace(".", "_")
    if warehouse.current_token(TOTALS) != token:
        known = warehouse.current_token(TOTALS)
        change = bill_totals(signed_rows(warehouse, "bills", known and known.replace("_", "."), bills))
        totals = warehouse.read(TOTALS).unionByName(change) if known else change
        summed = totals.groupBy("month", "huge").agg(F.sum("n_bills").alias("n_bills"), F.sum("exact").cast("decimal(38,3)").alias("exact"))
        warehouse.write(TOTALS, summed.where("n_bills <> 0"), token)
    revenue = F.sum("exact").cast("double") + F.coalesce(F.sum(F.col("huge") * F.col("n_bills")), F.lit(0.0))
    report = warehouse.read(TOTALS).groupBy("month").agg(F.sum("n_bills").alias("n_bills"), revenue.alias("revenue"))
    warehouse.write(REVENUE, report, token)


def refresh_changed(warehouse: Warehouse, raws: dict[str, DataFrame], buckets: int = 1) -> DataFrame:
    """Load an extract of all five tables, update monthly revenue, and report what changed in each stored table.

    (table_name, n_before, n_removed, n_added, n_after); a changed row is removed and added.
    """
    before = {name: warehouse.current_snapshot(name) for name in [*SPECS, REVENUE]}
    run_all({name: (lambda name=name: load_extract(warehouse, name, raws[name], buckets)) for name in SPECS})
    update_revenue(warehouse)

    def report(name: str) -> tuple:
        now = warehouse.current_snapshot(name)
        if name == REVENUE:
            new = warehouse.read(name)
            old = warehouse.spark.read.parquet(warehouse.snapshot_dir(name, before[name])) if before[name] else new.limit(0)
            return name, old.count(), old.exceptAll(new).count(), new.exceptAll(old).count(), new.count()
        n_after = read_clean(warehouse, name).count()
        if now == before[name]:
            return name, n_after, 0, 0, n_after
        if not before[name]:
            return name, 0, 0, n_after, n_after
        removed, added = count_changes(SPECS[name], signed_rows(warehouse, name, before[name], now))
        return name, n_after + removed - added, removed, added, n_after

    rows = run_all({name: (lambda name=name: report(name)) for name in before})
    return warehouse.spark.createDataFrame(list(rows.values()), "table_name string, n_before bigint, n_removed bigint, n_added bigint, n_after bigint")
