"""The full refresh: extract, clean, load, preview and report.

``run_full_refresh`` reads the five raw extracts, cleans them, replaces the five
warehouse tables, previews each stored table and rebuilds the nine report
tables from the stored tables. Every stored table is replaced atomically
(:class:`clinicore.sources.warehouse.Warehouse`). A run is identified by a run
id: restarting an interrupted run with the same id skips the tables it already
committed and finishes the rest, so any number of restarts give the tables of
one uninterrupted run. If any table write fails, the reports are not rebuilt.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicore.operators.cleaning import is_sparse, missing_count
from clinicore.plans.clean import CleanTable, audit_counts, clean_table, read_raw_tables
from clinicore.plans.concurrent import run_all
from clinicore.plans.reports import REPORT_COLUMNS, report_builders
from clinicore.plans.specs import SPECS, TABLE_NAMES
from clinicore.plans.view import analysis_view
from clinicore.sources.warehouse import Warehouse, new_token

VIEW_TABLE = "_analysis_view"
PROFILE_TABLE = "_raw_profile"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extract_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw row count per table, repeated rows and null keys included."""
    return _union_all(
        [raws[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in TABLE_NAMES]
    )


def extract_datasets(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> tuple[dict[str, DataFrame], DataFrame]:
    """The five raw extracts (all text, NA tokens null) and their row counts.

    Every source is resolved before anything runs; a missing one fails the job.
    """
    raws = read_raw_tables(spark, source_dir, fmt)
    return raws, extract_counts(raws)


def clean_datasets(raws: dict[str, DataFrame]) -> tuple[dict[str, CleanTable], DataFrame]:
    """Clean every extract and report rows and missing cells before and after."""
    cleaned = run_all({n: (lambda n=n: clean_table(SPECS[n], raws[n])) for n in TABLE_NAMES})
    audit = _union_all([audit_counts(cleaned[n]) for n in TABLE_NAMES])
    return cleaned, audit


LOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)


def _load_one(warehouse: Warehouse, name: str, df: DataFrame, token: str) -> dict:
    """Write one clean table; a failure is returned, not raised. Null cells are counted too."""
    try:
        obs = warehouse.write_measured(name, df, token, {"nulls": F.sum(missing_count(df.columns))})
        return {"table_name": name, "n_rows": int(obs["n"]), "status": "ok", "error": None, "nulls": int(obs["nulls"] or 0)}
    except Exception as exc:  # a failed write must not stop the others
        return {"table_name": name, "n_rows": None, "status": "failed", "error": f"{type(exc).__name__}: {exc}", "nulls": None}


def load_datasets(spark: SparkSession, warehouse: Warehouse, tables: dict[str, DataFrame], token: str | None = None) -> DataFrame:
    """Replace each warehouse table by its clean table; report every write.

    A failed write is reported and the others still run. A name outside the five
    clinic tables is refused before anything is written.
    """
    unknown = sorted(set(tables) - set(TABLE_NAMES))
    if unknown:
        raise ValueError(f"no warehouse table is mapped for: {', '.join(unknown)}")
    token = token or new_token()
    done = run_all({name: (lambda name=name: _load_one(warehouse, name, tables[name], token)) for name in TABLE_NAMES if name in tables})
    results = list(done.values())
    return spark.createDataFrame([(r["table_name"], r["n_rows"], r["status"], r["error"]) for r in results], LOAD_SCHEMA)


def raw_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Per raw table in one job: rows, sparse rows and missing cells (no parsing needed)."""
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        frames.append(
            raws[n]
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(is_sparse(spec.columns, spec.sparse_threshold)).alias("n_sparse"),
                F.coalesce(F.sum(missing_count(spec.columns)), F.lit(0)).cast("long").alias("n_missing"),
            )
            .select(F.lit(n).alias("table_name"), "n_rows", "n_sparse", "n_missing")
        )
    return _union_all(frames)


def preview_table(df: DataFrame, name: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by the first column (code-point order, nulls last)."""
    key = df.columns[0]
    head = df.select(F.col(key).cast("string").alias("row_key")).orderBy(F.col("row_key").asc_nulls_last()).limit(n)
    # At most n rows remain, so the ordering window runs over a bounded set.
    pos = F.row_number().over(Window.orderBy(F.col("row_key").asc_nulls_last())).cast("int")
    return head.select(F.lit(name).alias("table_name"), pos.alias("position"), "row_key")


def verify_load_preview(warehouse: Warehouse, names: tuple[str, ...] = TABLE_NAMES, n: int = 5) -> DataFrame:
    """A short preview of each stored table, confirming it exists and holds rows."""
    return _union_all([preview_table(warehouse.read(name), name, n) for name in names])


def run_reports(
    spark: SparkSession, warehouse: Warehouse, token: str | None = None, as_of: _dt.date | None = None
) -> DataFrame:
    """Rebuild the nine report tables from the stored clean tables.

    The view's columns that reports read are stored once as a work table, which also
    cuts its lineage; the five reports that need them read them back.
    """
    token = token or new_token()
    tables = {n: warehouse.read(n) for n in TABLE_NAMES}
    warehouse.write(VIEW_TABLE, analysis_view(tables, as_of).select(*REPORT_COLUMNS), token)
    view = warehouse.read(VIEW_TABLE)
    builders = report_builders(spark, tables, view)

    def rebuild(name: str) -> int:
        # Building a report runs jobs of its own, which one that this run has committed does not need.
        return warehouse.write(name, warehouse.read(name) if warehouse.current_token(name) == token else builders[name](), token)

    written = run_all({name: (lambda name=name: rebuild(name)) for name in builders})
    return spark.createDataFrame(list(written.items()), "report_name string, n_rows bigint")


REFRESH_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, status string"
AUDIT_SCHEMA = (
    "table_name string, rows_in bigint, dropped_sparse bigint, dropped_incomplete bigint, "
    "rows_out bigint, missing_before bigint, missing_after bigint"
)


def run_full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    run_id: str | None = None,
    fmt: str = "parquet",
    as_of: _dt.date | None = None,
    after_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Full refresh of the warehouse and reports from one source folder.

    ``run_id`` names the run; restarting with the same id resumes it.
    ``after_step`` is called with each finished step's name (``extract``,
    ``clean``, ``load:<table>``, ``audit``, ``preview``, ``report``), for
    progress logging.

    The row and missing-cell audit needs no extra pass over the raw data:
    raw-side counts come from the extract profile, clean-side counts are read
    back from each written table.
    """
    run_id = run_id or new_token()
    step = after_step or (lambda _name: None)

    raws = read_raw_tables(spark, source_dir, fmt)
    warehouse.write(PROFILE_TABLE, raw_profile(raws), run_id)
    profile = {r["table_name"]: r for r in warehouse.read(PROFILE_TABLE).collect()}
    step("extract")

    # A restarted run neither profiles the extracts again nor cleans tables that it has committed.
    missing = [n for n in TABLE_NAMES if warehouse.current_token(n) != run_id]
    cleaned = run_all({n: (lambda n=n: clean_table(SPECS[n], raws[n]).table) for n in missing})
    step("clean")

    def load(name: str) -> dict:
        result = _load_one(warehouse, name, cleaned[name] if name in cleaned else warehouse.read(name), run_id)
        step(f"load:{name}")
        return result

    results = run_all({name: (lambda name=name: load(name)) for name in TABLE_NAMES})

    ok = all(r["status"] == "ok" for r in results.values())
    if ok:
        audit = []
        for n in TABLE_NAMES:
            p, r = profile[n], results[n]
            kept = p["n_rows"] - p["n_sparse"]
            audit.append((n, p["n_rows"], p["n_sparse"], kept - r["n_rows"], r["n_rows"], p["n_missing"], r["nulls"]))
        warehouse.write("_clean_audit", spark.createDataFrame(audit, AUDIT_SCHEMA), run_id)
        step("audit")
        verify_load_preview(warehouse).collect()
        step("preview")
        run_reports(spark, warehouse, run_id, as_of)
        step("report")
    rows = [(n, profile[n]["n_rows"], results[n]["n_rows"], results[n]["status"]) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
