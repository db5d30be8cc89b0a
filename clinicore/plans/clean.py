"""Spec-driven cleaning of the five raw extracts.

Order of the rules, which changes results:

1. drop sparse rows (more than 70% of cells missing; junk such as ``ERROR``
   counts as present);
2. parse dates, times and numbers strictly and normalize labels;
3. compute fill statistics (exact medians, modes) over the rows that step 1
   kept, including rows that step 5 drops later;
4. fill by statistic or constant label;
5. for specs that ask for it, drop rows still holding any null.

Statistics are a handful of scalar aggregate jobs; the table itself stays a lazy
plan of narrow transformations over the scan. Callers that name the columns they
read get only those, and only their statistics are computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.functions.parsing import parse_date, parse_number, parse_time
from clinicore.functions.text import normalize_title, normalize_upper, strip_unicode
from clinicore.operators.cleaning import drop_incomplete_rows, fill_values, is_sparse, missing_count
from clinicore.operators.lineage import checkpoint
from clinicore.operators.stats import exact_medians, medians_of_counts
from clinicore.plans.concurrent import run_all
from clinicore.plans.specs import SPECS, TableSpec
from clinicore.sources.extracts import read_text_table, spread_rows, table_path


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet", with_position: bool = False) -> DataFrame:
    """One raw extract, all text, NA tokens already null."""
    spec = SPECS[table]
    raw = read_text_table(spark, table_path(source_dir, table, fmt), spec.columns, fmt=fmt, with_position=with_position)
    return spread_rows(raw)


def read_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five raw extracts; a missing one fails before anything runs."""
    return {name: read_raw(spark, source_dir, name, fmt) for name in SPECS}


def drop_sparse(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """Rule 1 of the spec: keep rows whose missing share is at most the threshold."""
    return raw.where(~is_sparse(spec.columns, spec.sparse_threshold))


def parse_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rule 2: strict parsing and label normalization; other columns pass unchanged.

    Parsed columns are stripped of white space once, in a projection of their
    own, and the parsers read the stripped text; Catalyst keeps the two
    projections apart instead of repeating the strip inside every parser.
    """
    parsed_cols = [*spec.dates, *spec.times, *spec.numbers]
    staged = df.withColumns({f"_t_{c}": strip_unicode(c) for c in parsed_cols}) if parsed_cols else df
    exprs = {}
    for c in spec.dates:
        exprs[c] = parse_date(f"_t_{c}", trimmed=True)
    for c in spec.times:
        exprs[c] = parse_time(f"_t_{c}", trimmed=True)
    for c in spec.numbers:
        exprs[c] = parse_number(f"_t_{c}", trimmed=True)
    for c in spec.title_case:
        exprs[c] = normalize_title(c)
    for c in spec.upper_case:
        exprs[c] = normalize_upper(c)
    out = staged.withColumns(exprs) if exprs else staged
    return out.drop(*[f"_t_{c}" for c in parsed_cols])


@dataclass
class CleanTable:
    """A cleaned table with the statistics that filled it."""

    spec: TableSpec
    raw: DataFrame
    kept: DataFrame  # after rule 1, parsed (rule 2), not yet filled
    table: DataFrame  # the clean result
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, object] = field(default_factory=dict)

    @property
    def fill_map(self) -> dict[str, object]:
        values: dict[str, object] = {}
        values.update(self.medians)
        values.update(self.modes)
        values.update(self.spec.constant_fill)
        return values


def fill_statistics_of(spec: TableSpec, parsed: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Rule 3: exact medians and modes (ties to the earliest value) of the parsed kept rows.

    Modes are taken over dates, whose distinct values are few at any scale. A column
    outside ``columns`` gets no statistic. Where it decides which rows are complete, any
    of its values stands in: only whether there is one matters.
    """
    modes: dict[str, object] = {}
    wanted = [c for c in spec.mode_fill if c in columns]
    if wanted:
        row = parsed.agg(*[F.mode(c, True).alias(c) for c in wanted]).first()
        modes = {c: row[c] for c in wanted}
    medians = exact_medians(parsed, [c for c in spec.median_fill if c in columns])
    if spec.drop_incomplete:
        for c in set(spec.median_fill) - set(columns):
            row = parsed.where(F.col(c).isNotNull()).select(c).first()
            medians[c] = row and row[c]
    return medians, modes


def clean_table(
    spec: TableSpec, raw: DataFrame, extra_columns: tuple[str, ...] = (), columns: Sequence[str] | None = None
) -> CleanTable:
    """Apply a table spec to a raw, NA-normalized extract.

    ``extra_columns`` (such as input positions) ride along untouched and take no
    part in the missing-cell rules. ``columns`` names the clean columns to return;
    all by default.
    """
    columns = spec.columns if columns is None else columns
    parsed = parse_columns(spec, drop_sparse(spec, raw))
    medians, modes = fill_statistics_of(spec, parsed.select(*spec.columns), columns)
    values: dict[str, object] = {**medians, **modes, **spec.constant_fill}
    filled = fill_values(parsed, values)
    table = drop_incomplete_rows(filled, spec.columns) if spec.drop_incomplete else filled
    table = table.select(*columns, *extra_columns)
    return CleanTable(spec=spec, raw=raw, kept=parsed, table=table, medians=medians, modes=modes)


def clean_stream_rows(spec: TableSpec, raw: DataFrame) -> DataFrame:
    """The row-local cleaning rules of a spec (no statistics), usable on a stream.

    Valid only for specs without median or mode fills, such as appointments.
    """
    if spec.median_fill or spec.mode_fill:
        raise ValueError(f"{spec.name} needs table statistics and cannot be cleaned row by row")
    filled = fill_values(parse_columns(spec, drop_sparse(spec, raw)), dict(spec.constant_fill))
    table = drop_incomplete_rows(filled, spec.columns) if spec.drop_incomplete else filled
    return table.select(*spec.columns)


def clean_all(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", columns: Mapping[str, Sequence[str]] | None = None
) -> dict[str, CleanTable]:
    """Clean all five extracts of a source folder; their statistics jobs run side by side.

    ``columns`` names the columns to return per table; all of a table that it leaves out.
    """
    raws = read_raw_tables(spark, source_dir, fmt)
    wanted = columns or {}
    return run_all({name: (lambda name=name: clean_table(SPECS[name], raws[name], columns=wanted.get(name))) for name in SPECS})


def clean_tables(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", columns: Mapping[str, Sequence[str]] | None = None
) -> dict[str, DataFrame]:
    """The five clean tables by name, with the named ``columns`` of each (see :func:`clean_all`)."""
    return {name: ct.table for name, ct in clean_all(spark, source_dir, fmt, columns).items()}


def clean_one(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    """One clean table read from a source folder; its named ``columns``, or all."""
    return clean_table(SPECS[table], read_raw(spark, source_dir, table), columns=columns or None).table


def clean_value_counts(spec: TableSpec, raw: DataFrame, column: str) -> DataFrame:
    """(name, v, n): how often each value of a median-filled column occurs in the clean table.

    For reports on that column alone. The raw rows are read once: counting them per parsed
    value, all and those that are complete but for this column, gives both the
    median and what it fills.
    """
    parsed = fill_values(parse_columns(spec, drop_sparse(spec, raw)), spec.constant_fill)
    complete = missing_count([c for c in spec.columns if c != column]) == 0 if spec.drop_incomplete else F.lit(True)
    counts = checkpoint(parsed.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("kept"), F.count_if(complete).alias("n")))
    name = F.lit(column).alias("name")
    median = medians_of_counts(counts.where("v is not null").select(name, "v", F.col("kept").alias("n")), [column])[column]
    filled = counts.where("n > 0").select(name, F.coalesce("v", F.lit(median).cast("double")).alias("v"), "n").where("v is not null")
    return checkpoint(filled.groupBy("name", "v").agg(F.sum("n").alias("n")))


def audit_counts(ct: CleanTable) -> DataFrame:
    """Rows and missing cells before and after cleaning, one row for the table.

    One aggregate pass over the raw rows: the sparse flag and raw missing count
    are taken before parsing, then the parsed and filled cells are checked. The
    missing cells after cleaning need ``ct`` to hold the statistics of all columns.
    """
    spec = ct.spec
    flagged = ct.raw.select(
        *spec.columns,
        is_sparse(spec.columns, spec.sparse_threshold).alias("_sparse"),
        missing_count(spec.columns).alias("_missing"),
    )
    filled = fill_values(parse_columns(spec, flagged), ct.fill_map)
    nulls_after = missing_count(spec.columns)
    incomplete = F.count_if(~F.col("_sparse") & (nulls_after > 0)) if spec.drop_incomplete else F.lit(0)
    missing_after = F.lit(0) if spec.drop_incomplete else F.sum(F.when(~F.col("_sparse"), nulls_after).otherwise(0))
    agg = filled.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("_sparse")).alias("dropped_sparse"),
        incomplete.cast("long").alias("dropped_incomplete"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("missing_before"),
        F.coalesce(missing_after, F.lit(0)).cast("long").alias("missing_after"),
    )
    return agg.select(
        F.lit(spec.name).alias("table_name"),
        "rows_in",
        "dropped_sparse",
        "dropped_incomplete",
        (F.col("rows_in") - F.col("dropped_sparse") - F.col("dropped_incomplete")).alias("rows_out"),
        "missing_before",
        "missing_after",
    )
