"""Data-quality profiles of the raw extracts and the clean tables.

Each profile is one aggregate pass per table (counts of nulls, sparse rows,
parse failures, repeats), unioned across tables. Nothing here fails a job:
profiles report, they do not assert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.functions.parsing import parse_date, parse_number, parse_time
from clinicore.functions.text import na_to_null, normalize_title
from clinicore.operators.cleaning import fill_values, is_sparse, missing_count, null_share
from clinicore.plans.clean import CleanTable, audit_counts, fill_statistics_of, parse_columns
from clinicore.plans.specs import SPECS, TABLE_NAMES, TableSpec
from clinicore.sources.extracts import read_text_table, table_path


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_null_counts(df: DataFrame, table_name: str, columns: tuple[str, ...] | list[str], alias: str) -> DataFrame:
    """Null count of every column as (table_name, column_name, count) rows; one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", alias).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col(alias).cast("long").alias(alias)
    )


def null_profile(tables: dict[str, DataFrame], alias: str = "n_null") -> DataFrame:
    """Columns holding at least one null, per table."""
    frames = [column_null_counts(tables[n], n, SPECS[n].columns, alias) for n in TABLE_NAMES if n in tables]
    return _union_all(frames).where(F.col(alias) > 0)


def sparse_row_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Raw rows the sparse-row rule drops, with their missing share."""
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        frames.append(
            raws[n]
            .where(is_sparse(spec.columns, spec.sparse_threshold))
            .select(F.lit(n).alias("table_name"), F.col(spec.key).alias("row_key"), null_share(spec.columns).alias("null_share"))
        )
    return _union_all(frames)


def row_count_audit(cleaned: dict[str, CleanTable]) -> DataFrame:
    """Rows before, after and dropped for every dropping step, per table."""
    frames = []
    for n in TABLE_NAMES:
        a = audit_counts(cleaned[n])
        frames.append(
            a.select(
                "table_name",
                F.lit("sparse").alias("step"),
                F.col("rows_in").alias("rows_before"),
                (F.col("rows_in") - F.col("dropped_sparse")).alias("rows_after"),
                F.col("dropped_sparse").alias("rows_dropped"),
            )
        )
        if SPECS[n].drop_incomplete:
            frames.append(
                a.select(
                    "table_name",
                    F.lit("incomplete").alias("step"),
                    (F.col("rows_in") - F.col("dropped_sparse")).alias("rows_before"),
                    F.col("rows_out").alias("rows_after"),
                    F.col("dropped_incomplete").alias("rows_dropped"),
                )
            )
    return _union_all(frames)


def residual_null_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells left per clean table and whether it is fully clean."""
    frames = []
    for n in TABLE_NAMES:
        cells = F.coalesce(F.sum(missing_count(SPECS[n].columns)), F.lit(0)).cast("long")
        frames.append(tables[n].agg(cells.alias("null_cells")).select(F.lit(n).alias("table_name"), "null_cells"))
    return _union_all(frames).withColumn("is_clean", F.col("null_cells") == 0)


def _parser_of(spec: TableSpec, column: str):
    if column in spec.dates:
        return parse_date
    if column in spec.times:
        return parse_time
    return parse_number


def coercion_failure_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Per parsed column: present raw values and those the parser rejects (all raw rows)."""
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        parsed_cols = [*spec.dates, *spec.times, *spec.numbers]
        if not parsed_cols:
            continue
        aggs = []
        for c in parsed_cols:
            parsed = _parser_of(spec, c)(c)
            aggs += [F.count(c).alias(f"{c}__present"), F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__failed")]
        wide = raws[n].agg(*aggs)
        for c in parsed_cols:
            frames.append(
                wide.select(
                    F.lit(n).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__present").cast("long").alias("n_present"),
                    F.col(f"{c}__failed").cast("long").alias("n_failed"),
                )
            )
    return _union_all(frames)


def fill_statistics(cleaned: dict[str, CleanTable]) -> DataFrame:
    """The median or mode that filled each imputed column and how many cells it filled."""
    spark = next(iter(cleaned.values())).table.sparkSession
    rows = []
    for n in TABLE_NAMES:
        ct = cleaned[n]
        cols = [*ct.spec.median_fill, *ct.spec.mode_fill]
        if not cols:
            continue
        nulls = ct.kept.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        for c in ct.spec.median_fill:
            rows.append((n, c, "median", ct.medians.get(c), None, int(nulls[c])))
        for c in ct.spec.mode_fill:
            rows.append((n, c, "mode", None, ct.modes.get(c), int(nulls[c])))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, statistic string, median_value double, mode_value date, n_filled bigint",
    )


def specialization_spellings(raw_doctors: DataFrame) -> DataFrame:
    """Every raw specialization spelling with its normalized form and frequency."""
    return (
        raw_doctors.where(F.col("specialization").isNotNull())
        .groupBy(F.col("specialization").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_value", normalize_title("raw_value").alias("normalized"), "n_rows")
    )


def read_untouched(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A raw extract exactly as stored: text, NA tokens kept as text."""
    return read_text_table(spark, table_path(source_dir, table, fmt), SPECS[table].columns, fmt=fmt, normalize_na=False)


def duplicate_key_report(untouched: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more raw rows, with rows and distinct versions per id.

    Rows are first collapsed to distinct whole rows (grouping treats nulls as
    equal), then counted per key: two aggregations, each with partial
    aggregation, and no per-key list is ever built.
    """
    frames = []
    for n in TABLE_NAMES:
        spec = SPECS[n]
        key = spec.key
        versions = untouched[n].where(F.col(key).isNotNull()).groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = versions.groupBy(key).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        frames.append(
            per_key.where(F.col("n_rows") >= 2).select(
                F.lit(n).alias("table_name"),
                F.col(key).alias("key_value"),
                F.col("n_rows").cast("long"),
                F.col("n_versions").cast("long"),
            )
        )
    return _union_all(frames)


def exact_duplicate_rows(untouched: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats per raw table (text compared exactly, null equals null)."""
    frames = []
    for n in TABLE_NAMES:
        grouped = untouched[n].groupBy(*SPECS[n].columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                F.count(F.lit(1)).cast("long").alias("n_distinct"),
            ).select(F.lit(n).alias("table_name"), "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))
        )
    return _union_all(frames)


def rejected_rows(spec: TableSpec, untouched: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, exactly as they arrived, with the reasons.

    ``sparse``, or the columns still null after the fills, whether missing or unreadable.
    """
    raw = untouched.select(F.array(*spec.columns).alias("raw_row"), *[na_to_null(c).alias(c) for c in spec.columns])
    sparse = is_sparse(spec.columns, spec.sparse_threshold)
    parsed = parse_columns(spec, raw.withColumn("_sparse", sparse))
    reasons = F.lit(None).cast("array<string>")
    if spec.drop_incomplete:
        medians, modes = fill_statistics_of(spec, parsed.where(~F.col("_sparse")), ())
        parsed = fill_values(parsed, {**medians, **modes, **spec.constant_fill})
        reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.columns]))
    rows = parsed.select(F.lit(spec.name).alias("table_name"), F.when(F.col("_sparse"), F.array(F.lit("sparse"))).otherwise(reasons).alias("reasons"), "raw_row")
    return rows.where(F.size("reasons") > 0)


def all_rejected_rows(untouched: dict[str, DataFrame]) -> DataFrame:
    """:func:`rejected_rows` of all five tables."""
    return _union_all([rejected_rows(SPECS[n], untouched[n]) for n in TABLE_NAMES])


def import_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, present values, different values and their characters, per imported column."""
    frames = []
    for name, df in tables.items():
        columns = df.columns
        cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("cell"))
        counts = cells.groupBy("cell.column_name", "cell.v").agg(F.count(F.lit(1)).alias("n"))
        found = counts.groupBy("column_name").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("n_present"),
            F.count("v").alias("n_distinct"),
            F.sum(F.char_length("v") * F.col("n")).alias("n_chars"),
        )
        listed = df.sparkSession.createDataFrame([(name, c) for c in columns], "table_name string, column_name string")
        frames.append(listed.join(found, "column_name", "left").na.fill(0).select("table_name", *found.columns))
    return _union_all(frames)
