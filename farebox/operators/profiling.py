"""Profiling and audit reports: statistics, inferred types, completeness, row counts.

Each report is a single aggregate over all requested columns at once, so the
table is scanned once and only per-task partial results are shuffled; the one
result row is then reshaped to one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import INTEGER_PATTERN, NUMBER_PATTERN, null_if_missing, to_double
from farebox.operators import cleaning
from farebox.schemas import RAW_TEXT_COLUMNS, REQUIRED_COLUMNS, YEARS

def _stat_exprs(c, exact: bool, accuracy: int) -> list:
    x = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    if exact:
        q = F.percentile(x, [0.25, 0.5, 0.75])
    else:
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
    return [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), q, F.max(x)]


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """One row per column: count, mean, sample deviation, min, quartiles and max of non-nulls.

    Exact quartiles interpolate between order statistics (1, 2, 3, 10 give 1.75, 2.5,
    4.75). Spark's exact percentile keeps a counter per distinct value, which suits
    bounded values such as counts, hours and coordinates; ``exact=False`` uses a quantile
    sketch with rank error at most ``1 / accuracy`` for anything else.
    """
    aggs, structs = [], []
    for i, c in enumerate(columns):
        exprs = _stat_exprs(c, exact, accuracy)
        names = [f"_{i}_{k}" for k in ("n", "mean", "sd", "min", "q", "max")]
        aggs += [e.alias(n) for e, n in zip(exprs, names)]
        n, mean, sd, mn, q, mx = (F.col(n) for n in names)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), n.alias("count"), mean.alias("mean"),
            sd.alias("stddev"), mn.alias("min"), q[0].alias("q1"), q[1].alias("median"),
            q[2].alias("q3"), mx.alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def describe_numeric(rides: DataFrame, exact: bool = True) -> DataFrame:
    """Statistics of the numeric columns of clean rows."""
    return describe_columns(rides, ["ridership", "transfers", "latitude", "longitude", "hour"],
                            exact=exact)


def describe_ridership(raw: DataFrame) -> DataFrame:
    """Statistics of ridership on uncleaned rows, converted but not filtered."""
    typed = raw.select(to_double(null_if_missing("ridership")).alias("ridership"))
    return describe_columns(typed, ["ridership"]).drop("column_name")


def _type_counts(df: DataFrame, columns: Sequence[str]) -> tuple[list, list]:
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = null_if_missing(c)
        aggs += [F.count(v).alias(f"_{i}_n"),
                 F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"_{i}_int"),
                 F.count_if(v.rlike(NUMBER_PATTERN)).alias(f"_{i}_num")]
        n, n_int, n_num = F.col(f"_{i}_n"), F.col(f"_{i}_int"), F.col(f"_{i}_num")
        inferred = (F.when(n == 0, "string").when(n_int == n, "bigint")
                     .when(n_num == n, "double").otherwise("string"))
        structs.append((c, n, inferred))
    return aggs, structs


def column_info(raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per raw column: non-null count (missing-value tokens count as null) and inferred type.

    A column whose values are all integers (sign and digits) is bigint; all decimal
    numbers, double; anything else, or no value at all, string. ``page`` is bigint.
    """
    aggs, parts = _type_counts(raw, columns)
    structs = [F.struct(F.lit(c).alias("column_name"), n.alias("non_null"),
                        t.alias("inferred_type")) for c, n, t in parts]
    if "page" in raw.columns:
        aggs.append(F.count("page").alias("_page_n"))
        structs.append(F.struct(F.lit("page").alias("column_name"),
                                F.col("_page_n").alias("non_null"),
                                F.lit("bigint").alias("inferred_type")))
    return raw.agg(*aggs).select(F.inline(F.array(*structs)))


def column_types(raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Inferred type of each raw text column, as a header-and-infer CSV read would give."""
    aggs, parts = _type_counts(raw, columns)
    structs = [F.struct(F.lit(c).alias("column_name"), t.alias("inferred_type"))
               for c, _, t in parts]
    return raw.agg(*aggs).select(F.inline(F.array(*structs)))


def profile_columns(df: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per text column: inferred type, non-null count and statistics for numeric columns."""
    aggs, parts = _type_counts(df, columns)
    structs = []
    for i, (c, n, inferred) in enumerate(parts):
        x = to_double(null_if_missing(c))
        names = [f"_{i}_{k}" for k in ("mean", "sd", "min", "q", "max")]
        aggs += [F.avg(x).alias(names[0]), F.stddev_samp(x).alias(names[1]),
                 F.min(x).alias(names[2]), F.percentile(x, [0.25, 0.5, 0.75]).alias(names[3]),
                 F.max(x).alias(names[4])]
        numeric = inferred != "string"
        mean, sd, mn, q, mx = (F.when(numeric, F.col(k)) for k in names)
        structs.append(F.struct(
            F.lit(c).alias("column_name"), inferred.alias("inferred_type"),
            n.alias("non_null"), mean.alias("mean"), sd.alias("stddev"), mn.alias("min"),
            q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), mx.alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def profile_raw_page(raw: DataFrame, page: int | None = None) -> DataFrame:
    """Profile one raw page (default: the lowest page number) column by column."""
    if page is None:
        wanted = raw.agg(F.min("page")).scalar()
    else:
        wanted = F.lit(page)
    return profile_columns(raw.where(F.col("page") == wanted))


def row_count(raw: DataFrame) -> DataFrame:
    """Total number of rows, repeated rows included."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def page_running_total(raw: DataFrame) -> DataFrame:
    """Rows per page and the running total over pages in page order.

    The running sum is a window over the per-page counts, one row per page.
    """
    per_page = raw.groupBy("page").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_page.select("page", "rows", F.sum("rows").over(w).cast("long").alias("running_total"))


def rows_per_year(clean: DataFrame) -> DataFrame:
    """Rows per year; years with no rows are not listed."""
    return clean.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per column with the number of rows where it is null."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count"))
               for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def enforce_not_null_report(raw: DataFrame) -> DataFrame:
    """Nulls in the seven required columns of routed rows, before critical nulls are dropped."""
    routed = cleaning.derive_time_parts(cleaning.year_filter(cleaning.conform_types(raw)))
    return null_counts(routed, REQUIRED_COLUMNS)


class ConstraintViolation(ValueError):
    """Raised when rows break a table constraint; nothing has been written."""


def assert_no_nulls(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ConstraintViolation`` when any of ``columns`` holds a null.

    The check is its own aggregate job: a guard expression inside a projected column
    would vanish when that column is pruned.
    """
    counts = {r["column_name"]: r["null_count"] for r in null_counts(df, columns).collect()}
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ConstraintViolation(f"null values in required columns: {bad}")


def cleaning_summary(raw: DataFrame) -> DataFrame:
    """Per page and year: rows before cleaning, removed, after, and the share retained.

    ``rows_before`` counts routed rows (timestamp parsed and year kept); rows with an
    unparsed timestamp or another year are outside every count here, as in the per-page
    report of the cleaning job. ``cleaning_totals`` reports them.
    """
    keys = ["page", "year"]
    before = (cleaning.year_filter(cleaning.conform_types(raw))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_before")))
    after = cleaning.clean_page(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_after"))
    joined = before.join(after, keys, "left").fillna(0, ["rows_after"])
    return joined.select(
        "page", "year", "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after",
        F.try_divide(F.col("rows_after"), F.col("rows_before")).cast("double")
        .alias("share_retained"))


def cleaning_totals(raw: DataFrame) -> DataFrame:
    """Job totals of the cleaning: all raw rows, rows never routed, rows before and after.

    The after-count is a scalar subquery, evaluated once and inlined as a constant.
    """
    typed = cleaning.conform_types(raw)
    routed = F.coalesce(F.year("transit_timestamp").isin(list(YEARS)), F.lit(False))
    after = cleaning.clean_page(raw).agg(F.count(F.lit(1))).scalar()
    counts = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("transit_timestamp").isNull()).alias("unparsed_timestamp"),
        F.count_if(F.col("transit_timestamp").isNotNull() & ~routed).alias("other_year"),
        F.count_if(routed).alias("rows_before"))
    return counts.select(
        "raw_rows", "unparsed_timestamp", "other_year", "rows_before",
        (F.col("rows_before") - after).alias("rows_removed"), after.alias("rows_after"),
        F.try_divide(after, F.col("rows_before")).cast("double").alias("share_retained"))
