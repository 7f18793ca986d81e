"""Configurable data-quality checks.

A check is a small frozen description that yields aggregate ``Column``s.  A
list of checks runs as *fused* passes over the table: the first pass computes
every check's statistics in one ``agg`` (one scan, partial aggregation on the
executors), the second computes outlier counts for the checks that need the
first pass's mean, deviation or quartiles.  Only one aggregate row per pass
reaches the driver, where each check turns its numbers into a verdict.

A check that cannot be built (say, a user aggregate that does not resolve) or
whose verdict raises is reported as failed with a message starting with
"Error"; the others still run.  If a fused pass fails at run time, its checks
are retried one at a time so that only the faulty one fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.quantiles import exact_quantiles


# ---------------------------------------------------------------- resolution

@dataclass(frozen=True)
class Resolved:
    name: str
    col: Column | None
    dtype: T.DataType | None

    @property
    def found(self) -> bool:
        return self.col is not None


def resolve(df: DataFrame, name: str) -> Resolved:
    """A column by name: first as a literal top-level name, then as a dotted path."""
    if name in df.columns:
        return Resolved(name, F.col(f"`{name}`"), df.schema[name].dataType)
    parts = name.split(".")
    dtype: T.DataType = df.schema
    for p in parts:
        if isinstance(dtype, T.StructType) and p in dtype.fieldNames():
            dtype = dtype[p].dataType
        else:
            return Resolved(name, None, None)
    col = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        col = col.getField(p)
    return Resolved(name, col, dtype)


def _is_fractional(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(r: Resolved) -> Column:
    """Null, or NaN for floating columns."""
    c = r.col.isNull()
    return c | F.isnan(r.col) if _is_fractional(r.dtype) else c


def as_number(r: Resolved) -> Column:
    """Lenient numeric coercion: text that is not a number, nulls and NaN become null."""
    x = r.col if isinstance(r.dtype, T.NumericType) else r.col.try_cast("double")
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


# ------------------------------------------------------------------- results

@dataclass
class Outcome:
    passed: bool
    message: str
    details: list[tuple] = field(default_factory=list)
    #: Values (for a schema, columns) that broke the check.
    failures: int = 0


class Check:
    """Base class.  Subclasses define ``stage1`` and may define ``stage2``."""

    name: str
    description: str
    check_type: str = "custom"
    detail_schema: str = ""

    def static(self, df: DataFrame) -> Outcome | None:
        """An outcome known from the schema alone (no scan needed)."""
        return None

    def stage1(self, df: DataFrame) -> dict[str, Column]:
        return {}

    def stage2(self, df: DataFrame, s1: Mapping[str, Any]) -> dict[str, Column]:
        return {}

    def finish(self, s1: Mapping[str, Any], s2: Mapping[str, Any]) -> Outcome:
        raise NotImplementedError


def _missing_message(missing: Sequence[str]) -> str:
    return "Columns not found: " + ", ".join(missing) + " (not found)"


@dataclass
class NullCheck(Check):
    """Fails if any column's null (or NaN) fraction is strictly above ``threshold``."""

    name: str
    columns: Sequence[str]
    threshold: float = 0.0
    description: str = ""
    check_type: str = "null_check"
    detail_schema: str = ("position int, column_name string, found boolean, null_count bigint, "
                          "total_records bigint, null_fraction double, passed boolean, "
                          "check_passed boolean")

    def stage1(self, df):
        self._cols = [resolve(df, c) for c in self.columns]
        aggs = {"rows": F.count(F.lit(1))}
        for i, r in enumerate(self._cols):
            if r.found:
                aggs[f"n{i}"] = F.count_if(is_missing(r))
        return aggs

    def finish(self, s1, s2):
        total = s1["rows"]
        rows, bad, missing = [], [], []
        for i, r in enumerate(self._cols):
            if not r.found:
                missing.append(r.name)
                rows.append((i, r.name, False, None, None, None, False))
                continue
            n = s1[f"n{i}"]
            frac = n / total if total else 0.0
            ok = frac <= self.threshold
            if not ok:
                bad.append(f"{r.name}={frac:.4f}")
            rows.append((i, r.name, True, n, total, frac, ok))
        passed = all(row[-1] for row in rows)
        if missing:
            msg = _missing_message(missing)
        elif bad:
            msg = f"Null fraction above {self.threshold}: " + ", ".join(bad)
        else:
            msg = "Check passed"
        return Outcome(passed, msg, [row + (passed,) for row in rows],
                       sum(row[3] or 0 for row in rows if not row[-1]))


@dataclass
class RangeCheck(Check):
    """Inclusive bounds per column; nulls and NaN ignored; one violation fails."""

    name: str
    ranges: Sequence[tuple[str, float | None, float | None]]
    description: str = ""
    check_type: str = "range_check"
    detail_schema: str = ("position int, column_name string, found boolean, below_min bigint, "
                          "above_max bigint, total bigint, percentage double, passed boolean, "
                          "check_passed boolean")

    def stage1(self, df):
        self._cols = [(resolve(df, c), lo, hi) for c, lo, hi in self.ranges]
        aggs = {}
        for i, (r, lo, hi) in enumerate(self._cols):
            if not r.found:
                continue
            valid = ~is_missing(r)
            aggs[f"t{i}"] = F.count_if(valid)
            aggs[f"b{i}"] = F.count_if(valid & (r.col < F.lit(lo))) if lo is not None else F.lit(0)
            aggs[f"a{i}"] = F.count_if(valid & (r.col > F.lit(hi))) if hi is not None else F.lit(0)
        return aggs

    def finish(self, s1, s2):
        rows, bad, missing = [], [], []
        for i, (r, lo, hi) in enumerate(self._cols):
            if not r.found:
                missing.append(r.name)
                rows.append((i, r.name, False, None, None, None, None, False))
                continue
            below, above, total = int(s1[f"b{i}"]), int(s1[f"a{i}"]), s1[f"t{i}"]
            pct = (below + above) / total if total else 0.0
            ok = below + above == 0
            if not ok:
                bad.append(f"{r.name}: {below} below {lo}, {above} above {hi}")
            rows.append((i, r.name, True, below, above, total, pct, ok))
        passed = all(row[-1] for row in rows)
        msg = _missing_message(missing) if missing else ("; ".join(bad) if bad else "Check passed")
        return Outcome(passed, msg, [row + (passed,) for row in rows],
                       sum((row[3] or 0) + (row[4] or 0) for row in rows))


@dataclass
class UniquenessCheck(Check):
    """Each column alone: occurrences after the first of a value, with all nulls one value."""

    name: str
    columns: Sequence[str]
    should_be_unique: bool = True
    description: str = ""
    check_type: str = "uniqueness_check"
    detail_schema: str = ("position int, column_name string, found boolean, duplicates bigint, "
                          "total_records bigint, passed boolean, check_passed boolean")

    def stage1(self, df):
        self._cols = [resolve(df, c) for c in self.columns]
        aggs = {"rows": F.count(F.lit(1))}
        for i, r in enumerate(self._cols):
            if r.found:
                aggs[f"d{i}"] = F.count_distinct(r.col)
                aggs[f"z{i}"] = F.count_if(r.col.isNull())
        return aggs

    def finish(self, s1, s2):
        total = s1["rows"]
        rows, bad, missing = [], [], []
        for i, r in enumerate(self._cols):
            if not r.found:
                missing.append(r.name)
                rows.append((i, r.name, False, None, total, False))
                continue
            dups = total - s1[f"d{i}"] - (1 if s1[f"z{i}"] else 0)
            ok = dups == 0 if self.should_be_unique else dups > 0
            if not ok:
                bad.append(f"{r.name}: {dups} duplicates")
            rows.append((i, r.name, True, dups, total, ok))
        passed = all(row[-1] for row in rows)
        msg = _missing_message(missing) if missing else ("; ".join(bad) if bad else "Check passed")
        return Outcome(passed, msg, [row + (passed,) for row in rows],
                       sum(row[3] or 0 for row in rows if not row[-1]))


# Type families of the schema check; any other expected name must equal the
# Spark type name exactly.
TYPE_FAMILIES = {
    "int": {"tinyint", "smallint", "int", "bigint"},
    "float": {"float", "double"},
    "string": {"string"},
    "object": {"string"},
    "bool": {"boolean"},
    "datetime": {"timestamp", "timestamp_ntz", "date"},
}


@dataclass
class SchemaCheck(Check):
    """Missing, extra and mistyped top-level columns against an expected map."""

    name: str
    expected: Mapping[str, str]
    description: str = ""
    check_type: str = "schema_check"
    detail_schema: str = ("missing array<string>, extra array<string>, mistyped array<string>, "
                          "passed boolean")

    def static(self, df):
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        missing = sorted(n for n in self.expected if n not in actual)
        extra = sorted(n for n in actual if n not in self.expected)
        mistyped = sorted(
            n for n, want in self.expected.items()
            if n in actual and actual[n] not in TYPE_FAMILIES.get(want, {want}))
        passed = not (missing or extra or mistyped)
        parts = [f"{k}: {', '.join(v)}" for k, v in
                 (("missing", missing), ("extra", extra), ("mistyped", mistyped)) if v]
        msg = "Check passed" if passed else "Schema mismatch; " + "; ".join(parts)
        if missing:
            msg += " (not found)"
        return Outcome(passed, msg, [(missing, extra, mistyped, passed)],
                       len(missing) + len(extra) + len(mistyped))


@dataclass
class ZScoreCheck(Check):
    """Outliers by sample z-score; tested values are part of the mean and deviation."""

    name: str
    column: str
    threshold: float = 3.0
    description: str = ""
    check_type: str = "zscore_check"
    detail_schema: str = ("column_name string, n bigint, mean double, std double, outliers bigint, "
                          "passed boolean")

    def stage1(self, df):
        self._r = resolve(df, self.column)
        if not self._r.found:
            return {}
        x = as_number(self._r)
        return {"n": F.count(x), "mean": F.avg(x), "std": F.stddev_samp(x)}

    def stage2(self, df, s1):
        if not self._r.found or not s1["n"] or s1["n"] < 2 or not s1["std"]:
            return {}
        x = as_number(self._r)
        z = F.abs(x - F.lit(s1["mean"])) / F.lit(s1["std"])
        return {"out": F.count_if(z > F.lit(float(self.threshold)))}

    def finish(self, s1, s2):
        if not self._r.found:
            return Outcome(False, _missing_message([self.column]),
                           [(self.column, None, None, None, None, False)])
        n, mean, std = s1["n"], s1["mean"], s1["std"]
        if n == 0:
            return Outcome(False, f"No numeric values in {self.column}",
                           [(self.column, 0, None, None, None, False)])
        out = s2.get("out", 0)
        passed = out == 0
        msg = "Check passed" if passed else f"{out} outliers in {self.column} (|z| > {self.threshold})"
        return Outcome(passed, msg, [(self.column, n, mean, std, out, passed)], out)


@dataclass
class IqrCheck(Check):
    """Outliers strictly outside ``[q1 - t*IQR, q3 + t*IQR]``.

    Exact quartiles use linear interpolation at ``p * (n - 1)`` and never hold
    the column in one task (``exact_quantiles``).  ``approx=True`` uses a
    fixed-size quantile sketch instead (rank error at most ``n / accuracy``).
    """

    name: str
    column: str
    t: float = 3.0
    approx: bool = False
    accuracy: int = 10000
    description: str = ""
    check_type: str = "iqr_check"
    detail_schema: str = ("column_name string, n bigint, q1 double, q3 double, lower_fence double, "
                          "upper_fence double, outliers bigint, passed boolean")

    def stage1(self, df):
        self._r = resolve(df, self.column)
        if not self._r.found:
            return {}
        x = as_number(self._r)
        probs = F.array(F.lit(0.25), F.lit(0.75))
        aggs = {"n": F.count(x)}
        if self.approx:
            aggs["q"] = F.percentile_approx(x, probs, self.accuracy)
        return aggs

    def _quartiles(self, df, s1) -> tuple[float, float]:
        if self.approx:
            q1, q3 = s1["q"]
            return float(q1), float(q3)
        values = df.select(as_number(self._r).alias("x")).filter(F.col("x").isNotNull())
        q1, q3 = exact_quantiles(values, [0.25, 0.75], s1["n"])
        return q1, q3

    def stage2(self, df, s1):
        if not self._r.found or not s1["n"]:
            return {}
        q1, q3 = self._quartiles(df, s1)
        iqr = q3 - q1
        self._f = (q1, q3, q1 - self.t * iqr, q3 + self.t * iqr)
        x = as_number(self._r)
        return {"out": F.count_if((x < F.lit(self._f[2])) | (x > F.lit(self._f[3])))}

    def finish(self, s1, s2):
        if not self._r.found:
            return Outcome(False, _missing_message([self.column]),
                           [(self.column, None, None, None, None, None, None, False)])
        if not s1["n"]:
            return Outcome(False, f"No numeric values in {self.column}",
                           [(self.column, 0, None, None, None, None, None, False)])
        q1, q3, lo, hi = self._f
        out = s2["out"]
        passed = out == 0
        msg = "Check passed" if passed else f"{out} outliers in {self.column} outside [{lo}, {hi}]"
        return Outcome(passed, msg, [(self.column, s1["n"], q1, q3, lo, hi, out, passed)], out)


@dataclass
class CustomCheck(Check):
    """A user-defined check: named aggregate columns and a verdict over their values."""

    name: str
    aggregates: Mapping[str, Column | Callable[[DataFrame], Column]]
    verdict: Callable[[Mapping[str, Any]], bool]
    description: str = ""
    check_type: str = "custom_check"

    def stage1(self, df):
        return {k: (v(df) if callable(v) and not isinstance(v, Column) else v)
                for k, v in self.aggregates.items()}

    def finish(self, s1, s2):
        values = dict(s1)
        passed = bool(self.verdict(values))
        msg = "Check passed" if passed else "Check failed: " + ", ".join(
            f"{k}={v}" for k, v in values.items())
        return Outcome(passed, msg, [tuple(values.values()) + (passed,)])


# --------------------------------------------------------------------- runner

def _error(e: BaseException) -> Outcome:
    return Outcome(False, f"Error: {type(e).__name__}: {str(e).splitlines()[0] if str(e) else ''}")


def _fused(df: DataFrame, plans: dict[int, dict[str, Column]]) -> dict[int, dict[str, Any]]:
    """Run every check's aggregates in one ``agg``; on failure retry per check."""
    plans = {i: p for i, p in plans.items() if p}
    if not plans:
        return {}
    cols = [c.alias(f"c{i}__{k}") for i, p in plans.items() for k, c in p.items()]
    try:
        row = df.agg(*cols).first().asDict()
        out: dict[int, dict[str, Any]] = {i: {} for i in plans}
        for name, v in row.items():
            i, k = name[1:].split("__", 1)
            out[int(i)][k] = v
        return out
    except Exception:
        if len(plans) == 1:
            raise
        out = {}
        for i, p in plans.items():
            try:
                out.update(_fused(df, {i: p}))
            except Exception as e:  # reported per check
                out[i] = e
        return out


def evaluate(df: DataFrame, checks: Sequence[Check]) -> list[Outcome]:
    """Run checks with fused passes; one outcome per check, in order."""
    outcomes: dict[int, Outcome] = {}
    s1_plans: dict[int, dict[str, Column]] = {}
    for i, ch in enumerate(checks):
        try:
            static = ch.static(df)
            if static is not None:
                outcomes[i] = static
            else:
                s1_plans[i] = ch.stage1(df)
        except Exception as e:
            outcomes[i] = _error(e)
    try:
        s1 = _fused(df, s1_plans)
    except Exception as e:
        s1 = {i: e for i in s1_plans}
    s2_plans: dict[int, dict[str, Column]] = {}
    for i in s1_plans:
        v = s1.get(i, {})
        if isinstance(v, BaseException):
            outcomes[i] = _error(v)
            continue
        try:
            s2_plans[i] = checks[i].stage2(df, v)
        except Exception as e:
            outcomes[i] = _error(e)
    try:
        s2 = _fused(df, s2_plans)
    except Exception as e:
        s2 = {i: e for i in s2_plans}
    for i in s2_plans:
        v = s2.get(i, {})
        if isinstance(v, BaseException):
            outcomes[i] = _error(v)
            continue
        try:
            outcomes[i] = checks[i].finish(s1.get(i, {}), v)
        except Exception as e:
            outcomes[i] = _error(e)
    return [outcomes[i] for i in range(len(checks))]


RESULTS_SCHEMA = ("position int, name string, description string, passed boolean, "
                  "message string, check_timestamp timestamp")


def run_checks(spark: SparkSession, df: DataFrame, checks: Sequence[Check],
               check_timestamp: datetime) -> DataFrame:
    """One result row per check, in order: position, name, description, passed, message, time."""
    outs = evaluate(df, checks)
    rows = [(i, ch.name, ch.description, o.passed, o.message, check_timestamp)
            for i, (ch, o) in enumerate(zip(checks, outs))]
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def check_detail(spark: SparkSession, df: DataFrame, check: Check) -> DataFrame:
    """The per-column (or per-check) detail rows of a single check."""
    out = evaluate(df, [check])[0]
    if not out.details and out.message.startswith("Error"):
        raise RuntimeError(out.message)
    return spark.createDataFrame(out.details, check.detail_schema)


def custom_detail(spark: SparkSession, df: DataFrame, check: CustomCheck,
                  types: Mapping[str, str]) -> DataFrame:
    """Detail row of a custom check: its aggregate values and the verdict."""
    out = evaluate(df, [check])[0]
    if out.message.startswith("Error"):
        raise RuntimeError(out.message)
    schema = ", ".join([f"{k} {types[k]}" for k in check.aggregates] + ["passed boolean"])
    return spark.createDataFrame(
        [(check.name,) + out.details[0]], "name string, " + schema)


def summarize(results: DataFrame, by: Sequence[str] = (),
              extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Totals of a results table: checks, passed, failed and pass rate (0.0 for no checks)."""
    extra = dict(extra or {})
    agg = results.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        *[c.alias(k) for k, c in extra.items()])
    return agg.select(*by, *extra.keys(), "total_checks", "passed_checks",
                      (F.col("total_checks") - F.col("passed_checks")).alias("failed_checks"),
                      F.coalesce(F.try_divide(F.col("passed_checks").cast("double"),
                                              F.col("total_checks")), F.lit(0.0)).alias("pass_rate"))
