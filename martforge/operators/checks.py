"""Reconciliation and data-quality checks.

Each check returns a small DataFrame of findings; ``strict`` raises when any
finding is not ok, as a loader that verifies its copy would.  Checks compare
values computed by distributed aggregates: sides to compare are stacked with a
side tag and aggregated once, so no cross join or driver-side loop is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.exprs import canonical_text


class CheckFailed(AssertionError):
    """Raised by strict checks; carries the failing rows."""


def enforce(result: DataFrame, strict: bool, ok_col: str = "ok") -> DataFrame:
    """Return the findings; in strict mode raise if any is not ok."""
    if strict:
        bad = result.filter(~F.coalesce(F.col(ok_col), F.lit(False))).collect()
        if bad:
            raise CheckFailed(f"{len(bad)} check(s) failed: {bad[:10]}")
    return result


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _paired(rows: Sequence[DataFrame]) -> DataFrame:
    """(check, side, value) rows -> one row per check with expected and actual text."""
    u = rows[0]
    for r in rows[1:]:
        u = u.unionByName(r)
    g = u.groupBy("check").agg(
        F.max(F.when(F.col("side") == "e", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "a", F.col("value"))).alias("actual"))
    return g.select("check", "expected", "actual",
                    F.col("expected").eqNullSafe(F.col("actual")).alias("ok")).orderBy("check")


def _scalar(df: DataFrame, check: str, side: str, agg: Column) -> DataFrame:
    return df.agg(agg.alias("v")).select(F.lit(check).alias("check"), F.lit(side).alias("side"),
                                         _as_text(F.col("v")).alias("value"))


# --------------------------------------------------------------------------- copies

def check_row_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]],
                     strict: bool = False) -> DataFrame:
    """Same row count in each (name, source, copy) pair."""
    rows = []
    for name, src, copy in pairs:
        chk = f"row_count:{name}"
        rows.append(_scalar(src, chk, "e", F.count(F.lit(1))))
        rows.append(_scalar(copy, chk, "a", F.count(F.lit(1))))
    return enforce(_paired(rows), strict)


def check_max_timestamp(pairs: Sequence[tuple[str, str, DataFrame, DataFrame]],
                        strict: bool = False) -> DataFrame:
    """Same latest wall-clock value in each (table, column, source, copy) quadruple."""
    def latest(c: str) -> Column:
        return F.date_format(F.max(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")

    rows = []
    for table, column, src, copy in pairs:
        chk = f"max:{table}.{column}"
        rows.append(_scalar(src, chk, "e", latest(column)))
        rows.append(_scalar(copy, chk, "a", latest(column)))
    return enforce(_paired(rows), strict)


# --------------------------------------------------------------------------- results

def _row_text(df: DataFrame) -> Column:
    """One text per row encoding every field, normalised, with its length.

    A NULL field is written as ``~`` and a value as ``<length>:<text>``, so
    NULL differs from the text 'NULL' and shifted field boundaries differ.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        norm = canonical_text(c, f.dataType)
        parts.append(F.when(c.isNull(), F.lit("~"))
                     .otherwise(F.concat(F.length(norm).cast("string"), F.lit(":"), norm)))
    return F.concat_ws("|", *parts)


#: Types whose values are hashed as they are; others as text, as nulls inside them leave no trace in a hash.
_HASHED = (T.IntegralType, T.DecimalType, T.StringType, T.BinaryType, T.BooleanType, T.DateType,
           T.TimestampType, T.TimestampNTZType)


def _exact_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and digest of the full values, from two 64-bit hashes of each row.

    A null changes no hash, so each field's being null is hashed too.  The hashes are summed
    in pieces of 21 bits, whose sums fit a long for 2^42 rows.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        fields += [c.isNull(), c if isinstance(f.dataType, _HASHED) else c.cast("string")]
    hashes = df.select(*[F.xxhash64(F.lit(k), *fields).alias(f"h{k}") for k in range(2)])
    pieces = [F.shiftrightunsigned(f"h{k}", n).bitwiseAND(F.lit((1 << 21) - 1)) for k in range(2) for n in (0, 21, 42)]
    rows = F.count(F.lit(1))
    return hashes.agg(rows.alias("rows"), F.sha2(F.concat_ws(":", rows.cast("string"), *[
        F.sum(p).cast("string") for p in pieces]), 256).alias("digest"))


def fingerprint(df: DataFrame, exact: bool = False) -> DataFrame:
    """Order-free digest of a result: row count and a hex digest of the rows.

    Values are normalised first (numbers to two decimals, times to the second), or taken
    in full with ``exact``, which makes no text of them and is much faster.

    Each row's SHA-256 prefix is read as a number and the numbers are summed
    (not XOR-ed), so repeated rows change the digest; the sum is computed as
    an exact decimal with map-side partial sums.
    """
    if exact:
        return _exact_fingerprint(df)
    h = F.sha2(_row_text(df), 256)
    hi = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    agg = df.select(hi.alias("hi"), lo.alias("lo")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hi").alias("s1"), F.sum("lo").alias("s2"))
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.col("s1").cast("string"),
                                F.col("s2").cast("string")), 256)
    return agg.select("rows", digest.alias("digest"))


def _row_hash(df: DataFrame) -> Column:
    """128-bit hash of a row's normalised text, as a struct of two longs."""
    h = F.sha2(_row_text(df), 256)
    return F.struct(F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint").alias("h1"),
                    F.conv(F.substring(h, 16, 15), 16, 10).cast("bigint").alias("h2"))


def compare_results(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row counts of two results and the rows of each not matched in the other, with multiplicity.

    Rows are matched on a 120-bit hash of their normalised text, so the
    shuffle carries two longs per row rather than the rows themselves, and
    each side is pre-counted per hash before the two are combined.
    """
    ta = a.select(_row_hash(a).alias("r"), F.lit(1).alias("na"), F.lit(0).alias("nb"))
    tb = b.select(_row_hash(b).alias("r"), F.lit(0).alias("na"), F.lit(1).alias("nb"))
    per = ta.unionByName(tb).groupBy("r").agg(F.sum("na").alias("na"), F.sum("nb").alias("nb"))
    out = per.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_b"))
    return out.withColumn("same", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))


# --------------------------------------------------------------------------- rollup and marts

def check_rollup_total(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows and revenue of the rollup against the revenue of the valid lines it summarises."""
    from martforge.functions.exprs import is_valid_order
    s = summary.select(F.lit(1).alias("r"), F.col("net_revenue").cast("decimal(38,6)").alias("s"),
                       F.lit(None).cast("decimal(38,6)").alias("w"))
    w = lines.filter(is_valid_order("order_status")).select(
        F.lit(0).alias("r"), F.lit(None).cast("decimal(38,6)").alias("s"),
        F.col("line_total").cast("decimal(38,6)").alias("w"))
    out = s.unionByName(w).agg(
        F.sum("r").cast("bigint").alias("summary_rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(38,6)").alias("summary_revenue"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("decimal(38,6)").alias("raw_revenue"))
    return out.withColumn("ok", F.col("summary_revenue") == F.col("raw_revenue"))


def reconcile_marts(fact: DataFrame, customers: DataFrame, cart_fact: DataFrame,
                    payments: DataFrame, daily_sales: DataFrame, product_perf: DataFrame,
                    customer_summary: DataFrame, cart_funnel: DataFrame,
                    payment_summary: DataFrame, strict: bool = False) -> DataFrame:
    """Revenue, cart value and payment totals agree between silver facts and gold marts.

    Guest revenue (no customer) and revenue of customers missing from the
    customer dimension are reported and taken out of the customer mart's
    expectation.
    """
    from martforge.functions.exprs import is_valid_order, line_value
    money = "decimal(38,2)"
    # One pass over the valid lines: revenue per customer (guests in one NULL
    # group), then a semi-join flag for customers present in the dimension.
    per_customer = (fact.filter(is_valid_order("order_status")).groupBy("customer_id")
                    .agg(F.sum("line_total").alias("rev")))
    known_ids = customers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    tagged = per_customer.join(known_ids, "customer_id", "left")
    v = tagged
    known = tagged.filter(F.col("__known") & F.col("customer_id").isNotNull())
    guest = tagged.filter(F.col("customer_id").isNull())
    orders_with_lines = fact.select("order_id").distinct()
    pays = payments.join(orders_with_lines, "order_id", "left_semi")

    def total(df: DataFrame, c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(money)

    rows = [
        _scalar(v, "daily_sales", "e", total(v, F.col("rev"))),
        _scalar(daily_sales, "daily_sales", "a", total(daily_sales, F.col("net_revenue"))),
        _scalar(v, "product_performance", "e", total(v, F.col("rev"))),
        _scalar(product_perf, "product_performance", "a",
                total(product_perf, F.col("net_revenue"))),
        _scalar(known, "customer_summary", "e", total(known, F.col("rev"))),
        _scalar(customer_summary, "customer_summary", "a",
                total(customer_summary, F.col("net_revenue"))),
        _scalar(guest, "guest_revenue", "e", total(guest, F.col("rev"))),
        _scalar(guest, "guest_revenue", "a", total(guest, F.col("rev"))),
        _scalar(cart_fact, "cart_value", "e", total(cart_fact, line_value())),
        _scalar(cart_funnel, "cart_value", "a", total(cart_funnel, F.col("cart_value"))),
        _scalar(pays, "payments", "e", total(pays, F.col("amount"))),
        _scalar(payment_summary, "payments", "a", total(payment_summary, F.col("total_amount"))),
    ]
    return enforce(_paired(rows), strict)


def check_payment_invariants(payment_summary: DataFrame, payments: DataFrame,
                             strict: bool = False) -> DataFrame:
    """Status counts and amounts add up; orders with several payments; unknown statuses."""
    ps = payment_summary
    n4 = (F.col("success_payments") + F.col("failed_payments") + F.col("pending_payments")
          + F.col("refunded_payments"))
    a4 = (F.col("success_amount") + F.col("failed_amount") + F.col("pending_amount")
          + F.col("refunded_amount"))
    multi = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    unknown = payments.filter(~F.col("payment_status").isin("SUCCESS", "FAILED", "PENDING",
                                                            "REFUNDED")
                              | F.col("payment_status").isNull())
    rows = [
        _scalar(ps, "status_counts", "e", F.coalesce(F.sum("total_payments"), F.lit(0))),
        _scalar(ps, "status_counts", "a", F.coalesce(F.sum(n4), F.lit(0))),
        _scalar(ps, "status_amounts", "e",
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)")),
        _scalar(ps, "status_amounts", "a", F.coalesce(F.sum(a4), F.lit(0)).cast("decimal(38,2)")),
        _scalar(multi, "one_payment_per_order", "e", F.lit(0)),
        _scalar(multi, "one_payment_per_order", "a", F.count(F.lit(1))),
        _scalar(unknown, "unknown_status", "e", F.lit(0)),
        _scalar(unknown, "unknown_status", "a", F.count(F.lit(1))),
    ]
    return enforce(_paired(rows), strict)


# --------------------------------------------------------------------------- constraints

def check_constraints(tables: Sequence[tuple[str, DataFrame, Sequence[str], Sequence[str],
                                             Sequence[str]]],
                      strict: bool = False) -> DataFrame:
    """Primary-key, unique and not-null rules per table.

    ``tables`` holds (name, frame, key columns, not-null columns, unique columns).
    Key violations are key values occurring more than once plus rows with a
    NULL key part; not-null violations are NULL counts.
    """
    out = []
    for name, df, key, not_null, unique in tables:
        for rule, cols in [("primary_key", list(key))] + [("unique", [u]) for u in unique]:
            if not cols:
                continue
            has_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 \
                else F.col(cols[0]).isNull()
            per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"),
                                            F.max(has_null.cast("int")).alias("nul"))
            v = per_key.agg(
                F.coalesce(F.sum(F.when(F.col("nul") == 1, F.col("n"))), F.lit(0))
                + F.count_if((F.col("nul") == 0) & (F.col("n") > 1)))
            out.append(v.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                F.lit(",".join(cols)).alias("column_name"),
                                F.col(v.columns[0]).cast("bigint").alias("violations")))
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
            stacked = counts.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                for c in not_null])).alias("s"))
            out.append(stacked.select(F.lit(name).alias("table_name"),
                                      F.lit("not_null").alias("rule"), "s.column_name",
                                      "s.violations"))
    u = out[0]
    for o in out[1:]:
        u = u.unionByName(o)
    res = u.withColumn("ok", F.col("violations") == 0).orderBy("table_name", "rule", "column_name")
    return enforce(res, strict)


def check_references(children: Sequence[tuple[str, DataFrame, str]], parent: DataFrame,
                     parent_key: str, extra: Sequence[tuple[str, DataFrame]] = ()) -> DataFrame:
    """Child rows whose key is missing from the parent (a left anti join per child).

    ``extra`` adds checks whose orphan rows were computed elsewhere.
    """
    out = []
    keys = parent.select(F.col(parent_key).alias("__k")).distinct()
    for check, child, col in children:
        orphans = child.join(keys, child[col] == keys["__k"], "left_anti")
        out.append(orphans.agg(F.count(F.lit(1)).alias("orphans"))
                   .select(F.lit(check).alias("check"), "orphans"))
    for check, orphans in extra:
        out.append(orphans.agg(F.count(F.lit(1)).alias("orphans"))
                   .select(F.lit(check).alias("check"), "orphans"))
    u = out[0]
    for o in out[1:]:
        u = u.unionByName(o)
    return u.withColumn("ok", F.col("orphans") == 0).orderBy("check")


def check_text_lengths(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]],
                       strict: bool = False) -> DataFrame:
    """Each text column's declared and greatest length, and the rows that exceed the declared one.

    Lengths are in characters without the spaces at the end.  Each table is read once for all
    its columns.
    """
    def report(name: str) -> DataFrame:
        columns = limits[name]
        length = {c: F.length(F.rtrim(F.col(c))) for c in columns}
        sums = tables[name].agg(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
            F.coalesce(F.max(length[c]), F.lit(0)).alias("longest"),
            F.count_if(length[c] > n).alias("violations")).alias(f"c{k}") for k, (c, n) in enumerate(columns.items())])
        rows = sums.select(F.explode(F.array(*sums.columns)).alias("r"))
        return rows.select(F.lit(name).alias("table_name"), "r.*", (F.col("r.violations") == 0).alias("ok"))

    return enforce(reduce(DataFrame.unionByName, [report(name) for name in limits]), strict, "ok")
