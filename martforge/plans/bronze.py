"""Bronze loads: land the operational tables into the warehouse, incrementally.

Load strategies per table:

* full reload - lookups replaced by the current snapshot (categories, brands,
  product tax profiles, variant attributes);
* upsert - every landed batch merged by key (orders, payments);
* id cursor, insert only - rows with an id above the stored cursor are added;
  later edits of stored ids and late rows below the cursor are never read
  (order lines, customers, addresses, products, variants);
* (timestamp, id) cursor, upsert - rows past the cursor pair are merged, safe
  when many rows share one timestamp (carts, cart lines);
* timestamp cursor, upsert on a composite key (warehouse stock): rows at the
  cursor and a while before it are read again, as counts land late.

Every load is audited (RUNNING, then SUCCESS or FAILED), publishes its table
atomically, and saves its cursor only after the data is committed, so a
replay after a crash between the two adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import flag_to_bool
from martforge.operators import incremental as inc
from martforge.operators.tables import TableStore
from martforge.sources.landed import scan_table

LAYER = "bronze"


@dataclass(frozen=True)
class LoadSpec:
    source: str
    target: str
    strategy: str  # full_reload | upsert | id | timestamp_id | timestamp
    keys: tuple[str, ...] = ()
    ts: str | None = None
    flags: tuple[str, ...] = field(default_factory=tuple)
    add_lineage: bool = False
    overlap: dt.timedelta = dt.timedelta(0)

    @property
    def merges(self) -> bool:
        """Whether loads bring new versions of stored keys."""
        return self.strategy in ("upsert", "timestamp_id", "timestamp")

    @property
    def version_time(self) -> str | None:
        """The column that tells a key's latest version, where that is not the landing time."""
        return self.ts if self.strategy == "timestamp" else None


SPECS = {
    "categories": LoadSpec("categories", "categories", "full_reload", ("category_id",),
                           add_lineage=True),
    "brands": LoadSpec("brands", "brands", "full_reload", ("brand_id",), add_lineage=True),
    "product_tax_profiles": LoadSpec("product_tax_profiles", "product_tax_profiles",
                                     "full_reload"),
    "attributes": LoadSpec("attributes", "attributes", "full_reload", ("attribute_id",), add_lineage=True),
    "attribute_values": LoadSpec("attribute_values", "attribute_values", "full_reload",
                                 ("attribute_value_id",), add_lineage=True),
    "variant_attribute_values": LoadSpec("variant_attribute_values", "variant_attribute_values", "full_reload",
                                         ("variant_id", "attribute_id"), add_lineage=True),
    "shop_orders": LoadSpec("shop_orders", "orders", "upsert", ("order_id",)),
    "payments": LoadSpec("payments", "payments", "upsert", ("payment_id",)),
    "order_items": LoadSpec("order_items", "order_items", "id", ("order_item_id",)),
    "customers": LoadSpec("customers", "customers", "id", ("customer_id",)),
    "customer_addresses": LoadSpec("customer_addresses", "customer_addresses", "id",
                                   ("address_id",), flags=("is_default",)),
    "products": LoadSpec("products", "products", "id", ("product_id",), flags=("is_active",)),
    "product_variants": LoadSpec("product_variants", "product_variants", "id", ("variant_id",),
                                 flags=("is_active",)),
    "carts": LoadSpec("carts", "carts", "timestamp_id", ("cart_id",), ts="updated_at"),
    "cart_items": LoadSpec("cart_items", "cart_items", "timestamp_id", ("cart_item_id",),
                           ts="updated_at"),
    "inventory": LoadSpec("inventory", "inventory", "timestamp", ("warehouse_id", "variant_id"),
                          ts="updated_at", overlap=dt.timedelta(days=30)),
}

INCREMENTAL = ("customers", "customer_addresses", "order_items", "products", "product_variants",
               "carts", "cart_items", "inventory")


# --------------------------------------------------------------------------- cursors

def read_cursors(store: TableStore) -> DataFrame:
    return store.read("_control", "etl_metadata", inc.CURSOR_SCHEMA)


def cursor_of(store: TableStore, spec: LoadSpec):
    """The stored cursor of one table as (last_id, last_timestamp); initial when absent."""
    rows = (read_cursors(store)
            .filter((F.col("table_name") == spec.target) & (F.col("layer") == LAYER))
            .select("last_id", "last_timestamp").collect())
    if not rows:
        return None if spec.strategy == "timestamp" else 0, inc.EPOCH
    return rows[0]["last_id"], rows[0]["last_timestamp"]


def save_cursor(store: TableStore, spec: LoadSpec, last_id, last_ts, run_at) -> None:
    """Replace the table's cursor row; called only after its data is published."""
    wtype = "id" if spec.strategy == "id" else "timestamp"
    new = store.spark.createDataFrame(
        [(spec.target, LAYER, wtype, last_id, last_ts if wtype != "id" else None, run_at)],
        inc.CURSOR_SCHEMA)
    others = read_cursors(store).filter(
        ~((F.col("table_name") == spec.target) & (F.col("layer") == LAYER)))
    store.publish("_control", "etl_metadata", others.unionByName(new).coalesce(1))


# --------------------------------------------------------------------------- loads

def _convert(df: DataFrame, spec: LoadSpec) -> DataFrame:
    for c in spec.flags:
        df = df.withColumn(c, flag_to_bool(c))
    return df


def _stage(store: TableStore, spec: LoadSpec, rows: DataFrame) -> DataFrame:
    """Write the rows read past the cursor once, so the merge and the cursor see the same rows."""
    store.publish("_staging", f"{spec.target}-{store.run_id}", rows)
    return store.read("_staging", f"{spec.target}-{store.run_id}")


def read_table(store: TableStore, spec: LoadSpec) -> DataFrame | None:
    """A bronze table as it stands: one row per key for upserted tables, None before the first load."""
    rows = store.read(LAYER, spec.target)
    return inc.latest_versions(rows, spec.keys, ts=spec.version_time) if rows is not None and spec.merges else rows


def compact_table(store: TableStore, spec: LoadSpec) -> int:
    """Rewrite a bronze table's segments as one, without versions that no longer matter."""
    if not spec.merges:
        return store.compact(LAYER, spec.target)
    return store.compact(LAYER, spec.target, lambda rows: inc.first_and_last_versions(
        rows, spec.keys, spec.version_time))


def _append_versions(store: TableStore, spec: LoadSpec, rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Add a batch's rows as they are, in one atomic write; returns them, their number and that of their keys.

    Readers pick each key's latest landed version, so nothing stored is rewritten.
    """
    read = store.publish(LAYER, spec.target, rows, append=True)
    added = store.spark.read.parquet(store.current_paths(LAYER, spec.target)[-1])
    return added, read, added.select(*spec.keys).distinct().count()


def load(store: TableStore, spec: LoadSpec, source: DataFrame, load_time=None) -> int:
    """Run one load of ``source`` (the landed rows of this run) into the bronze table.

    Returns the number of rows written by the load.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    with store.audited(LAYER, spec.target) as counts:
        if spec.strategy == "full_reload":
            snap = source
            if spec.add_lineage:
                snap = snap.withColumns({
                    "_ingested_at": F.lit(load_time).cast("timestamp_ntz"),
                    "_source_system": F.lit("mysql"),
                    "_batch_id": F.lit(store.run_id)})
            n = store.publish(LAYER, spec.target, snap)
            counts.update(read=n, written=n)
            return n

        if spec.strategy == "upsert":
            _, read, n = _append_versions(store, spec, source)
            counts.update(read=read, written=n)
            return n

        last_id, last_ts = cursor_of(store, spec)
        key = spec.keys[-1]
        if spec.strategy == "id":
            rows = inc.rows_past_cursor_by_id(source, key, last_id)
        elif spec.strategy == "timestamp_id":
            rows = inc.rows_past_cursor_by_timestamp_id(source, spec.ts, key, last_ts, last_id)
        else:
            rows = inc.rows_past_cursor_by_timestamp(source, spec.ts, last_ts, spec.overlap)
        rows = _convert(rows, spec)

        if spec.strategy == "id":
            target = store.read(LAYER, spec.target)
            staged = _stage(store, spec, rows)
            read_n = staged.count()
            # Only a replay after a crash between publishing and saving the
            # cursor can find stored ids above the cursor; reading just those
            # keeps the guard's scan small (Parquet statistics skip the rest).
            base = (target.filter(F.col(key) > F.lit(last_id)) if target is not None
                    else staged.limit(0))
            fresh = inc.insert_if_absent(base, staged, list(spec.keys)).select(*staged.columns)
            n = store.publish(LAYER, spec.target, fresh, append=target is not None)
            top = staged.agg(F.max(key).alias("m")).first()["m"]
            new_id, new_ts = (max(last_id, top), None) if top is not None else (last_id, None)
            store.discard("_staging", f"{spec.target}-{store.run_id}")
        else:
            staged, read_n, n = _append_versions(store, spec, rows)
            if spec.strategy == "timestamp_id":
                top = staged.agg(F.max(F.struct(F.col(spec.ts).alias("t"),
                                                F.col(key).alias("i"))).alias("m")).first()["m"]
                new_ts, new_id = ((top["t"], top["i"]) if top is not None
                                  and (top["t"], top["i"]) > (last_ts, last_id)
                                  else (last_ts, last_id))
            else:
                top = staged.agg(F.max(spec.ts).alias("m")).first()["m"]
                new_ts = max(last_ts, top) if top is not None else last_ts
                new_id = None
        counts.update(read=read_n, written=n)
        # After the data is committed, but within the record, so that a failure here is logged.
        save_cursor(store, spec, new_id, new_ts, load_time)
    return n


def landed_in(df: DataFrame, after, upto) -> DataFrame:
    """Landed rows of the batches ingested in ``(after, upto]`` (open ends when None)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("_ingested_at") > F.lit(after).cast("timestamp_ntz"))
    if upto is not None:
        cond = cond & (F.col("_ingested_at") <= F.lit(upto).cast("timestamp_ntz"))
    return df.filter(cond)


def landing_windows(rows: DataFrame, runs: int, after=None) -> list[tuple]:
    """``runs`` successive windows (after, upto] of landing times, as scheduled loads would see them.

    The first one starts after ``after`` (None: with the first row), and the last one is open.
    """
    lo, hi = rows.agg(F.min("_ingested_at"), F.max("_ingested_at")).first() if runs > 1 else (None, None)
    lo = lo if after is None or lo is None else max(lo, after)
    cuts = [lo + (hi - lo) * k / runs for k in range(1, runs)] if lo is not None and lo < hi else []
    bounds = [after, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:], strict=True))


def load_in_runs(spark: SparkSession, store: TableStore, root: str, name: str,
                 runs: int = 2, load_time=None) -> None:
    """Load a landed table in ``runs`` successive incremental runs split by ingestion time.

    Each run sees only the batches landed in its window, as a scheduled load would.
    """
    spec = SPECS[name]
    with store.audited(LAYER, spec.target, only_failures=True):
        src = scan_table(spark, root, spec.source)
    windows = [(None, None)] if spec.strategy == "full_reload" else landing_windows(src, runs)
    for after, upto in windows:
        load(store, spec, landed_in(src, after, upto) if len(windows) > 1 else src, load_time)
