"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pytest

from martforge.session import build_session

LANDED_TABLES = ("categories", "brands", "products", "product_variants", "product_tax_profiles",
                 "customers", "customer_addresses", "shop_orders", "order_items", "payments",
                 "carts", "cart_items", "inventory", "attributes", "attribute_values",
                 "variant_attribute_values")


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of landed tables at one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()
