"""Check each query that has a SQL equivalent against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_matches_sql
from wattledger.cleaning.sql import CURRENT_TAX_BANDS
from wattledger.runtime import materialize
from wattledger.warehouse import queries as loads
from wattledger.warehouse import sql as load_sql

TABLE_SETS = ("sample", "awkward", "empty")
PACKAGES = "sources cleaning pages quality warehouse analytics streaming plans".split()
SURROGATE_KEY_BY_QUERY = {
    loads.dim_brand_upsert: "brand_key",
    loads.dim_vehicle_upsert: "vehicle_key",
}


def queries_with_sql():
    for package in PACKAGES:
        queries = import_module(f"wattledger.{package}.queries")
        for name, sql in vars(import_module(f"wattledger.{package}.sql")).items():
            query = getattr(queries, name.lower(), None)
            is_package_query = (
                name.isupper() and query and query.__module__ == queries.__name__
            )
            if is_package_query and query not in SURROGATE_KEY_BY_QUERY:
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently since one leaves cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(lambda q=q: materialize(q(spark, data_dir)))
            for q in selected_queries
        }


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(results, data_dir, query, sql):
    assert_matches_sql(results[query].result(), data_dir, sql)


@pytest.mark.parametrize(("query", "key"), SURROGATE_KEY_BY_QUERY.items())
def test_dimension_matches_sql_and_has_unique_surrogate_keys(
    spark, data_dir, query, key
):
    dimension_df = query(spark, data_dir)
    assert dimension_df.select(key).dropna().distinct().count() == dimension_df.count()
    masked_keys_df = dimension_df.withColumn(
        key, when(col("action") != "inserted", col(key))
    )
    assert_matches_sql(
        masked_keys_df, data_dir, getattr(load_sql, query.__name__.upper())
    )


def test_tax_bands_match_sql_and_reference_one_key_per_province(spark, data_dir):
    bands_df = loads.dim_tax_band_upsert(spark, data_dir)
    assert_matches_sql(
        bands_df.drop("province_key", "tax_band_key"), data_dir, CURRENT_TAX_BANDS
    )
    rows = bands_df.collect()
    provinces = {(row.province_name, row.province_key) for row in rows}
    assert len({row.tax_band_key for row in rows} - {None}) == len(rows)
    assert (
        len(provinces)
        == len(dict(provinces))
        == len({key for _, key in provinces} - {None})
    )
