"""A stored warehouse after one extract changed: equal to a full load, with everything else left alone."""

import os
import shutil

import pytest

from strata.plans import customer_updates, pipeline
from strata.plans.reference import reference_sql
from strata.plans.warehouse import resolve_as_of
from strata.sources.readers import read_source
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.storage import TableStore

from conftest import AS_OF
from support import assert_same_rows, duck, rows_of_spark, rows_of_sql

SILVER_NAMES = {
    "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics", "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories",
}
TABLES = [(layer, name) for layer in ("bronze", "silver") for name in SOURCE_TABLES] + [("gold", name) for name in pipeline.GOLD_OBJECTS]


def write(spark, odd_dir, folder, name, condition="true"):
    read_source(spark, odd_dir, name).filter(condition).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def loaded(spark, odd_dir, root, prefix, changing, condition):
    """Extracts of which ``changing`` holds some rows only, and the warehouse loaded from them."""
    folder = root / "extracts"
    folder.mkdir()
    for name in SOURCE_TABLES:
        if name != changing:
            shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), folder)
    write(spark, odd_dir, folder, changing, condition)
    store = TableStore(spark, str(root / "warehouse"), prefix)
    pipeline.refresh_warehouse(spark, str(folder), store, resolve_as_of(spark))
    return str(folder), store


def places(store):
    return {table: store.location(*table) for table in TABLES}


@pytest.mark.parametrize(("source", "dimension"), [("erp_px_cat_g1v2", "dim_products"), ("crm_sales_details", None)])
def test_only_dependent_tables_are_rebuilt(spark, odd_dir, tmp_path, source, dimension):
    folder, store = loaded(spark, odd_dir, tmp_path, f"changed_{source}_", source, "false")
    write(spark, odd_dir, folder, source)
    before = places(store)
    for _ in range(2):
        report = pipeline.refresh_changed_source(spark, folder, source, store, resolve_as_of(spark)).collect()
        expected = {("bronze", source), ("silver", source), ("gold", "fact_sales")} | ({("gold", dimension)} if dimension else set())
        assert {(r.layer, r.table_name) for r in report if r.rebuilt} == expected
        assert {t for t, place in places(store).items() if place != before[t]} == expected
        assert {(r.layer, r.table_name): r.row_count for r in report} == {t: store.read(*t).count() for t in TABLES}
        con = duck(odd_dir)
        for layer, table in TABLES[6:]:
            name = SILVER_NAMES.get(table, table)
            assert_same_rows(rows_of_spark(store.read(layer, table)), rows_of_sql(con, reference_sql(name, AS_OF)))
    # The stored layers count as up to date: a later job starts from them.
    now = places(store)
    pipeline.ensure_gold(spark, folder, store, resolve_as_of(spark))
    assert places(store) == now


def test_stopped_refresh_is_completed_by_the_next(spark, odd_dir, tmp_path, monkeypatch):
    folder, store = loaded(spark, odd_dir, tmp_path, "stopped_refresh_", "erp_loc_a101", "false")
    write(spark, odd_dir, folder, "erp_loc_a101")
    before = store.location("gold", "dim_customers")

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline.gold, "dim_customers", fail)
        with pytest.raises(OSError, match="no space"):
            pipeline.refresh_changed_source(spark, folder, "erp_loc_a101", store, resolve_as_of(spark))
    assert store.location("gold", "dim_customers") == before
    # Another extract is refreshed next; the customers are brought up to date all the same.
    pipeline.refresh_changed_source(spark, folder, "erp_px_cat_g1v2", store, resolve_as_of(spark))
    assert_same_rows(rows_of_spark(store.read("gold", "dim_customers")), rows_of_sql(duck(odd_dir), reference_sql("dim_customers", AS_OF)))
    with pytest.raises(ValueError, match="none of the extracts"):
        pipeline.refresh_changed_source(spark, folder, "orders", store, resolve_as_of(spark))


def keys_kept(stored, present, largest):
    """Keys by hand: per customer the old ones in order, then new numbers after the largest."""
    old = {}
    for row in sorted(stored):
        old.setdefault(row[1], []).append(row[0])
    rows = []
    for _, *values in sorted(present):
        keys = old.get(values[0])
        if not keys:
            largest += 1
        rows.append((keys.pop(0) if keys else largest, *values))
    return rows, largest


def test_known_customers_keep_their_keys(spark, odd_dir, tmp_path, monkeypatch):
    folder, store = loaded(spark, odd_dir, tmp_path, "customer_keys_", "crm_cust_info", "cst_create_date < DATE'2024-01-01' OR cst_id % 7 = 0")
    con = duck(odd_dir)
    products = store.location("gold", "dim_products")
    present = rows_of_sql(con, reference_sql("dim_customers", AS_OF))
    last = max(row[1] for row in present)
    largest = store.read("gold", "dim_customers").count()

    # The customer with the largest key goes while others come; all return in the last step under new keys where theirs were lost.
    for step, condition in enumerate((f"cst_id <> {last} AND cst_id % 5 <> 0", f"cst_id <> {last}", "true")):
        stored = rows_of_spark(store.read("gold", "dim_customers"))
        write(spark, odd_dir, folder, "crm_cust_info", condition)
        if step == 1:  # stopped between the dimension and the fact
            with monkeypatch.context() as patch:
                patch.setattr(pipeline, "replace_fact", lambda _: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    customer_updates.update_customers(spark, folder, store, resolve_as_of(spark))
        found = rows_of_spark(customer_updates.update_customers(spark, folder, store, resolve_as_of(spark)))
        wanted = [r for r in present if not (step < 2 and r[1] == last) and not (step == 0 and r[1] % 5 == 0)]
        rows, largest = keys_kept(stored, wanted, largest)
        assert_same_rows(found, rows)

    assert store.location("gold", "dim_products") == products
    # The fact names the same customers as a star built anew.
    by_number = {row[0]: row[1] for row in present}
    by_key = {row[0]: row[1] for row in found}
    fact = [(r[:2], by_key.get(r[2]), r[3:]) for r in rows_of_spark(store.read("gold", "fact_sales"))]
    assert_same_rows(fact, [(r[:2], by_number.get(r[2]), r[3:]) for r in rows_of_sql(con, reference_sql("fact_sales", AS_OF))])
    # Nothing changes without new extracts.
    now = places(store)
    customer_updates.update_customers(spark, folder, store, resolve_as_of(spark))
    assert places(store) == now
