import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from compare import assert_same
from ledgerlake.operators import audit, hierarchy, versions
from ledgerlake.plans import governance, governance_sql

CASES = [
    ("check_required", governance_sql.CHECK_REQUIRED_SQL),
    ("check_constraints", governance_sql.CHECK_CONSTRAINTS_SQL),
    ("check_unique", governance_sql.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", governance_sql.CHECK_FOREIGN_KEYS_SQL),
    ("integrity_audit", governance_sql.INTEGRITY_AUDIT_SQL),
    ("delete_cascade", governance_sql.DELETE_CASCADE_SQL),
    ("delete_set_null", governance_sql.DELETE_SET_NULL_SQL),
    ("delete_restrict", governance_sql.DELETE_RESTRICT_SQL),
    ("assign_ids", governance_sql.ASSIGN_IDS_SQL),
    ("category_tree_paths", governance_sql.CATEGORY_TREE_PATHS_SQL),
    ("table_counts", governance_sql.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_governance_job_matches_reference_sql(spark, duck, name, sql):
    assert_same(getattr(governance, name)(spark, data_dir()), duck.sql(sql))


def test_tree_paths_with_missing_parent_and_cycle(spark):
    # 1 is a root; 2 -> 1; 3 -> 2; 4 -> 99 (missing); 5 <-> 6 form a cycle; 7 -> 5 leads into it.
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)],
                                  "category_id bigint, parent_category_id bigint")
    got = {r["category_id"]: (r["root_id"], r["depth"], r["path"])
           for r in hierarchy.tree_paths(nodes, "category_id", "parent_category_id").collect()}
    assert got[1] == (1, 0, "1")
    assert got[3] == (1, 2, "1/2/3")
    for broken in (4, 5, 6, 7):
        assert got[broken] == (None, None, None)


ROW_DDL = ("inventory_id bigint, product_id bigint, site_id bigint, quantity double, unit_cost double, "
           "last_updated timestamp")


def test_capture_changes_and_audit_payloads(spark):
    t = datetime(2025, 3, 1, tzinfo=timezone.utc)
    before = spark.createDataFrame([(1, 10, 1, 5.0, float("nan"), t), (2, 11, 1, 1.0, None, t),
                                    (3, 12, 2, 2.0, 1.0, t)], ROW_DDL)
    after = spark.createDataFrame([(1, 10, 1, 5.0, float("nan"), t), (2, 11, 1, 3.0, None, t),
                                   (4, 13, 2, 4.0, 2.0, t)], ROW_DDL)
    changes = audit.capture_changes(before, after, "inventory_id")
    ops = {r["inventory_id"]: r["operation"] for r in changes.collect()}
    assert ops == {2: "UPDATE", 3: "DELETE", 4: "INSERT"}
    log = {r["record_id"]: json.loads(r["diff"])
           for r in audit.audit_log(changes, "site_inventory", "inventory_id", "etl", "2026-01-01T00:00:00Z").collect()}
    assert set(log[4]) == {"new"} and set(log[3]) == {"old"} and set(log[2]) == {"old", "new"}
    assert log[2]["old"]["unit_cost"] is None and log[2]["new"]["quantity"] == 3.0
    assert log[4]["new"]["last_updated"].startswith("2025-03-01T00:00:00")
    rows = {r["record_id"]: json.loads(r["row_data"])
            for r in audit.audit_stock_changes(changes, "site_inventory", "inventory_id",
                                               "2026-01-01T00:00:00Z").collect()}
    assert rows[4]["inventory_id"] == 4 and rows[3]["inventory_id"] == 3 and set(rows[2]) == {"old", "new"}


def test_one_pass_over_the_versions_finds_the_changes_between_two_states(spark):
    day = lambda n: datetime(2025, 1, n, tzinfo=timezone.utc)
    history = spark.createDataFrame(
        [(1, 10, 1, 5.0, None, None),                                  # unstamped and unchanged
         (2, 10, 1, 5.0, 1.0, None), (2, 10, 1, 6.0, 1.0, day(12)),    # changed in between
         (3, 10, 1, 1.0, 1.0, day(12)), (3, 10, 1, 2.0, 1.0, day(15)),  # new, with two versions
         (4, 10, 1, 1.0, 1.0, day(2)), (4, 10, 1, 9.0, 1.0, day(25)),  # changed only afterwards
         (5, 10, 1, 1.0, 1.0, day(20)),                                # stamped at the end itself
         (6, 10, 1, 1.0, 1.0, day(10))], ROW_DDL)                      # stamped at the start itself
    start, end = F.lit(day(10)), F.lit(day(20))
    states = [versions.state_as_of(history, "inventory_id", "last_updated", at) for at in (start, end)]
    got = audit.changes_between(history, "inventory_id", "last_updated", start, end)
    assert sorted(got.collect()) == sorted(audit.capture_changes(*states, "inventory_id").collect())
    assert {(r.inventory_id, r.operation, r.new.quantity) for r in got.collect()} == {
        (2, "UPDATE", 6.0), (3, "INSERT", 2.0), (6, "INSERT", 1.0)}


def test_audit_trail_positions(spark):
    trail = governance.audit_trail(spark, data_dir()).orderBy("position").collect()
    assert [r["position"] for r in trail] == list(range(1, len(trail) + 1))
    keys = [(-r["changed_at"].timestamp(), r["record_id"]) for r in trail]
    assert keys == sorted(keys)
