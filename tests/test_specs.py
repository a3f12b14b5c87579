"""The declared table specs are consistent with themselves."""

from __future__ import annotations

import pytest

from reelflow.specs import ALL_TABLES, SNAPSHOT_TABLES, SOURCE_TABLES, SPECS, spark_type


@pytest.mark.parametrize("spec", ALL_TABLES, ids=lambda s: s.name)
def test_rules_name_declared_columns(spec):
    columns = set(spec.column_names)
    assert set(spec.key) <= columns and set(spec.not_null) <= columns
    assert {c for c, _ in spec.max_length} <= columns
    for column, parent, parent_column in spec.references:
        assert column in columns and parent_column in SPECS[parent].column_names
    assert spec.schema.names == spec.column_names


def test_every_snapshot_table_has_a_key_and_a_source():
    assert all(spec.key for spec in SNAPSHOT_TABLES)
    assert sorted(sum(SOURCE_TABLES.values(), ())) == sorted(s.name for s in SNAPSHOT_TABLES)


def test_declared_type_names():
    assert spark_type("decimal(7,2)").simpleString() == "decimal(7,2)"
    assert spark_type("timestamp_ntz").simpleString() == "timestamp_ntz"
    with pytest.raises(ValueError):
        spark_type("varchar(10)")
