"""Tests for bridge link validation, its shuffle count and warehouse file compression."""

from tests.support import create_df, collect_sorted_rows
from wardstar.warehouse.bridges import validate_links
from wardstar.warehouse.schema import DIAGNOSES, FACT_ENCOUNTERS


def test_validate_links_finds_duplicates_and_missing_keys_in_one_shuffle(
    spark, clinic_warehouse, capsys
):
    rows = [
        (2, 1, 1, 2),
        (1, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (None, 1, 1, 9),
        (3, None, 1, 1),
        (4, 1, 999, 1),
    ]
    links_df = create_df(spark, DIAGNOSES.links.schema, rows)
    validated_df = validate_links(
        links_df, DIAGNOSES, clinic_warehouse, clinic_warehouse.read(FACT_ENCOUNTERS)
    )
    validated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 1
    expected = [
        (1, None),
        (2, "repeated_link"),
        (2, "repeated_link"),
        (3, "encounter"),
        (4, "code"),
    ]
    assert collect_sorted_rows(validated_df, DIAGNOSES.links.id, "reason") == expected


def test_fact_and_bridge_tables_use_zstd_compression(clinic_warehouse):
    files = [
        file
        for table in (FACT_ENCOUNTERS, DIAGNOSES.table)
        for file in clinic_warehouse.read(table).inputFiles()
    ]
    assert files and all(file.endswith(".zstd.parquet") for file in files)
