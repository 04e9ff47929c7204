"""Test table ingestion, export and storage."""

import csv
import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from holdfast.sources import crm, formats
from holdfast.sources.bronze import BronzeTables, MissingSource, ingest
from holdfast.sources.exports import profile_columns, export_tables
from holdfast.sources.extracts import Extracts, SchemaMismatch
from holdfast.sources.schemas import EXTRACTS, RAW_TABLES
from holdfast.warehouse.staging import create_views
from tests.comparison import assert_same_rows, index_by_key
from tests.made_up_tables import REFERENCE_TIMESTAMP, write_tables


def test_ingestion_is_idempotent(spark, awkward_dir, lake):
    extracts = Extracts(spark, awkward_dir)
    ingest(extracts, lake)
    ingest(extracts, lake)
    previews = BronzeTables(lake).preview(2)
    assert sorted(previews) == sorted(table.name for table in EXTRACTS)
    assert previews["sf_cases"].count() == 2
    for table in EXTRACTS:
        bronze_df = spark.table(f"{lake.name}_bronze.{table.name}")
        assert_same_rows(
            bronze_df.drop("_ingested_at", "_source_system"), extracts[table.name]
        )
    metadata = (
        BronzeTables(lake)["sf_cases"]
        .select("_source_system", "_ingested_at")
        .distinct()
        .collect()
    )
    assert [system for system, _ in metadata] == ["salesforce"]


def test_empty_and_invalid_extracts_preserve_existing_tables(
    spark, awkward_dir, lake, tmp_path
):
    ingest(Extracts(spark, awkward_dir), lake)
    extract_dir = tmp_path / "next-day"
    write_tables(extract_dir, sf_tasks=[{"sf_task_id": "j1"}])
    # Both files are deliberately invalid: one is corrupt and the other has the wrong schema.
    (extract_dir / "sf_cases.parquet").write_text("not parquet")
    pq.write_table(pa.table({"name": [1]}), extract_dir / "erp_items.parquet")

    audit = index_by_key(ingest(Extracts(spark, str(extract_dir)), lake), "table_name")

    assert {name for name, row in audit.items() if row["error"]} == {
        "sf_cases",
        "erp_items",
    }
    assert {name for name, row in audit.items() if row["status"] == "OK"} == {
        "sf_tasks"
    }
    assert (audit["sf_cases"]["tables_loaded"], audit["sf_cases"]["total_rows"]) == (
        1,
        1,
    )
    bronze = BronzeTables(lake)
    assert [
        bronze[name].count() for name in ("sf_tasks", "sf_cases", "erp_customers")
    ] == [1, 400, 140]


def test_partially_malformed_file_preserves_existing_table(
    spark, awkward_dir, lake, tmp_path
):
    ingest(Extracts(spark, awkward_dir), lake)
    header = ",".join(RAW_TABLES["sf_tasks"].types)
    # The last line contains a deliberately malformed date.
    lines = [header, *(f"j{n},,,,,2024-01-02," for n in range(50)), "j50,,,,,someday,"]
    (tmp_path / "sf_tasks.csv").write_text("\n".join(lines))
    audit = index_by_key(
        ingest(Extracts(spark, str(tmp_path), "csv"), lake), "table_name"
    )
    assert audit["sf_tasks"]["error"]
    assert BronzeTables(lake)["sf_tasks"].count() == 150


def test_missing_bronze_table_raises_but_empty_table_does_not(spark, lake, empty_dir):
    with pytest.raises(MissingSource):
        BronzeTables(lake)["sf_cases"]
    ingest(Extracts(spark, empty_dir), lake)
    assert BronzeTables(lake)["sf_cases"].isEmpty()


def test_failed_overwrite_preserves_existing_table(spark, lake):
    lake.overwrite("gold", "numbers", spark.range(3), date(2024, 1, 1))
    with pytest.raises(Exception, match="fails for the test"):
        failing_df = spark.range(0, 100, 1, 4).selectExpr(
            "if(id = 99, raise_error('fails for the test'), id) AS id"
        )
        lake.overwrite("gold", "numbers", failing_df, date(2024, 1, 2))
    assert (
        lake.read("gold", "numbers").count()
        == spark.table(f"{lake.name}_gold.numbers").count()
        == 3
    )
    assert lake.business_date("gold", "numbers") == date(2024, 1, 1)

    lake.overwrite(
        "gold",
        "numbers",
        lake.read("gold", "numbers").selectExpr("id + 1 AS next").where("next > 2"),
    )
    assert spark.table(f"{lake.name}_gold.numbers").select("next").collect() == [(3,)]


def test_staging_rejects_extract_with_schema_mismatch(spark, lake, tmp_path):
    extract_dir = write_tables(tmp_path / "extracts")
    pq.write_table(pa.table({"name": [1]}), f"{extract_dir}/erp_items.parquet")
    with pytest.raises(SchemaMismatch, match="name should be string but is bigint"):
        create_views(Extracts(spark, extract_dir), lake)


def test_json_export_preserves_all_values(spark, awkward_dir, tmp_path):
    extracts = Extracts(spark, awkward_dir)
    for name, df in export_tables(spark, extracts, str(tmp_path), "json").items():
        assert_same_rows(df, extracts[name])


def test_csv_export_preserves_all_values_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    extracts = Extracts(spark, awkward_dir)
    for name, df in export_tables(spark, extracts, str(tmp_path), "csv").items():
        assert_same_rows(df, extracts[name].replace("", None))

    (part_file,) = (tmp_path / "sf_tasks.csv").glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as stream:
        reader = csv.DictReader(stream)
        descriptions = {row["sf_task_id"]: row["description"] for row in reader}
    assert reader.fieldnames == sorted(RAW_TABLES["sf_tasks"].types)
    assert descriptions == {
        row.sf_task_id: row.description or "" for row in extracts["sf_tasks"].collect()
    }


@pytest.mark.parametrize("records_per_file", [1, 50, 64])
def test_each_json_file_is_one_array_with_explicit_nulls(
    spark, awkward_dir, tmp_path, records_per_file
):
    formats.write_json(
        Extracts(spark, awkward_dir)["sf_tasks"],
        str(tmp_path / "out"),
        records_per_file,
    )
    arrays = [
        json.loads(part_file.read_bytes())
        for part_file in (tmp_path / "out").glob("part-*")
    ]
    assert max(map(len, arrays)) == records_per_file
    records = [record for array in arrays for record in array]
    assert len(records) == 150
    assert all(list(record) == list(RAW_TABLES["sf_tasks"].types) for record in records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_name(spark, tmp_path, line_end):
    lines = [
        "modified,remark,creation,parent_territory,territory_name,name",
        "2024-01-31 00:00:00.000000,ignored,,,Old Quay,t1",
    ]
    (tmp_path / "erp_territories.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    (row,) = (
        Extracts(spark, str(tmp_path), "csv")["erp_territories"].toArrow().to_pylist()
    )
    assert list(row.values()) == ["t1", "Old Quay", None, None, REFERENCE_TIMESTAMP]


def test_empty_tables_export_no_files_and_report_zero_rows(spark, empty_dir, tmp_path):
    profile_df = profile_columns(
        spark, export_tables(spark, Extracts(spark, empty_dir), str(tmp_path), "csv")
    )
    assert not list(tmp_path.iterdir())
    assert [row.row_count for row in profile_df.collect()] == [0] * sum(
        len(t.types) for t in EXTRACTS
    )


def test_export_raises_if_output_already_exists(spark, awkward_dir, tmp_path):
    df = Extracts(spark, awkward_dir)["erp_items"]
    formats.write_csv(df, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        formats.write_csv(df, str(tmp_path / "out"))


def test_crm_ingestion_drops_metadata_and_applies_schema(spark, lake):
    # Synthetic API records.
    common_fields = {
        "attributes": {"type": "Any", "url": "/x"},
        "CreatedDate": "2024-01-31T02:00:00.000+0200",
    }
    records = {
        "Contact": {"Id": "k1", "Email": " Zoë@mail.test", "Description": ""},
        "Case": {
            "Id": "q1",
            "ContactId": "k1",
            "ClosedDate": None,
            "Subject": "two\nlines",
        },
        "Task": {"Id": "j1", "WhoId": "k1", "ActivityDate": "2024-02-29"},
    }
    raw_dfs = {
        object_type: spark.createDataFrame(
            [(json.dumps(common_fields | record),)], "value string"
        )
        for object_type, record in records.items()
    }
    actual = index_by_key(crm.ingest_records(raw_dfs, lake), "record_id")
    assert {row["sf_contact_id"] for row in actual.values()} == {"k1"}
    assert (actual["k1"]["email"], actual["k1"]["description"]) == (
        " Zoë@mail.test",
        "",
    )
    assert (actual["q1"]["subject"], actual["q1"]["created_date"]) == (
        "two\nlines",
        REFERENCE_TIMESTAMP,
    )
    assert (actual["j1"]["activity_date"], actual["j1"]["created_date"]) == (
        date(2024, 2, 29),
        None,
    )
    assert dict(lake.read("crm", "sf_cases").dtypes) == RAW_TABLES["sf_cases"].types


def test_replace_dates_preserves_other_dates(spark, lake):
    def write_history(values_sql: str):
        df = spark.sql(
            f"SELECT date(day) AS day, n FROM VALUES {values_sql} AS rows(day, n)"
        )
        return lake.replace_dates("gold", "history", df, "day")

    write_history("('2024-01-01', 1), ('2024-01-02', 2)")
    history_df = write_history("('2024-01-02', 3)")
    assert dict(history_df.collect()) == {date(2024, 1, 1): 1, date(2024, 1, 2): 3}
    assert lake.stored_dates("gold", "history", "day") == {
        date(2024, 1, 1),
        date(2024, 1, 2),
    }
