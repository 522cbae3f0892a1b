"""Tests for parsing CRM payloads. All payloads are synthetic, including the corrupted ones."""

import json
import random

from tallyard.batch import DEFAULT_BATCH
from tallyard.functions.money import MONEY
from tallyard.plans.quality.crm_checks import crm_schema_drift
from tallyard.plans.quality.rejects import crm_rejects
from tallyard.plans.staging.area import StagingArea
from tallyard.plans.staging.loads import catalog_filtered_relationship, stage_crm_agency
from tallyard.plans.values.crm_fields import (
    crm_flatten_records,
    crm_normalize_timestamps,
)
from tests.builders import active_crm_payload
from tests.support import make_crm_rows, collect_multiset, write_tables

EDGE_CASE_STRINGS = ["", " a\n", *r': 1: false null { [1] ] 1, " \ \" é😀'.split()]


def write_agency_records(data_dir, payloads):
    return write_tables(
        data_dir,
        crm_records=make_crm_rows(*(("agency", payload) for payload in payloads)),
    )


def random_value(rng, depth):
    kind = rng.randrange(6 if depth else 4)
    if kind == 4:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if kind == 5:
        return random_object(rng, depth - 1)
    numbers = [0, -7, 10**30, 0.5, 1e-7, -2.5e300]
    return rng.choice(
        [EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, numbers, [True, False, None]][kind]
    )


def random_object(rng, depth):
    field_names = rng.sample(
        [*EDGE_CASE_STRINGS, *["attributes", "records"] * 4], rng.randrange(4)
    )
    return {name: random_value(rng, depth) for name in field_names}


def to_compact_json(value):
    if isinstance(value, dict):
        if isinstance(value.get("records"), list):
            return f"{len(value['records'])} records"
        value = {
            name: field_value
            for name, field_value in value.items()
            if name != "attributes"
        } or None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_flattening_matches_python_reference(spark, tmp_path):
    rng = random.Random(1)
    records = [random_object(rng, 3) for _ in range(2000)]
    payloads = [
        json.dumps(
            record, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        for record in records
    ]
    rows = crm_flatten_records(
        spark, write_agency_records(tmp_path, payloads)
    ).collect()
    assert {(row.record_seq, row.field): row.value for row in rows} == {
        (seq, name): to_compact_json(value)
        for seq, record in enumerate(records, 1)
        for name, value in record.items()
        if name != "attributes"
    }


def test_fuzzed_payloads_parse_iff_valid_json_objects(spark, tmp_path):
    rng = random.Random(2)
    payloads = [
        "",
        " {} ",
        "{} x",
        *r"""null [{}] {}{} {},{} {}] {'a':1} {"a":"\true}""".split(),
    ]
    for _ in range(5000):
        text = json.dumps(random_object(rng, 2))
        offset = rng.randrange(len(text))
        noise = rng.choice(['"', "\\", ",", "}", "]", "0", "1", ":", "true", " ", ""])
        payloads.append(
            text[:offset] + noise + text[offset + rng.choice([0, 1, len(text)]) :]
        )
    rows = crm_normalize_timestamps(
        spark, write_agency_records(tmp_path, payloads)
    ).collect()
    assert {payloads[row.record_seq - 1] for row in rows} == set(
        filter(is_json_object, payloads)
    )


def test_flattening_preserves_number_literals_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    payload = (
        '{"a": 1.50, "b": 1E3, "c": {"d": [-0.0, 2.10]}, "e": 1, "E": 2, "e": null}'
    )
    fields_df = crm_flatten_records(spark, write_agency_records(tmp_path, [payload]))
    assert sorted(collect_multiset(fields_df, "field", "value").elements()) == [
        ("E", "2"),
        ("a", "1.50"),
        ("b", "1E3"),
        ("c", '{"d":[-0.0,2.10]}'),
        ("e", None),
    ]


def test_stages_first_valid_active_record_per_id(spark, tmp_path):
    data_dir = write_agency_records(
        tmp_path,
        [
            active_crm_payload("a", Name="x" * 256),
            active_crm_payload("a", Name="😀" * 255),
            active_crm_payload("a", Name="later"),
            active_crm_payload("A", Name={"attributes": {}, "records": [{}]}),
            active_crm_payload(None),
            "request timed out",
            active_crm_payload("a", IsDeleted=True),
            active_crm_payload("b", IsDeleted="false"),
            '{"Id": 10.50, "IsDeleted": true, "IsDeleted": false, "name": "wrong case"}',
        ],
    )
    staged_rows = collect_multiset(stage_crm_agency(spark, data_dir), "id", "name")
    assert staged_rows == {
        ("a", "😀" * 255): 1,
        ("A", "1 records"): 1,
        ("10.50", None): 1,
    }
    assert set(
        collect_multiset(
            crm_rejects(spark, data_dir), "record_seq", "id", "reason", "kept_seq"
        )
    ) == {
        (1, "a", "too_long", None),
        (3, "a", "duplicate_key", 2),
        (5, None, "null_key", None),
        (6, None, "unreadable", None),
    }
    drift = crm_schema_drift(spark, data_dir).filter("field = 'Id'").first()
    assert (
        drift.absent,
        drift.null_values,
        drift.text_values,
        drift.number_values,
    ) == (0, 1, 4, 1)


def test_rejected_duplicates_reference_retained_record(spark, tmp_path):
    rejects_df = crm_rejects(
        spark, write_agency_records(tmp_path, [active_crm_payload("a")] * 10_000)
    )
    assert collect_multiset(rejects_df, "reason", "kept_seq") == {
        ("duplicate_key", 1): 9_999
    }


def test_duplicate_records_are_quarantined_with_payloads(spark, tmp_path):
    records = [
        active_crm_payload("a"),
        active_crm_payload("a", Name="again"),
        active_crm_payload(None),
    ]
    data_dir = write_agency_records(tmp_path / "data", records)
    for job in (stage_crm_agency, crm_rejects):
        staging_area = StagingArea(spark)
        job(spark, data_dir, output_dir=staging_area.root)
        quarantined_rows = collect_multiset(
            staging_area.quarantine_of("stg_sf_agency").read(), "record_seq", "payload"
        )
        assert quarantined_rows == {
            (seq, json.dumps(records[seq - 1])): 1 for seq in (2, 3)
        }


def test_catalog_entry_filters_before_deduplication_and_resolves_relationship(
    spark, tmp_path
):
    def make_account(record_id, billed, agency="g", **fields):
        payload = active_crm_payload(
            record_id, Monthly_Billed__c=billed, Primary_Agency__c=agency, **fields
        )
        return "commission_account", payload

    records = make_crm_rows(
        make_account("a", 99.99),
        make_account("a", 99.995, Supplier__r={"attributes": {}, "Name": "Ünï"}),
        make_account("a", 500),
        make_account("b", " 1e3 ", Supplier__r='{"Name": "text, not an object"}'),
        make_account("c", 10**40, Supplier__r=[{"Name": "in a list"}]),
        make_account("d", "$1,200.00"),
        make_account("e", 500, agency=None),
        make_account("f", 500, Supplier__r={"Name": "x" * 256}),
        ("commission_account", "cut off"),
    )
    staging_area = StagingArea(spark)
    data_dir = write_tables(tmp_path, crm_records=records)
    staged_df = catalog_filtered_relationship(
        spark, data_dir, output_dir=staging_area.root
    )
    assert sorted(
        collect_multiset(
            staged_df, "id", "supplier_name", "monthly_billed__c"
        ).elements()
    ) == [
        ("a", "Ünï", 100),
        ("b", None, 1000),
        ("c", None, MONEY.limit),
    ]
    rejects_df = staging_area.quarantine_of("stg_sf_billed_account").read()
    reasons = dict(rejects_df.select("record_seq", "reject_reason").collect())
    assert reasons == {3: "duplicate_key", 8: "too_long", 9: "unreadable"}
    summary = staging_area.partial_loads.metrics_of(DEFAULT_BATCH)["summary"]
    assert summary == {"total_queried": 5, "total_inserted": 3}
