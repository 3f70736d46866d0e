"""Tests for schema evolution in EvolvingFeedTable. All payloads are synthetic."""

import json
from datetime import datetime

from daybook.queries import dataset
from daybook.queries.deliveries import evolving_schema_load
from daybook.schema import FEED_COLUMNS, MESSAGES_SCHEMA
from daybook.sinks.evolving import EvolvingFeedTable
from daybook.sources.messages import decode
from tests.helpers import row_multiset, make_df, values


def make_messages(spark, *bodies):
    payloads = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    rows = [
        (message_id, datetime(2026, 4, 1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    return make_df(spark, MESSAGES_SCHEMA, rows + rows[:1])


def test_new_fields_become_typed_columns_that_are_null_in_older_rows(spark, tmp_path):
    new_fields = {"schemaVersion": 2, "rate": 0.5, "gift": True, "origin": {"build": 7}}
    for i, body in enumerate(
        [{"event_id": 1}, {"event_id": 2, **new_fields}, {"event_id": 3}]
    ):
        assert EvolvingFeedTable(spark, str(tmp_path)).load(
            make_messages(spark, body), f"d{i}"
        )

    rows = {
        row.event_id: row
        for row in EvolvingFeedTable(spark, str(tmp_path)).read().collect()
    }
    assert (rows[2].schema_version, rows[2].rate, rows[2].gift) == (2, 0.5, True)
    assert json.loads(rows[2].origin) == {"build": 7}
    assert rows[1].schema_version is None and rows[3].origin is None
    assert all(row.rescued_payload is None for row in rows.values())


def test_renamed_fields_map_to_canonical_column(spark, tmp_path):
    table = EvolvingFeedTable(spark, str(tmp_path), renames={"buyer": "customer_id"})
    table.load(
        make_messages(spark, {"customer_id": 1}, {"customerId": "2"}, {"buyer": 3}), "d"
    )
    assert values(table.read(), "customer_id") == row_multiset(1, 2, 3)
    assert "buyer" not in table.read().columns


def test_adds_columns_and_widens_integers_despite_junk_fields(spark, tmp_path):
    table = EvolvingFeedTable(spark, str(tmp_path))
    long_name = "x" * 200
    junk_fields = {f"junk{i}": 1 for i in range(300)}
    table.load(
        make_messages(
            spark, junk_fields, {"event_id": 1, "customerId": 4, "discount": 5}
        ),
        "first",
    )
    evolved_payload = {
        "event_id": 2,
        "coupon": "A",
        "ship-to": "Bonn",
        "discount": 2.5,
        long_name: True,
    }
    table.load(make_messages(spark, evolved_payload), "second")
    columns = ["customer_id", "coupon", "ship_to", "discount", long_name]
    assert values(table.read().filter("event_id > 0"), *columns) == row_multiset(
        (4, None, None, 5.0, None), (None, "A", "Bonn", 2.5, True)
    )


def test_many_sparse_fields_stay_queryable_without_becoming_columns(spark, tmp_path):
    table = EvolvingFeedTable(spark, str(tmp_path))
    sparse_fields = {f"junk{i}": i for i in range(3000)}
    table.load(make_messages(spark, sparse_fields, *[{"coupon": "A"}] * 5), "d")
    assert (
        table.read().columns[-2:] == ["delivery", "coupon"]
        and table.fields().count() == 3001
    )
    sparse_df = table.read(["junk7"]).selectExpr("junk7", "extra['junk2999']").dropna()
    assert values(sparse_df) == row_multiset((7, "2999"))


def test_preserves_malformed_payloads_and_conflicting_fields(spark, tmp_path):
    table = EvolvingFeedTable(spark, str(tmp_path))
    table.load(
        make_messages(spark, {"version": 1, "status": None}, {"version": 2}), "first"
    )
    malformed_payloads = ['{"amount": "much"}', "{"]
    conflicting_fields = {
        "version": "two",
        "delivery": "post",
        "customer_id": 1,
        "customerId": "2",
    }
    table.load(make_messages(spark, *malformed_payloads, conflicting_fields), "second")
    assert values(table.read(), "rescued_payload") == row_multiset(
        None, None, None, *malformed_payloads
    )

    row = table.read().filter("customer_id = 1").first()
    assert (row.version, row.delivery, row.delivery_) == (None, "second", "post")
    assert row.extra | {"customer_id": 1} == conflicting_fields


def test_delivery_load_is_idempotent(spark, tmp_path):
    table = EvolvingFeedTable(spark, str(tmp_path))
    messages_df = make_messages(spark, {"note": "x"})
    assert table.load(messages_df, "d")
    assert not table.load(messages_df, "d")
    assert values(table.read(), "note") == row_multiset("x")


def test_loads_all_sample_messages_and_evolves_schema(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual_df = evolving_schema_load(spark, data_dir)
    compared_columns = [
        "message_id",
        "dead_letter",
        *(name for name in FEED_COLUMNS if name != "customer_id"),
    ]
    expected_df = decode(dataset.messages(spark, data_dir).distinct())
    assert values(actual_df, *compared_columns) == values(
        expected_df, *compared_columns
    )
    assert dict(actual_df.dtypes)["schema_version"] == "bigint"
