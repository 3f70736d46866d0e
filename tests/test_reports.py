"""Boundary-condition tests for the reports, using manually calculated expected values."""

from datetime import date, datetime

from daybook.dates import DateRange
from daybook.operators.normalize import typed
from daybook.reports import (
    anomalies,
    corrections,
    customers,
    lateness,
    lifecycle,
    monitoring,
    quality,
    sales,
    validation,
)
from daybook.schema import RUN_LOG_SCHEMA
from tests.helpers import (
    april,
    assert_table,
    make_event,
    make_feed,
    date_fields,
    make_df,
)


def arrival_fields(time: str, day: int = 10) -> dict[str, str]:
    return {"ingested_at": f"{april(day)} {time}"}


def make_timestamp(time: str, day: int = 10) -> datetime:
    return datetime.fromisoformat(f"{april(day)} {time}")


class TestAnomalies:
    def test_flags_duplicate_orders_within_600_seconds(self, spark):
        rows = [
            make_event(1, **arrival_fields("12:00:00")),
            make_event(2, **arrival_fields("12:10:00")),
            make_event(3, **arrival_fields("12:20:01")),
        ]
        assert_table(
            anomalies.find_double_orders(
                make_feed(spark, *rows, make_event(4, amount=10.01))
            ),
            """order_id long, previous_order_id long, customer_id long, amount double,
            business_date date, seconds_apart long""",
            (2, 1, 1, 10.0, april(10), 600),
        )

    def test_outlier_exceeds_ten_times_median_of_at_least_five_orders(self, spark):
        amounts_by_customer = {
            1: [1, 2, 3, 4, 35, 35.01],
            2: [1, 1, 1, 99],
            3: [1, 1, 1, 10, 10.01],
        }
        purchases = [
            (customer_id, float(amount))
            for customer_id in amounts_by_customer
            for amount in amounts_by_customer[customer_id]
        ]
        rows = (
            make_event(n, customer_id=customer_id, amount=amount)
            for n, (customer_id, amount) in enumerate(purchases)
        )
        assert_table(
            anomalies.find_amount_outliers(make_feed(spark, *rows)),
            """order_id long, business_date date, customer_id long, amount double,
            median_amount double""",
            (5, april(10), 1, 35.01, 3.5),
            (14, april(10), 3, 10.01, 1.0),
        )


class TestCorrections:
    def test_reverted_date_change_reports_only_intermediate_date(self, spark):
        rows = [
            make_event(1, **date_fields(1)),
            make_event(1, **date_fields(4)),
            make_event(1, **date_fields(1, arriving=5)),
            make_event(2),
        ]
        assert_table(
            corrections.find_redated_events(make_feed(spark, *rows)),
            """event_id long, former_date date, final_date date, order_id long,
            corrected_at timestamp_ntz, days_moved int""",
            (1, april(4), april(1), 1, make_timestamp("12:00:00", day=5), -3),
        )

    def test_conflict_is_undecided_only_if_latest_variants_tie(self, spark):
        rows = [
            make_event(1),
            make_event(1),
            make_event(2),
            make_event(2, amount=None),
            make_event(3),
            make_event(3),
        ]
        rows += [
            make_event(
                3, status="cancelled", customer_id=2, **arrival_fields("12:00:01")
            )
        ]
        assert_table(
            corrections.find_resend_conflicts(make_feed(spark, *rows)),
            """event_id long, deliveries long, variants long, changed_columns string,
            undecided boolean""",
            (2, 2, 2, "amount", True),
            (3, 3, 2, "customer_id,status", False),
        )


class TestCustomers:
    def test_cohort_week_ends_on_sunday(self, spark):
        payments = [(1, 12), (1, 13), (2, 6), (2, 12), (3, 13)]
        rows = (
            make_event(n, customer_id=customer_id, **date_fields(day))
            for n, (customer_id, day) in enumerate(payments)
        )
        assert_table(
            customers.compute_cohort_retention(typed(make_feed(spark, *rows))),
            """cohort_week date, weeks_later int, active_customers long, cohort_size long,
            retention double""",
            (april(6), 0, 2, 2, 1.0),
            (april(6), 1, 1, 2, 0.5),
            (april(13), 0, 1, 1, 1.0),
        )

    def test_ranking_breaks_ties_by_lowest_customer_id(self, spark):
        rows = (
            make_event(n, customer_id=n, amount=amount)
            for n, amount in enumerate([25.0, 25.0, 50.0])
        )
        assert_table(
            customers.rank_top_customers_monthly(
                typed(make_feed(spark, *rows)), count=2
            ),
            """month_start date, place int, customer_id long, paid_amount double,
            revenue_share double""",
            (april(1), 1, 2, 50.0, 0.5),
            (april(1), 2, 0, 25.0, 0.25),
        )


class TestLateness:
    def test_lookback_boundary_is_inclusive(self, spark):
        feed = make_feed(spark, make_event(1, **date_fields(10, arriving=12)))
        assert_table(
            lateness.compute_lookback_tradeoff(
                feed, DateRange(april(1), april(30)), longest=2
            ),
            "lookback_days int, covered_rows long, too_late_rows long, rows_read long",
            (0, 0, 1, 2),
            (1, 0, 1, 4),
            (2, 1, 0, 5),
        )

    def test_restatement_includes_rows_ingested_before_midnight(self, spark):
        rows = [
            make_event(1, **arrival_fields("23:59:59")),
            make_event(2, amount=5.0, **arrival_fields("00:00:00", day=11)),
        ]
        feed = make_feed(
            spark,
            *rows,
            make_event(1, status="cancelled", **arrival_fields("08:00:00", day=12)),
        )
        assert_table(
            lateness.compute_revenue_restatements(
                feed, DateRange(april(10), april(10)), ages=(0, 1, 2)
            ),
            "business_date date, age_days int, paid_orders long, paid_amount double",
            (april(10), 0, 1, 10.0),
            (april(10), 1, 2, 15.0),
            (april(10), 2, 1, 5.0),
        )


class TestLifecycle:
    STEPS = (
        make_event(1, order_id=7, status="pending", **arrival_fields("08:00:00")),
        make_event(2, order_id=7, status="pending", **arrival_fields("09:00:00")),
        make_event(3, order_id=7, status="paid", **arrival_fields("00:00:00", day=14)),
    )

    def test_repeated_statuses_form_one_period(self, spark):
        paid_at = make_timestamp("00:00:00", day=14)
        assert_table(
            lifecycle.build_status_history(make_feed(spark, *self.STEPS)),
            """order_id long, version_no int, status string, valid_from timestamp_ntz,
            valid_to timestamp_ntz, event_count long""",
            (7, 1, "pending", make_timestamp("08:00:00"), paid_at, 2),
            (7, 2, "paid", paid_at, None, 1),
        )

    def test_pending_order_is_stale_after_three_days(self, spark):
        assert_table(
            lifecycle.compute_pending_backlog(
                make_feed(spark, *self.STEPS), DateRange(april(12), april(14))
            ),
            "as_of_date date, pending_orders long, pending_amount double, stale_orders long",
            (april(12), 1, 10.0, 0),
            (april(13), 1, 10.0, 1),
            (april(14), 0, 0.0, 0),
        )


class TestMonitoring:
    def test_outage_requires_gap_over_two_hours(self, spark):
        rows = [
            make_event(1, **arrival_fields("08:00:00")),
            make_event(2, **arrival_fields("10:00:00")),
            make_event(3, **arrival_fields("12:00:01")),
        ]
        other_channel = make_event(
            4, source_file="app-a.csv", **arrival_fields("11:00:00")
        )
        assert_table(
            monitoring.detect_outages(make_feed(spark, *rows, other_channel)),
            """channel string, silent_from timestamp_ntz, silent_until timestamp_ntz,
            silent_seconds long""",
            ("web", make_timestamp("10:00:00"), make_timestamp("12:00:01"), 7201),
        )

    def test_no_volume_alert_at_half_or_twice_baseline(self, spark):
        volumes = dict(enumerate([4] * 7 + [2, 8, 1, 9, 0, 4], start=1))
        rows = (
            make_event(1, **date_fields(day))
            for day in volumes
            for _ in range(volumes[day])
        )
        alerts = {10: "low", 11: "high", 12: "empty"}
        assert_table(
            monitoring.compute_volume_alerts(make_feed(spark, *rows)),
            "ingestion_date date, row_count long, baseline long, alert string",
            *(
                (april(n), volumes[n], 4 if n > 7 else None, alerts.get(n, "none"))
                for n in volumes
            ),
        )

    def test_run_picks_up_rows_ingested_by_start_time(self, spark):
        start = make_timestamp("12:00:00")
        end = make_timestamp("12:05:00")
        run_log = make_df(
            spark,
            RUN_LOG_SCHEMA,
            [(1, april(10), 2, "manual", 1, start, end, "success")],
        )
        rows = [
            make_event(1, **arrival_fields("11:55:00")),
            make_event(2, **arrival_fields("12:00:00")),
            make_event(3, **arrival_fields("12:00:01")),
        ]
        assert_table(
            monitoring.compute_pickup_delay(make_feed(spark, *rows), run_log),
            """ingestion_date date, row_count long, missed_rows long, avg_delay_seconds double,
            max_delay_seconds long""",
            (april(10), 3, 1, 450.0, 600),
        )


class TestQuality:
    def test_replay_requires_80_percent_overlap_and_two_shared_events(self, spark):
        files = {
            "a": [1, 2, 3, 4],
            "b": [1, 2, 3, 4, 5, 5],
            "c": [1, 2, 3],
            "x": [9],
            "y": [9],
        }
        rows = (make_event(n, source_file=name) for name in files for n in files[name])
        assert_table(
            quality.find_replayed_files(make_feed(spark, *rows)),
            """file_a string, file_b string, events_a long, events_b long, shared_events long,
            overlap double""",
            ("a", "b", 4, 5, 4, 0.8),
        )

    def test_row_is_late_when_lag_exceeds_lookback(self, spark):
        rows = [
            make_event(1, **date_fields(8, arriving=10)),
            make_event(1, **date_fields(8, arriving=11)),
            make_event(None),
        ]
        assert_table(
            quality.build_file_scorecard(make_feed(spark, *rows)),
            """source_file string, row_count long, event_count long, late_rows long,
            incomplete_rows long, resent_rows long, first_ingested_at timestamp_ntz,
            last_ingested_at timestamp_ntz""",
            (
                "web-a.csv",
                3,
                1,
                1,
                1,
                1,
                make_timestamp("12:00:00"),
                make_timestamp("12:00:00", day=11),
            ),
        )


class TestSales:
    def test_rolling_window_excludes_payment_on_eighth_day(self, spark):
        detail = typed(
            make_feed(
                spark,
                make_event(1, **date_fields(1)),
                make_event(2, amount=0.005, **date_fields(7)),
            )
        )
        assert_table(
            sales.compute_rolling_summary(detail, DateRange(april(7), april(8))),
            "end_date date, orders_count long, customers_count long, total_amount double",
            (april(7), 2, 1, 10.01),
            (april(8), 1, 1, 0.01),
        )

    def test_order_spanning_two_months_counts_once_in_weekly_rollup(self, spark):
        rows = [
            make_event(1, business_date="2026-03-31"),
            make_event(2, order_id=1, **date_fields(1)),
        ]
        periods = [("month", date(2026, 3, 1), 10.0), ("month", april(1), 10.0)]
        periods += [("week", date(2026, 3, 30), 20.0), ("all", None, 20.0)]
        assert_table(
            sales.compute_period_rollup(typed(make_feed(spark, *rows))),
            """grain string, period_start date, status string, orders_count long,
            customers_count long, total_amount double""",
            *(
                (*key, status, 1, 1, total)
                for *key, total in periods
                for status in ("paid", None)
            ),
        )


class TestValidation:
    ROWS = (
        make_event(1),
        make_event(1),
        make_event(2, order_id=1, amount=40.0, **date_fields(11)),
        make_event(3, amount=None),
    )

    def test_report_includes_standard_checks(self, spark):
        assert_table(
            validation.build_validation_report(typed(make_feed(spark, *self.ROWS))),
            """check_name string, item string, row_count long, total_amount double,
            avg_amount double, min_date date, max_date date""",
            ("total", None, 4, None, None, None, None),
            ("date_range", None, None, None, None, april(10), april(11)),
            ("by_date", "2026-04-10", 3, None, None, None, None),
            ("by_date", "2026-04-11", 1, None, None, None, None),
            ("by_status", "paid", 4, None, None, None, None),
            ("amount_by_date", "2026-04-10", None, 20.0, 10.0, None, None),
            ("amount_by_date", "2026-04-11", None, 40.0, 40.0, None, None),
            ("duplicate_order", "1", 3, None, None, None, None),
        )

    def test_audit_reports_more_rows_than_keys_for_duplicates(self, spark):
        audit = validation.build_audit_report(typed(make_feed(spark, *self.ROWS)))
        assert_table(
            audit.filter("row_count > 0 OR place IN (1, 4)"),
            """check_name string, item string, business_date date, status string, place int,
            row_count long, order_id long, amount double""",
            ("by_date_status", None, april(10), "paid", None, 3, None, None),
            ("by_date_status", None, april(11), "paid", None, 1, None, None),
            ("distinct", "rows", None, None, None, 4, None, None),
            ("distinct", "keys", None, None, None, 3, None, None),
            ("distinct", "orders", None, None, None, 2, None, None),
            ("nulls", "amount", None, None, None, 1, None, None),
            ("top", None, april(11), None, 1, None, 1, 40.0),
            ("top", None, april(10), None, 4, None, 3, None),
        )
