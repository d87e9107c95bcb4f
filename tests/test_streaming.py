"""Streaming job tests covering duplicate, late and out-of-order data, and replay of uncommitted batches."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    make_arrow_table,
    utc_timestamp,
    make_order_change,
    make_dataframe,
    order,
)
from tillhouse.sources.schemas import (
    CUSTOMERS,
    EXPOSURES,
    LANDED_FILES,
    ORDER_CHANGES,
    ORDER_ITEMS,
    PAYMENTS,
)
from tillhouse.streaming.job import read_parquet_stream
from tillhouse.streaming.landing import FileIngest
from tillhouse.streaming.monitors import ExperimentMonitor, QualityMonitor
from tillhouse.streaming.orders import DailyKpis, OrderUpsert, OverdueOrders
from tillhouse.streaming.sellers import SellerTotals


class StreamHarness:
    """Writes input files to a source directory and restarts a streaming job for each one."""

    def __init__(self, spark, base_dir, spec, job_type, **options):
        self.spark = spark
        self.spec = spec
        self.files = base_dir / "feed"
        self.job = lambda: job_type(spark, str(base_dir / "job"), **options)
        self.files.mkdir()

    def deliver(self, *rows, stop_once=False):
        """Process `rows` as one micro-batch and return the job's result.

        With `stop_once`, the batch fails after its writes but before Spark commits it, and is then replayed.
        """
        file_name = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.spec, rows), self.files / file_name)
        stream_df = read_parquet_stream(self.spark, str(self.files), self.spec)
        if stop_once:
            failing_job = self.job()

            def apply_then_fail(batch_df, batch_id):
                self.job().apply_batch(batch_df, batch_id)
                raise OSError("stopped")

            failing_job.apply_batch = apply_then_fail
            with pytest.raises(StreamingQueryException, match="stopped"):
                failing_job.catch_up(stream_df)
        self.job().catch_up(stream_df)
        return self.job().result()

    def shuffled_rows(self, rows):
        """Run a micro-batch and return the number of records shuffled to the stateful operator."""
        pq.write_table(make_arrow_table(self.spec, rows), self.files / "flood.parquet")
        query = self.job().start(
            read_parquet_stream(self.spark, str(self.files), self.spec)
        )
        query.awaitTermination()
        plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
        while plan_node.nodeName() != "Exchange":
            plan_node = plan_node.children().head()
        return plan_node.metrics().apply("shuffleRecordsWritten").value()


def collect_row_set(df):
    rows = df.collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_stale_change_does_not_restore_deleted_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ORDER_CHANGES, OrderUpsert)
    deletes = [
        make_order_change(5, {"order_id": "a"}, "delete"),
        make_order_change(6, {"order_id": "b"}, "delete"),
    ]
    harness.deliver(*deletes)
    orders_df = harness.deliver(
        make_order_change(4, order("a")),
        make_order_change(7, order("b")),
        *deletes,
        stop_once=True,
    )
    states_df = orders_df.select(
        "order_id", "order_status", "last_change_id", "deleted"
    )
    assert collect_row_set(states_df) == {
        ("a", None, 5, True),
        ("b", "delivered", 7, False),
    }


def test_daily_kpis_apply_corrections_and_quarantine_late_changes(spark, tmp_path):
    payments = [{"order_id": order_id, "payment_value": 10} for order_id in "aabc"]
    harness = StreamHarness(
        spark,
        tmp_path,
        ORDER_CHANGES,
        DailyKpis,
        payments=make_dataframe(spark, PAYMENTS, payments),
    )
    first_batch = [
        make_order_change(10 + n, order(order_id, f"2024-01-0{1 + n}"))
        for n, order_id in enumerate("abc")
    ]
    assert harness.deliver(*first_batch).count() == 3

    daily_df = harness.deliver(
        *first_batch,
        make_order_change(20, order("a", "2024-01-03")),
        make_order_change(21, order("b", order_status="canceled")),
        make_order_change(1, {"order_id": "c"}, "delete"),
        make_order_change(
            22, {"order_id": "c"}, "delete", arrived_at="2025-01-02 00:22:01"
        ),
        make_order_change(23, order("d", None), arrived_at="2025-01-02 00:23:00"),
        stop_once=True,
    )
    totals_df = daily_df.select("order_date", "orders", "revenue")
    assert collect_row_set(totals_df) == {(date(2024, 1, 3), 2, 20), (None, 1, 0)}
    assert collect_row_set(harness.job().late_changes.read().select("change_id")) == {
        (22,)
    }


def test_orders_become_overdue_as_event_time_advances(spark, tmp_path):
    def make_shipped(order_id, estimated_delivery):
        return order(
            order_id,
            order_status="shipped",
            order_estimated_delivery_date=estimated_delivery,
        )

    harness = StreamHarness(spark, tmp_path, ORDER_CHANGES, OverdueOrders)
    overdue_df = harness.deliver(
        make_order_change(2, make_shipped("a", "2024-12-30")),
        make_order_change(3, make_shipped("b", "2025-01-04")),
    )
    assert collect_row_set(overdue_df.select("order_id", "days_overdue")) == {("a", 2)}
    harness.deliver(
        make_order_change(4, order("a"), changed_at="2025-01-09"), stop_once=True
    )
    overdue_df = harness.deliver(make_order_change(1, make_shipped("a", "2024-12-01")))
    assert collect_row_set(overdue_df.select("order_id", "days_overdue")) == {("b", 5)}


def test_each_violation_is_counted_and_quarantined_once(spark, tmp_path):
    duplicate_customers = [
        {"customer_id": "c-a", "customer_unique_id": unique_id}
        for unique_id in ("u", "v")
    ]
    customers_df = make_dataframe(
        spark, CUSTOMERS, [*duplicate_customers, {"customer_id": "c-b"}]
    )
    harness = StreamHarness(
        spark, tmp_path, ORDER_CHANGES, QualityMonitor, customers=customers_df
    )
    valid = make_order_change(1, order("a"))
    invalid = make_order_change(2, order("b", None, order_status=None))
    assert collect_row_set(harness.deliver(valid)) == {
        (date(2025, 1, 1), 1, 0, 0, 0, "PASS")
    }
    daily_df = harness.deliver(
        valid,
        invalid,
        invalid,
        make_order_change(3, {"order_id": "a"}, "delete"),
        stop_once=True,
    )
    assert collect_row_set(daily_df) == {(date(2025, 1, 1), 2, 1, 1, 1, "FAIL")}
    quarantined_df = harness.job().quarantine.read().select("change_id", "reasons")
    assert collect_row_set(quarantined_df) == {
        (2, "missing_customer,bad_status,missing_purchase_time")
    }
    late_change = make_order_change(4, order("a"), arrived_at="2024-12-14")
    assert (date(2024, 12, 14), 1, 0, 0, 0, "PASS") in collect_row_set(
        harness.deliver(late_change, valid)
    )


def test_flags_sample_ratio_mismatch_as_exposures_arrive(spark, tmp_path):
    def make_exposure(log_id, variant, hours_late=0):
        exposed_at = utc_timestamp("2024-05-01 23:00")
        timestamps = {
            "exposed_at": exposed_at,
            "logged_at": exposed_at + timedelta(hours=hours_late),
        }
        identifiers = {
            "experiment_name": "shade",
            "exposure_id": "retried",
            "variant": variant,
        }
        return {"log_id": log_id, "converted": log_id, **identifiers, **timestamps}

    harness = StreamHarness(spark, tmp_path, EXPOSURES, ExperimentMonitor)
    group_key = ("shade", date(2024, 5, 1))
    first_batch = [
        make_exposure(1, "control", 24),
        make_exposure(2, "control", 25),
        make_exposure(3, "Control"),
    ]
    assert collect_row_set(harness.deliver(*first_batch)) == {
        (*group_key, 1, 0, 1, 0, 1, False)
    }
    treatment_rows = [make_exposure(log_id, "treatment") for log_id in range(10, 30)]
    assert collect_row_set(
        harness.deliver(*first_batch, *treatment_rows, stop_once=True)
    ) == {(*group_key, 1, 20, 1, 0, 1, True)}


def test_seller_totals_count_an_order_once_across_batches(spark, tmp_path):
    item = {"order_id": "a", "seller_id": "s", "price": 10}
    sparse_item = {"order_id": "a"}
    harness = StreamHarness(spark, tmp_path, ORDER_ITEMS, SellerTotals)
    harness.deliver(item, sparse_item)
    totals_df = harness.deliver(
        item,
        sparse_item,
        item | {"price": 11},
        item | {"order_id": "b"},
        stop_once=True,
    )
    assert collect_row_set(totals_df) == {
        ("s", 3, 2, 31, None),
        (None, 1, 1, None, None),
    }


def test_each_landed_file_is_ingested_once(spark, tmp_path):
    def make_file(file_id, source, text='Seller_ID\n"two\nlines"\n\ns\n'):
        return {
            "file_id": file_id,
            "source_name": source,
            "landed_at": "2024-05-01",
            "csv_text": text,
        }

    harness = StreamHarness(spark, tmp_path, LANDED_FILES, FileIngest)
    harness.deliver(
        make_file(1, "sellers"),
        make_file(2, "stray"),
        make_file(3, "payments", "order_id\n"),
    )
    counts_df = harness.deliver(make_file(4, "sellers"), stop_once=True)
    assert collect_row_set(counts_df) == {("sellers", date(2024, 5, 1), 2, 4)}
    bronze_df = harness.job().bronze["sellers"].read().select("file_id", "seller_id")
    assert collect_row_set(bronze_df) == {
        (1, "two\nlines"),
        (1, "s"),
        (4, "two\nlines"),
        (4, "s"),
    }


def test_previous_state_lookup_skips_unrelated_batches(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        ORDER_CHANGES,
        DailyKpis,
        payments=make_dataframe(spark, PAYMENTS, []),
    )
    harness.deliver(make_order_change(1, order("old", "2024-01-01")))
    for state_file in tmp_path.glob("job/order_states/*/*.parquet"):
        state_file.write_text("made unreadable for this test")
    harness.deliver(make_order_change(2, order("new", "2024-01-02")))
    daily_df = harness.deliver(make_order_change(3, order("new", "2024-01-01")))
    assert collect_row_set(daily_df.select("order_date", "orders")) == {
        (date(2024, 1, 1), 2)
    }


@pytest.mark.parametrize(
    ("job_type", "spec", "row", "figure"),
    [
        (DailyKpis, PAYMENTS, {"order_id": "b", "payment_value": 1}, "revenue"),
        (
            QualityMonitor,
            CUSTOMERS,
            {"customer_id": "c-b", "customer_unique_id": "u"},
            "missing_customers",
        ),
    ],
)
def test_static_table_is_read_once(spark, tmp_path, job_type, spec, row, figure):
    static_path = tmp_path / "static.parquet"
    harness = StreamHarness(spark, tmp_path, ORDER_CHANGES, job_type)
    pq.write_table(make_arrow_table(spec, [row]), static_path)
    job = job_type(spark, str(tmp_path / "job"), spark.read.parquet(str(static_path)))
    harness.job = lambda: job
    harness.deliver(make_order_change(1, order("a")))
    static_path.write_text("made unreadable for this test")
    assert harness.deliver(make_order_change(2, order("b"))).first()[figure] == 1


@pytest.mark.parametrize(
    ("job_type", "spec", "row", "static"),
    [
        (SellerTotals, ORDER_ITEMS, {"order_id": "a", "seller_id": "s"}, {}),
        (
            QualityMonitor,
            ORDER_CHANGES,
            make_order_change(1, order("a")),
            {"customers": CUSTOMERS},
        ),
        (
            DailyKpis,
            ORDER_CHANGES,
            make_order_change(1, order("a")),
            {"payments": PAYMENTS},
        ),
        (
            ExperimentMonitor,
            EXPOSURES,
            {"log_id": 1, "exposure_id": "e", "variant": "control"},
            {},
        ),
    ],
)
def test_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, job_type, spec, row, static
):
    harness = StreamHarness(
        spark,
        tmp_path,
        spec,
        job_type,
        **{name: make_dataframe(spark, static[name], []) for name in static},
    )
    assert 1 <= harness.shuffled_rows([row] * 30_000) <= 2


def test_seller_order_pair_is_shuffled_once_for_many_items(spark, tmp_path):
    items = [
        {"order_id": "a", "seller_id": "s", "order_item_id": item_id}
        for item_id in range(30_000)
    ]
    assert (
        StreamHarness(spark, tmp_path, ORDER_ITEMS, SellerTotals).shuffled_rows(items)
        == len(items) + 1
    )
