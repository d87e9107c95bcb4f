import itertools
import json
import random
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_records, collect_records
from tests.made_up import make_dataframe, order
from tillhouse.errors import DataError, MissingColumnsError, MissingSourcesError
from tillhouse.operators.columns import (
    INGESTED_AT,
    REJECTED,
    deduplicate_rows,
    add_audit_timestamp,
)
from tillhouse.operators.keys import sum_per_key
from tillhouse.session import overridden
from tillhouse.sources import catalog, filesystem, parquet, run_state, workspace
from tillhouse.sources.csv_files import CsvDelivery, read_csv, write_csv
from tillhouse.sources.schemas import ORDERS, REVIEWS
from tillhouse.sources.versions import MicroBatchTable, VersionedTable

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture(params=["128m", "100"], ids=["whole_files", "split_files"])
def split_size(spark, request):
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def load(spark, directory, table, text):
    (directory / f"{table}.csv").write_text(text, encoding="utf-8", newline="")
    return CsvDelivery(str(directory)).load(spark, [table])[table]


@pytest.mark.parametrize(
    "breaks", ["", "\r", "\r\n"], ids=["no_breaks", "bare_returns", "all_breaks"]
)
def test_csv_round_trip_preserves_values(spark, tmp_path, breaks, split_size):
    # Synthetic review comments: every short combination of characters that CSV treats specially.
    alphabet = 'a ,"\\#\t\N{GRINNING FACE}' + breaks
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [
        {
            "review_id": text,
            "review_comment_message": text,
            "review_answer_timestamp": "2024-02-29 23:59:59.999999",
        }
        for text in [*texts, "null", None]
    ]
    reviews_df = make_dataframe(spark, REVIEWS, rows)
    source = CsvDelivery(str(tmp_path))
    write_csv(reviews_df, source.path("reviews"))
    loaded_df = source.load(spark, ["reviews"])["reviews"]
    assert_same_records(
        collect_records(loaded_df),
        collect_records(reviews_df.withColumn(REJECTED, F.lit(""))),
    )


@pytest.mark.parametrize("note", ["plain", '"two\r\nlines"'])
def test_load_normalizes_column_names_and_casts_to_schema(
    spark, tmp_path, note, split_size
):
    # A synthetic export with a malformed installment count and a truncated record.
    text = (
        f"{BYTE_ORDER_MARK}Payment_Value, Order_ID ,payment_type,PAYMENT_SEQUENTIAL,"
        f"payment_installments,Shop.Note\r\n12.50,00123,wallet,1,many,{note}\r\n3,007\r\n"
    )
    first, truncated = collect_records(
        load(spark, tmp_path, "payments", text).orderBy("order_id")
    )
    assert list(first.items())[:5] == [
        ("order_id", "00123"),
        ("payment_sequential", 1),
        ("payment_type", "wallet"),
        ("payment_installments", None),
        ("payment_value", Decimal("12.50")),
    ]
    assert first["shop.note"] == note.strip('"')
    assert (truncated["order_id"], truncated["payment_type"]) == ("007", None)


def test_invalid_timestamps_and_missing_optional_columns_are_null(spark, tmp_path):
    text = "order_id,customer_id,order_status,order_purchase_timestamp\na,c,s,bad\nb,c,s,2024-01-02\n"
    rows = collect_records(load(spark, tmp_path, "shop_orders", text))
    assert [row["order_purchase_timestamp"] for row in rows] == [
        None,
        datetime(2024, 1, 2),
    ]
    assert [row["order_approved_at"] for row in rows] == [None, None]


def test_infers_types_for_undeclared_columns(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,staff,Net.Share,since,note\n007,3,1,2024-01-02,1\n8,,0.5,,a\n"
    )
    df = CsvDelivery(str(tmp_path), infer_types=True).load(spark, ["sellers"])[
        "sellers"
    ]
    assert list(collect_records(df)[0].values()) == [
        "007",
        None,
        None,
        3,
        1.0,
        datetime(2024, 1, 2),
        "1",
        "",
    ]


def test_rejects_headers_with_missing_or_duplicate_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError) as exc_info:
        load(spark, tmp_path, "reviews", "review_id\nr\n")
    assert exc_info.value.columns == ["order_id", "review_score"]
    with pytest.raises(DataError, match="clash.*seller_id"):
        load(spark, tmp_path, "sellers", "seller_id, seller_id\na,b\n")


def test_missing_sources_error_lists_all_paths(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("seller_id\n")
    source = CsvDelivery(str(tmp_path), file_names={"sellers": "shops.csv"})
    with pytest.raises(MissingSourcesError) as exc_info:
        source.load(spark, ["sellers", "reviews", "payments"])
    assert exc_info.value.paths == [
        f"{tmp_path}/payments.csv",
        f"{tmp_path}/reviews.csv",
    ]


def test_large_csv_is_read_in_parallel_with_type_inference(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("n,price,note\n" + '1,2.5,"a, b"\n' * 5_000)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, str(path), infer_types=True)
        assert df.select(F.spark_partition_id()).distinct().count() > 3
    assert df.dtypes == [("n", "int"), ("price", "double"), ("note", "string")]


def test_multiline_value_can_span_input_splits(spark, tmp_path, split_size):
    # A synthetic comment whose lines look like separate CSV records.
    comment = "\n".join(f"{n},not a record" for n in range(100)) + "\n\n"
    (tmp_path / "long.csv").write_text(
        f'id,text\n1,"{comment}"\n\n2,plain\n3,"{comment}"'
    )
    assert dict(read_csv(spark, str(tmp_path)).collect()) == {
        "1": comment,
        "2": "plain",
        "3": comment,
    }


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path, split_size):
    (tmp_path / "nails.csv").write_text("id,text" + '\n1,nail 5"\n2,"two\nlines"' * 20)
    assert sorted(read_csv(spark, str(tmp_path)).collect()) == (
        [("1", 'nail 5"')] * 20 + [("2", "two\nlines")] * 20
    )


PLAIN_RECORDS = [(str(n), "a", "b") for n in range(1, 200)]


def with_plain_records(prefix, line_end="\n"):
    return (
        prefix
        + "".join(line_end + ",".join(record) for record in PLAIN_RECORDS)
        + line_end
    )


@pytest.mark.parametrize(
    ("start", "line_end", "first"),
    [
        ('id,x,y\n0,"two\nlines",5" nail', "\n", ("0", "two\nlines", '5" nail')),
        ('id,x,y\n0,5" nail,"two\n"', "\n", ("0", '5" nail', "two\n")),
        ('\nid,x,y\n0,"\n",""","', "\n", ("0", "\n", '",')),
        (
            'id,x,y\r\n0,"two\r\nlines","one\nmore"',
            "\r\n",
            ("0", "two\r\nlines", "one\nmore"),
        ),
    ],
    ids=["inch_mark_last", "inch_mark_first", "blank_first_line", "crlf"],
)
def test_parsed_rows_are_independent_of_split_size(
    spark, tmp_path, split_size, start, line_end, first
):
    (tmp_path / "export.csv").write_text(
        with_plain_records(start, line_end), newline=""
    )
    assert read_csv(spark, str(tmp_path)).collect() == [first, *PLAIN_RECORDS]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_mixed_quoted_and_unquoted_fields(spark, tmp_path, line_end):
    rng, expected = random.Random(0), []

    def make_random_field() -> tuple[str, str]:
        """Return a random value and its CSV encoding."""
        if rng.random() < 0.4:
            return (
                unquoted := "a" + "".join(rng.choices('a "', k=rng.randrange(4)))
            ), unquoted
        value = "".join(
            rng.choices(["a", ",", '"', "\n", line_end], k=rng.randrange(5))
        )
        return value, '"' + value.replace('"', '""') + '"'

    for file_index in range(40):
        rows = [
            [make_random_field() for _ in range(3)] for _ in range(rng.randrange(12))
        ]
        lines = ["x,y,z", *(",".join(encoded for _, encoded in row) for row in rows)]
        (tmp_path / f"{file_index}.csv").write_text(
            line_end.join(lines) + line_end * (file_index % 2), newline=""
        )
        expected += [tuple(value for value, _ in row) for row in rows]
    assert sorted(read_csv(spark, str(tmp_path)).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "record", ['0,"open,b', '0,5" nail,"', '0,"a\nb","open ""twice""']
)
def test_unclosed_quote_error_includes_file_name(spark, tmp_path, split_size, record):
    # Synthetic exports: one valid and one malformed.
    (tmp_path / "sound.csv").write_text(with_plain_records('id,x,y\n0,"two\nlines",b'))
    (tmp_path / "torn.csv").write_text(with_plain_records(f"id,x,y\n{record}"))
    with pytest.raises(DataError, match="torn.csv is never closed"):
        read_csv(spark, str(tmp_path))


def test_detects_unclosed_quote_followed_by_quoted_field(spark, tmp_path):
    (tmp_path / "torn.csv").write_text(
        with_plain_records('id,x,y\n0,"open,b') + '200,"quoted",b\n'
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="torn.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_rejects_files_with_mismatched_headers(spark, tmp_path, split_size):
    for name, header in {"a.csv": "id,text", "b.csv": "text,id"}.items():
        (tmp_path / name).write_text(header + '\n1,"two\nlines"' * 20)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="same header|FAILED_READ_FILE"
    ):
        read_csv(spark, str(tmp_path)).collect()


def months(spark, *rows):
    return spark.createDataFrame(list(rows), "month int, amount int")


def test_partition_overwrite_and_full_table_overwrite(spark, tmp_path):
    path = str(tmp_path / "table")
    parquet.overwrite_table(
        months(spark, (1, 10), (2, 20), (None, 30)), path, ["month"]
    )
    stored_df = parquet.overwrite_partitions(months(spark, (1, 11)), path, ["month"])
    assert dict(stored_df.collect()) == {1: 11, 2: 20, None: 30}
    assert dict(
        parquet.overwrite_table(months(spark, (1, 12)), path, ["month"]).collect()
    ) == {1: 12}


def test_truncate_partitions_removes_directories(spark, tmp_path):
    parquet.overwrite_table(
        months(spark, (1, 10), (11, 20), (None, 30)), str(tmp_path / "t"), ["month"]
    )
    parquet.truncate_partitions(
        spark, str(tmp_path / "t"), ["month"], [[1], [None], [7]]
    )
    assert [partition_dir.name for partition_dir in tmp_path.glob("t/month=*")] == [
        "month=11"
    ]


def test_empty_bucketed_table_preserves_schema(spark, tmp_path):
    parquet.replace_bucketed(months(spark), str(tmp_path / "t"), "month", 4)
    assert spark.read.parquet(str(tmp_path / "t")).columns == ["month", "amount"]


def test_reregistering_table_refreshes_partitions(spark, tmp_path):
    path = str(tmp_path / "shop's table")
    catalog.create_database(spark, "registered", str(tmp_path / "catalog"))
    for rows in ([(1, 10), (None, 30)], [(2, 20)]):
        schema = parquet.overwrite_table(months(spark, *rows), path, ["month"]).schema
        catalog.register_table(spark, "registered", "sales", path, schema, ["month"])
        assert dict(
            spark.sql("SELECT month, amount FROM registered.sales").collect()
        ) == dict(rows)


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    catalog.create_database(spark, "owned", str(tmp_path / "catalog"))
    df = months(spark, (1, 10))
    df.write.saveAsTable("owned.sales")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, "owned", "sales", str(tmp_path / "other"), df.schema
        )
    assert spark.table("owned.sales").count() == 1


def test_record_success_overwrites_state_with_sorted_partitions(spark, tmp_path):
    path = tmp_path / "state" / "last.json"
    assert run_state.read_processed_partitions(spark, str(path)).collect() == []
    run_state.record_success(
        make_dataframe(spark, ORDERS, [order("old", "2020-01-01")]), str(path)
    )
    timestamps = ["2024-11-30 23:59:59", "2023-02-01", None, "2024-11-01"]
    run_state.record_success(
        make_dataframe(spark, ORDERS, [order("a", ts) for ts in timestamps]), str(path)
    )
    state = json.loads(path.read_text())
    assert state["processed_partitions"] == ["2023-02", "2024-11"]
    assert datetime.fromisoformat(state["last_successful_run"]).tzinfo is not None
    assert run_state.read_processed_partitions(spark, str(path)).count() == 2


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.write(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull())
        )
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert (table.versions(), table.read().count(), table.read(before=1).count()) == (
        [0, 1],
        5,
        3,
    )


def test_compaction_and_replays_do_not_change_keyed_table(spark, tmp_path):
    table = MicroBatchTable(
        spark, str(tmp_path), lambda df: sum_per_key(df, ["month"]), 2
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.write(months(spark, (1, 1), (None, batch_id)), batch_id)
    assert dict(table.read().collect()) == {1: 5, None: 10}
    assert dict(table.read(before=3).collect()) == {1: 3, None: 3}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_interrupted_write_text_preserves_existing_file(spark, tmp_path, monkeypatch):
    path = tmp_path / "state.json"
    original_resolve = filesystem._resolve
    filesystem.write_text(spark, str(path), "earlier")

    def resolve_failing_fs(spark, path):
        real_fs, hadoop_path = original_resolve(spark, path)

        def create(*args):
            stream = real_fs.create(*args)

            def write_partial_then_fail(content):
                stream.write(content[:2])
                raise OSError("stopped")

            return SimpleNamespace(write=write_partial_then_fail, close=stream.close)

        return (
            SimpleNamespace(create=create, makeQualified=real_fs.makeQualified),
            hadoop_path,
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "_resolve", resolve_failing_fs)
        filesystem.write_text(spark, str(path), "later")
    assert path.read_text() == "earlier"
    filesystem.write_text(spark, str(path), "later")
    assert spark.read.text(str(path)).collect() == [("later",)]


def test_deduplication_keeps_earliest_ingestion_timestamp(spark):
    df = months(spark, (1, 10), (1, 11))
    loads = [
        add_audit_timestamp(df, INGESTED_AT, datetime(2025, 1, day, 12))
        for day in (2, 1)
    ]
    deduplicated_rows = deduplicate_rows(loads[0].union(loads[1])).collect()
    assert sorted((row.amount, row[INGESTED_AT].day) for row in deduplicated_rows) == [
        (10, 1),
        (11, 1),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        workspace.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
