"""Round trips through files: the rows read back equal the rows computed or stored."""

import os
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.cloudpickle import dumps
from pyspark.sql import functions as F

from ordersmith.plans import file_jobs as fj
from ordersmith.sinks.files import AvroUnavailable, avro_blocks, read_avro, write_avro, write_csv
from ordersmith.sources.catalog import read_table
from tests.oracle import assert_same_rows


def test_revenue_per_order_tsv(spark, tables):
    assert_same_rows(fj.revenue_per_order_tsv(spark, tables), tables, fj.REVENUE_PER_ORDER_SQL)


def test_tsv_text_and_snappy_copy(spark, tables):
    folder = tempfile.mkdtemp(prefix="tsv-") + "/out"
    saved = fj.save_revenue_text(spark, read_table(spark, tables, "order_lines"), folder)
    plain = sorted(r.value for r in spark.read.text(saved.plain).collect())
    assert sorted(r.value for r in spark.read.text(saved.compressed).collect()) == plain
    assert any(name.endswith(".snappy") for name in os.listdir(saved.compressed))
    for line in plain:
        oid, rev = line.split("\t")
        assert oid.isdigit()
        assert rev == "" or (len(rev.split(".")[1]) == 2 and "E" not in rev)


def test_revenue_per_order_json(spark, tables):
    assert_same_rows(fj.revenue_per_order_json(spark, tables), tables, fj.REVENUE_PER_ORDER_SQL)


def test_orders_csv_roundtrip_three_reads(spark, tables):
    orders = read_table(spark, tables, "retail_orders")
    reads = fj.csv_round_trip(spark, orders, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert_same_rows(reads.declared, tables, fj.ORDERS_AS_STORED_SQL)
    assert reads.positional.columns == fj.ORDER_FIELDS
    assert all(t == "string" for _, t in reads.positional.dtypes)
    inferred = dict(reads.inferred.dtypes)
    assert inferred["order_id"] in ("int", "bigint")
    assert reads.inferred.count() == orders.count()


def test_csv_keeps_null_empty_spaces_quotes(spark):
    # Made-up rows for the test: an empty status, outer spaces, a quote, a comma and Unicode.
    rows = [(1, "", 7, None), (2, "  a, \"b\"  ", None, " Łódź ")]
    df = spark.createDataFrame(rows, "order_id bigint, order_date string, order_customer_id bigint, order_status string")
    reads = fj.csv_round_trip(spark, df, tempfile.mkdtemp(prefix="csv-") + "/out")
    assert sorted(tuple(r) for r in reads.declared.collect()) == sorted(rows)


def test_book_rankings_parquet(spark, tables):
    assert_same_rows(fj.book_rankings_parquet(spark, tables), tables, fj.BOOK_RANKINGS_SQL)


def test_orders_partitioned_by_month(spark, tables):
    df = fj.orders_partitioned_by_month(spark, tables)
    assert_same_rows(df, tables, fj.ORDERS_BY_MONTH_SQL)


def test_month_overwrite_keeps_other_months(spark, tables):
    target = tempfile.mkdtemp(prefix="months-") + "/t"
    fj.orders_partitioned_by_month(spark, tables, target)
    before = spark.read.parquet(target).groupBy("order_month").count().collect()
    orders = read_table(spark, tables, "retail_orders").where(F.col("order_date").startswith("2014-01"))
    one_month = orders.limit(3).withColumn("order_month", F.substring("order_date", 1, 7))
    from ordersmith.sinks.files import write_month_partitions

    write_month_partitions(one_month, target, "order_month")
    after = {r.order_month: r["count"] for r in spark.read.parquet(target).groupBy("order_month").count().collect()}
    for r in before:
        expected = 3 if r.order_month == "2014-01" else r["count"]
        assert after[r.order_month] == expected


def test_price_labels_from_headed_csv(spark):
    # Made-up catalog for the test: a comma and quotes in a name, bad prices, a tie.
    df = spark.createDataFrame(
        [(1, 'Lamp, "big"', "1299.5"), (2, "Desk", "N/A"), (3, "Sofa", ""), (4, "Bed", "1000"),
         (5, "Rug", "1000.01"), (6, "Tub", "2000.00")],
        "product_id bigint, product_name string, product_price string",
    )
    path = tempfile.mkdtemp(prefix="cat-") + "/c"
    write_csv(df, path, header=True)
    out = [r.mix for r in fj.product_price_labels_orc(spark, path).collect()]
    assert out == ["Rug|1000.01", 'Lamp, "big"|1299.50', "Tub|2000.00"]


def test_avro_keeps_every_value(spark):
    # Made-up rows for the test: extreme numbers, quotes, line breaks, Unicode, empty text and nulls.
    rows = [
        (2**63 - 1, -(2**31), "a\n\"b\"\r\\", True, 0.1, 1.5),
        (-(2**63), 2**31 - 1, " \u0141\u00f3d\u017a \U0001f600\u2028\x00", False, -1e300, -0.25),
        (-65, 64, "", None, float("inf"), None),
        (None,) * 6,
    ]
    schema = "a bigint, b int, c string, d boolean, e double, f float"
    for frame, expected in ((spark.createDataFrame(rows * 50, schema), rows * 50), (spark.range(0).selectExpr("id as a"), [])):
        path = tempfile.mkdtemp(prefix="avro-") + "/out"
        write_avro(spark, frame, path)
        kinds = ", ".join(f"{name} {kind}" for name, kind in frame.dtypes)
        assert Counter(tuple(r) for r in read_avro(spark, path, kinds).collect()) == Counter(expected)


def test_avro_is_written_on_executors_without_this_package():
    worker = (
        "import pickle, sys, pyarrow as pa\n"
        "blocks = pickle.load(sys.stdin.buffer)\n"
        "rows = pa.RecordBatch.from_pydict({'id': [1, None], 'name': ['a', '']})\n"
        "header, block = [b.column(0)[0].as_py() for b in blocks(iter([rows]))]\n"
        "print(block.hex(' '))\n"
        "try:\n"
        "    import ordersmith\n"
        "except ModuleNotFoundError:\n"
        "    print('alone')\n"
    )
    sent = dumps(avro_blocks([("id", "bigint"), ("name", "string")]))
    # -I leaves out the current folder and PYTHONPATH, where the package would be found.
    done = subprocess.run([sys.executable, "-I", "-c", worker], input=sent, capture_output=True, timeout=60)
    # Two rows in 8 bytes: 1 and "a", then a null and an empty text.
    assert done.stdout.decode().splitlines() == ["04 10 02 02 02 02 61 00 02 00", "alone"], done.stderr.decode()


def test_avro_files_stay_whole_if_the_session_limits_rows_per_file(spark):
    path = tempfile.mkdtemp(prefix="avro-") + "/out"
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    try:
        write_avro(spark, spark.range(50), path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.id for r in read_avro(spark, path, "id bigint").collect()) == list(range(50))


def test_avro_names_the_columns_it_cannot_write(spark):
    frame = spark.sql("SELECT 1L AS id, date'2014-01-01' AS day")
    with pytest.raises(AvroUnavailable, match="day date.*spark-avro"):
        write_avro(spark, frame, tempfile.mkdtemp(prefix="avro-") + "/out")


def test_avro_export(spark, tables):
    assert_same_rows(fj.orders_avro_export(spark, tables), tables, fj.ORDERS_AS_STORED_SQL)


def test_avro_export_or_clear_error(spark, tables):
    try:
        df = fj.orders_avro_export(spark, tables)
    except AvroUnavailable as err:
        assert "spark-avro" in str(err)
        return
    assert_same_rows(df, tables, fj.ORDERS_AS_STORED_SQL)
