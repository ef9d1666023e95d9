"""File writers.  Each writes a new directory (never an existing one unless asked to) and
returns nothing; callers read the directory back with ``ordersmith.sources.files``."""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ordersmith.workspace import unique_name

#: What Spark says when its Avro module is not deployed.
MISSING_AVRO = "Failed to find data source: avro"

# Writer options for RFC 4180 CSV that keeps outer spaces and writes null as \N, so a null
# and an empty string ("") stay different.
CSV_WRITE_OPTIONS = {
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


#: Files of text with line breaks can't be split for reading, so none grows beyond this.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Comma-separated files; a null is written \\N, an empty string as a quoted empty field.

    Text may hold line breaks.
    """
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS)
    writer.option("header", str(header).lower()).csv(path)


def write_text_lines(
    lines: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists"
) -> None:
    """One text line per row of a single string column, optionally compressed (e.g. snappy)."""
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; a null field is left out of its object."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_orc(df: DataFrame, path: str, compression: str = "zlib", mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("compression", compression).orc(path)


class AvroUnavailable(RuntimeError):
    """Raised for a column type that the session can write as Avro neither natively nor through Hive."""


#: Avro's names of the column types that can be written without Spark's Avro module.
AVRO_TYPES = {
    "bigint": "long", "int": "int", "string": "string", "boolean": "boolean", "float": "float", "double": "double",
}


def has_hive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def write_avro(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Avro files at ``path``, one record per row; every column may hold nulls.

    Uses Spark's Avro data source when it is deployed.  Otherwise, in a Hive-enabled session,
    writes through a Hive table ``STORED AS AVRO`` located at ``path``.  Without either, columns of
    text, numbers and booleans are written all the same; another type raises :class:`AvroUnavailable`.
    """
    try:
        df.write.mode("errorifexists").format("avro").save(path)
        return
    except AnalysisException as err:
        if MISSING_AVRO not in str(err):
            raise
    if has_hive(spark):
        table = unique_name("avro_export")
        view = unique_name("avro_rows")
        df.createOrReplaceTempView(view)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({cols}) STORED AS AVRO LOCATION '{path}'")
        spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")
        return
    other = [f"{name} {kind}" for name, kind in df.dtypes if kind not in AVRO_TYPES]
    if other:
        raise AvroUnavailable(
            f"Writing {', '.join(other)} as Avro needs the spark-avro module "
            "(org.apache.spark:spark-avro) on the classpath, or a Hive-enabled session."
        )
    # An Avro file is a header and blocks of records, each followed by the file's 16-byte marker.
    marker = uuid.uuid4().hex[:16]
    blocks = df.mapInArrow(avro_blocks(df.dtypes), "block binary")
    # Only the first file of a partition gets the header, so no session setting may start a second one.
    options = {"lineSep": marker, "compression": "none", "maxRecordsPerFile": 0}
    blocks.select(F.col("block").cast("string")).write.options(**options).text(path)


def avro_blocks(columns: Sequence[tuple[str, str]]) -> Callable[[Iterator], Iterator]:
    """Turns a partition's rows into the header and blocks of one Avro file, without the markers.

    The result holds all the code it needs, so it also runs on executors that lack this package.
    """

    def avro_long(number: int) -> bytes:
        """A whole number as Avro writes it: small ones, of either sign, take few bytes."""
        rest, out = (number << 1) ^ (number >> 63), bytearray()
        while rest > 127:
            out.append(rest & 127 | 128)
            rest >>= 7
        out.append(rest)
        return bytes(out)

    def avro_text(text: str | bytes) -> bytes:
        data = text.encode() if isinstance(text, str) else text
        return avro_long(len(data)) + data

    fields = [{"name": name, "type": ["null", AVRO_TYPES[kind]]} for name, kind in columns]
    schema = json.dumps({"type": "record", "name": "row", "fields": fields})
    header = b"Obj\x01" + avro_long(2) + b"".join(map(avro_text, ("avro.schema", schema, "avro.codec", "null"))) + b"\0"
    encode = {
        "bigint": avro_long, "int": avro_long, "string": avro_text,
        "boolean": partial(struct.pack, "?"), "float": partial(struct.pack, "<f"), "double": partial(struct.pack, "<d"),
    }

    def blocks(batches: Iterator) -> Iterator:
        import pyarrow as pa

        yield pa.RecordBatch.from_pydict({"block": pa.array([header], pa.binary())})
        for batch in batches:
            if not batch.num_rows:
                continue
            values = [
                [b"\0" if x is None else b"\2" + encode[kind](x) for x in column.to_pylist()]
                for column, (_, kind) in zip(batch.columns, columns)
            ]
            records = b"".join(map(b"".join, zip(*values)))
            block = avro_long(batch.num_rows) + avro_text(records)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.binary())})

    return blocks


def read_avro(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Avro files written by :func:`write_avro`, through whichever route wrote them."""
    try:
        return spark.read.schema(schema).format("avro").load(path)
    except AnalysisException as err:
        if MISSING_AVRO not in str(err):
            raise
    if has_hive(spark):
        table = unique_name("avro_import")
        spark.sql(f"CREATE TABLE {table} ({schema}) STORED AS AVRO LOCATION '{path}'")
        return spark.table(table)
    records = spark.sparkContext.hadoopRDD(
        "org.apache.avro.mapred.AvroAsTextInputFormat",
        "org.apache.hadoop.io.Text",
        "org.apache.hadoop.io.NullWritable",
        conf={
            "mapreduce.input.fileinputformat.inputdir": path.replace(",", "\\,"),
            "avro.mapred.ignore.inputs.without.extension": "false",
        },
    )
    return spark.read.schema(schema).option("mode", "FAILFAST").json(records.keys())


def write_month_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` into one folder per value of ``column``, replacing only the values present.

    This is the one writer that replaces existing data under the given ``path``: by definition
    the folders of the values present in ``df`` are replaced (Spark's dynamic partition
    overwrite); folders of values absent from ``df`` are kept untouched.  The rebalance
    hint lets adaptive execution split a month holding a large share of rows over several
    writer tasks and merge small months, so file sizes stay even.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
