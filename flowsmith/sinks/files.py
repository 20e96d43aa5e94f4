"""Text and table sinks for flow records, window records and keyed outputs.

Each task writes its part files in parallel, one folder per partition value.
Outputs with few folders use Spark's own partitioned writers; :func:`add_by_key`
is for keys with millions of values.  Nothing is funnelled
through a single task except outputs that are one ordered file by definition
(an ordered sample), whose size is bounded by the sample size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.session import ship_package


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text outputs back, splitting only at LF so a CR inside a line survives."""
    return spark.read.option("lineSep", "\n").option("basePath", path).text(path)


def flow_record_line() -> F.Column:
    """``src_ip,src_port,dst_ip,dst_port,packet_count`` as one text line."""
    return F.concat_ws(",", *[F.col(c) for c in FLOW_KEY], F.col("packet_count").cast("string"))


def write_flow_records(exports: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every export as a text line in the folder of its reason.

    A flow exported twice gives two lines; nothing is overwritten per flow.
    Use ``mode='append'`` to add a later run to the same folders.
    """
    (exports.select("reason", flow_record_line().alias("value"))
     .write.mode(mode).partitionBy("reason").text(path))


def read_flow_records(spark: SparkSession, path: str) -> DataFrame:
    """Read flow records back as ``reason, line``."""
    return (read_lines(spark, path)
            .select(F.col("reason").cast("string").alias("reason"),
                    F.col("value").alias("line")))


def write_latest_flow_records(latest: DataFrame, path: str) -> None:
    """Write one line per reason and flow (the newest export), replacing earlier runs."""
    write_flow_records(latest, path, mode="overwrite")


def write_window_records(capped: DataFrame, path: str) -> None:
    """Write each window result as ``flow_id,packet_count`` in its own output.

    One folder per ``record_no``; the cap upstream bounds the folder count.
    """
    (capped.select("record_no",
                   F.concat_ws(",", F.col("flow_id"), F.col("packet_count").cast("string"))
                   .alias("value"))
     .write.mode("overwrite").partitionBy("record_no").text(path))


def read_window_records(spark: SparkSession, path: str) -> DataFrame:
    return (read_lines(spark, path)
            .select(F.col("record_no").cast("bigint").alias("record_no"),
                    F.col("value").alias("line")))


#: Characters that Spark writes as ``%XX`` in the name of a partition's folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _keyed_lines(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """``_key, value``: the output's name and the JSON line of each row, split into consecutive ranges."""
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    out = (df.withColumn("_key", F.coalesce(F.concat(F.lit("is-"), F.col(key).cast("string")), F.lit("null")))
           .repartitionByRange(int(parts), F.col("_key"), *order_cols)
           .sortWithinPartitions("_key", *order_cols))
    return out.select("_key", F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_by_key(df: DataFrame, path: str, key: str, order_col: str = "seq") -> None:
    """Write ``df`` split into one output per value of ``key``, records in ``order_col`` order.

    Each record is one JSON line holding all columns, so the key and every
    value round-trip exactly whatever characters they contain.  Rows are
    range-partitioned on (key, order) so a key with a large share of the rows
    is written by several tasks, each covering a consecutive range, and part
    files follow that order.  Partition overwrite is dynamic: a rerun replaces
    the outputs of the keys it writes and leaves the others alone.  Folders
    are named ``_key=is-<value>``, and ``_key=null`` for rows without a key.
    """
    (_keyed_lines(df, key, [order_col]).write.mode("overwrite").partitionBy("_key")
     .option("partitionOverwriteMode", "dynamic").text(path))


def add_by_key(df: DataFrame, path: str, key: str, order_cols: list[str], name: str = "part") -> DataFrame:
    """Add ``df`` to the outputs of :func:`write_by_key` under ``path``; returns the list of files, ``file``.

    Nothing is replaced, so there is no commit step that moves every key's
    folder, and a file costs no more than the storage takes to create it: a key
    may have millions of values.  A task that runs again writes the same files
    again.  The list is computed, and the files written, when it is first
    stored; it names only files of tasks that ended well.  Different calls into
    one folder need different ``name``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        file, last, out = f"{name}-{TaskContext.get().partitionId():05d}.txt", None, None
        try:
            for batch in batches:
                keys, lines = batch["_key"].cast(pa.large_string()), batch["value"].cast(pa.large_string())
                runs = pc.run_end_encode(keys)
                ends = np.asarray(runs.run_ends)
                bounds = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:][np.append(0, ends)]
                text, written = memoryview(lines.buffers()[2] or b""), []
                for at, value in enumerate(runs.values.to_pylist()):
                    if value != last:
                        if out:
                            out.close()
                        folder = f"_key={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', value)}"
                        store.create_dir(f"{root}/{folder}", recursive=True)
                        out, last = store.open_output_stream(f"{root}/{folder}/{file}"), value
                        written.append(f"{folder}/{file}")
                    out.write(text[bounds[at]:bounds[at + 1]])
                yield pa.RecordBatch.from_pydict({"file": pa.array(written, pa.string())})
        finally:
            if out:
                out.close()

    ship_package(df.sparkSession)
    lines = _keyed_lines(df, key, order_cols).withColumn("value", F.concat("value", F.lit("\n")))
    return lines.mapInArrow(write, "file string")


def read_files(files: DataFrame, path: str, schema: str | StructType) -> DataFrame:
    """The records with ``schema`` of the ``files`` under ``path`` that :func:`add_by_key` listed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            lines = []
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}") as file:
                    rest = b""
                    while text := file.read(4 << 20):
                        *whole, rest = (rest + text).split(b"\n")
                        lines += whole
                        if len(lines) >= 10_000:
                            yield pa.RecordBatch.from_pydict({"value": pa.array(lines, pa.binary()).cast(pa.string())})
                            lines = []
            yield pa.RecordBatch.from_pydict({"value": pa.array(lines, pa.binary()).cast(pa.string())})

    ship_package(files.sparkSession)
    return files.select("file").mapInArrow(read, "value string").select(F.from_json("value", schema).alias("r")).select("r.*")


def read_by_key(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read back outputs written by :func:`write_by_key` with the record ``schema``.

    A key-split output has one folder per key value; the folders are listed
    once when the DataFrame is created.
    """
    lines = read_lines(spark, path)
    return lines.select(F.from_json("value", schema).alias("r")).select("r.*")


def write_ordered_text(lines: DataFrame, path: str, order_col: str, value_col: str) -> None:
    """Write ``value_col`` as one text file in ``order_col`` order.

    For bounded outputs such as head samples: the single writing task holds at
    most the sample.
    """
    (lines.select(order_col, F.coalesce(F.col(value_col), F.lit("")).alias("value"))
     .repartition(1).sortWithinPartitions(order_col).select("value")
     .write.mode("overwrite").text(path))
