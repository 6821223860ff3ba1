"""Exactly-once incremental jobs on Structured Streaming.

Several jobs need results that do not depend on how the stream is cut into
micro-batches: a running count must continue across batches, and a
watermark must advance after every row, not once per batch.  They run as
``foreachBatch`` jobs that apply the same batch operators as the table
jobs, with the state left by the previous batch carried in:

* each micro-batch ``N`` reads the state written by the last earlier batch,
  computes its outputs and its new state, and writes both into a fresh
  ``batch=N/attempt=<id>`` folder.  A batch replayed after a failure or
  restart writes another attempt with the same content; readers take one
  complete attempt per batch, so nothing is lost, repeated or deleted;
* the stream's checkpoint records which input files each batch read.

Results are read back as the union of one complete attempt per batch.  Everything
lives under one work folder on the shared checkpoint storage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.sources.tables import table_path

Step = Callable[[DataFrame, "DataFrame | None", int], "tuple[dict[str, DataFrame], DataFrame | None]"]


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _complete_attempt(spark: SparkSession, batch_dir) -> str | None:
    """Path of the first complete attempt (one with ``_SUCCESS``) in a batch folder."""
    jvm = spark._jvm
    fs = batch_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(batch_dir) if st.getPath().getName().startswith("attempt=")
    )
    for name in names:
        attempt = jvm.org.apache.hadoop.fs.Path(batch_dir, name)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def completed_attempt(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """Path of one complete attempt of batch ``batch_id``, found without listing other batches."""
    batch_dir, fs = _fs(spark, os.path.join(folder, f"batch={batch_id}"))
    return _complete_attempt(spark, batch_dir) if fs.exists(batch_dir) else None


def completed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batch id -> path of one complete attempt, for every completed batch."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return {}
    done = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and status.isDirectory():
            attempt = _complete_attempt(spark, status.getPath())
            if attempt is not None:
                done[int(name[len("batch="):])] = attempt
    return done


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write ``df`` into a new attempt folder of batch ``batch_id``; returns its path."""
    path = os.path.join(folder, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """State written by the last batch before ``before`` (the last of all without it), or None.

    Usually that is the batch directly before, which is found without listing all others.
    """
    if before == 0:
        return None
    if before is not None:
        attempt = completed_attempt(spark, state_dir, before - 1)
        if attempt is not None:
            return spark.read.parquet(attempt)
    done = completed_batches(spark, state_dir)
    earlier = [b for b in done if before is None or b < before]
    if not earlier:
        return None
    return spark.read.parquet(done[max(earlier)])


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``glob`` as a stream, in
    arrival (modification time) order.

    ``glob`` may also be the name of a table, which is one Parquet file or a
    folder of part files, with or without the suffix ``.parquet``.  A table or
    folder that does not exist raises ``FileNotFoundError``.
    """
    reader = spark.readStream.schema(schema)
    pattern = any(c in glob for c in "*?[{")
    path = folder if pattern else table_path(spark, folder, glob.removesuffix(".parquet"))
    source, fs = _fs(spark, path)
    if not fs.exists(source):
        raise FileNotFoundError(path)
    if fs.getFileStatus(source).isFile():
        reader, path = reader.option("pathGlobFilter", source.getName()), folder
    elif pattern:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_incremental(
    source: DataFrame,
    step: Step,
    work_dir: str,
    output_names: tuple[str, ...],
    trigger: dict | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run ``step`` over every micro-batch of ``source`` until the available
    input is consumed (or with the given ``trigger``).

    ``step(batch, previous_state, batch_id)`` returns ``(outputs, state)``;
    each output in ``output_names`` is written to a new attempt folder under
    ``work_dir/<name>/batch=N`` and the state under ``work_dir/state/batch=N``.  ``state`` may also be a
    function of the written outputs (read back from storage), so that state
    derived from an expensive output does not recompute it.

    With ``parse`` each micro-batch is parsed once and written to
    ``work_dir/parsed``; ``step`` gets that table, however often it reads it.
    """
    spark = source.sparkSession
    state_dir = os.path.join(work_dir, "state")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if parse is not None:
            batch = spark.read.parquet(write_attempt(parse(batch), os.path.join(work_dir, "parsed"), batch_id))
        prev = latest_state(spark, state_dir, batch_id)
        outputs, state = step(batch, prev, batch_id)
        written = {}
        for name in output_names:
            path = write_attempt(outputs[name], os.path.join(work_dir, name), batch_id)
            written[name] = spark.read.parquet(path)
        if callable(state):
            state = state(written)
        if state is not None:
            write_attempt(state, state_dir, batch_id)

    writer = source.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(work_dir, "checkpoint")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, work_dir: str, name: str, schema: T.StructType | str) -> DataFrame:
    """All batches of output ``name`` (one complete attempt each) as one DataFrame."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    done = completed_batches(spark, os.path.join(work_dir, name))
    if not done:
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    return spark.read.parquet(*[done[b] for b in sorted(done)]).select(*cols)
