"""Continuous note indexing from a stream of note loads.

Each micro-batch keeps one version per note id, drops ids already indexed by
earlier batches, embeds the rest and writes them as the batch's own index
folder.  A replayed batch is compared with earlier batches only, so every note is
indexed exactly once across restarts, and old notes are never embedded again.

A load may consist of several files, and the first version of a note in any of them
counts.  So a batch takes all that has landed: run the job after each load, or let it
run on with a trigger interval longer than a load takes to land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carebeacon.functions.encoder import HashedBagOfWords
from carebeacon.operators import retrieval as r
from carebeacon.streaming.sources import KeyedBatchTable, table_stream

INDEX_SCHEMA = ("note_id string, note_text string, embedding array<float>, patient_id string, "
                "encounter_id string, note_date string, note_type string, author_role string")


def start_note_index(spark: SparkSession, source_path: str, index_path: str, checkpoint: str,
                     encoder_factory=HashedBagOfWords, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    index = KeyedBatchTable(index_path, "note_id", INDEX_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = r.unique_notes(batch)
        earlier = index.read_batches(batch.sparkSession, below=batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier.select("note_id"), "note_id", "left_anti")
        index.write_batch(r.index_rows(fresh, encoder_factory), batch_id)

    stream = table_stream(spark, source_path, "clinical_notes", files_per_batch)
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_note_index(spark: SparkSession, source_path: str, work_dir: str,
                      encoder_factory=HashedBagOfWords) -> DataFrame:
    """Index what has landed under ``source_path`` since the last run and return the index."""
    query = start_note_index(spark, source_path, f"{work_dir}/index", f"{work_dir}/checkpoint",
                             encoder_factory)
    query.awaitTermination()
    rows = KeyedBatchTable(f"{work_dir}/index", "note_id", INDEX_SCHEMA).read_batches(spark)
    if rows is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return rows.drop("_batch").select(*r.INDEX_COLUMNS)
