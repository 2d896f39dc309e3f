"""Incremental exact deduplication of Parquet files using stateful streaming.

State is keyed by digest, stored in RocksDB and never expires. It holds no text, only a count and the id
and locator (file and row) of the first document seen with each digest, called the *original*. When a
document has a known digest, the original is fetched by its locator and compared byte for byte. Every
document is then appended to a ledger table exactly once, and later runs process only new files.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    current_timestamp,
    first,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardstar.llm.frames import broadcast_if_small
from wardstar.llm.words import text_or_empty, text_sha256
from wardstar.operators.relational import union_all
from wardstar.operators.skew import join_salted, with_group_aggregates
from wardstar.sources.files import materialize, create_scratch_folder
from wardstar.sources.store import Draft, Snapshot, open_store
from wardstar.sources.table import Field, Table
from wardstar.streaming.sink import run_stream, ensure_tables

_LOCATOR_TYPE = "struct<file:string,row:bigint>"

LEDGER = Table(
    "document_ledger",
    "Every document seen, with the original of its digest. Its text is entered only if it is not the original's.",
    (
        Field("locator", _LOCATOR_TYPE),
        Field("doc_id", "bigint"),
        Field("digest", "string"),
        Field("original_id", "bigint"),
        Field("original_locator", _LOCATOR_TYPE),
        Field("differing_text", "string"),
    ),
)

# Duplicates of one original are salted into groups of about this size, each compared in its own task.
COMPARED_BYTES = 1 << 18
_ROW_BYTES = 2048


def ingest_documents(
    stream: DataFrame,
    location: str | None = None,
    *,
    trigger_interval: str | None = None,
    digest: Callable[[Column], Column] = text_sha256,
) -> Snapshot:
    """Ingest a Parquet file stream of (`doc_id`, `text`) into the ledger at `location` and return the store.

    Without `trigger_interval`, the stream stops once all available files are processed. Source files must
    not be moved or deleted, because the state references them. Null text is treated as empty; no other
    normalisation is applied. A collision-prone `digest` is slower but finds the same duplicates.
    """
    spark, text = stream.sparkSession, text_or_empty()
    hashed_docs = stream.select(
        _locator(stream).alias("locator"),
        col("doc_id").cast("long"),
        digest(text).alias("digest"),
        octet_length(text).alias("bytes"),
    )
    # Updating state with an aggregation combines duplicates map-side, before the shuffle.
    state = (
        hashed_docs.withColumn("batch_time", current_timestamp())
        .groupBy("digest")
        .agg(
            F.min(struct("batch_time", "locator", "doc_id")).alias("original"),
            count("*").alias("seen"),
        )
        .selectExpr(
            "digest",
            "original.doc_id AS original_id",
            "original.locator AS original_locator",
            "seen",
        )
    )

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        batch = materialize(batch, "arrivals")
        state_updates = batch.where("seen IS NOT NULL").select(*state.columns)
        new_docs = batch.where("seen IS NULL").select(*hashed_docs.columns)
        entries = materialize(
            join_salted(new_docs, state_updates, "digest", "locator"), "entries"
        )
        collisions = _find_hash_collisions(entries.where("locator != original_locator"))
        draft.append(LEDGER, entries.join(collisions, "locator", "left"))

    store = ensure_tables(open_store(spark, location), LEDGER)
    return run_stream(
        union_all([hashed_docs, state]),
        store,
        "exact-duplicates",
        write_batch,
        trigger_interval,
    )


def duplicate_groups(store: Snapshot) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each document in the ledger.

    Exactly one row is kept per group of identical texts: the one with the largest id. Null ids sort
    lowest, and ties go to the last row by file and row index.
    """
    entries = store.read(LEDGER).withColumn(
        "content", struct("original_locator", "differing_text")
    )
    canonical = F.max(struct("doc_id", "locator")).alias("keeper")
    return with_group_aggregates(
        entries, "content", "locator", canonical, count("*").alias("group_size")
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("locator") == col("keeper.locator")).alias("kept"),
        "digest",
        "locator",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `duplicate_groups` keeps, with all columns. The input is staged as Parquet for streaming."""
    spark = docs.sparkSession
    staging_dir = create_scratch_folder(docs.sparkSession, "arriving")
    docs.write.mode("append").parquet(staging_dir)
    groups = duplicate_groups(
        ingest_documents(spark.readStream.schema(docs.schema).parquet(staging_dir))
    )
    duplicates = materialize(
        groups.where("NOT kept").select("locator"), "exact-duplicates"
    )
    staged_docs = spark.read.schema(docs.schema).parquet(staging_dir)
    return staged_docs.join(
        broadcast_if_small(duplicates),
        _locator(staged_docs) == duplicates["locator"],
        "left_anti",
    )


def _locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _find_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Return `locator` and `differing_text` for candidates that share their original's digest but not its text."""
    num_groups = ceil(col("seen") * (col("bytes") + _ROW_BYTES) / COMPARED_BYTES)
    candidates = candidates.select(
        "locator",
        "original_locator",
        pmod(xxhash64("locator"), num_groups).alias("group"),
    )
    originals = candidates.withColumn("locator", col("original_locator")).distinct()
    locators = materialize(candidates.unionByName(originals), "hits")

    original_first = col("locator") != col("original_locator")
    original_text = first("text").over(
        Window.partitionBy("original_locator", "group").orderBy(original_first)
    )
    texts = _read_texts_by_locator(candidates.sparkSession, locators).join(
        broadcast_if_small(locators), "locator"
    )
    texts = texts.withColumn("original_text", original_text).where(
        "text != original_text"
    )
    return materialize(
        texts.select("locator", col("text").alias("differing_text")), "collisions"
    )


def _read_texts_by_locator(spark: SparkSession, locators: DataFrame) -> DataFrame:
    """Read `locator` and `text` for all rows, scanning only the files that `locators` references."""
    files = [
        unquote(file)
        for (file,) in locators.select("locator.file").distinct().collect()
    ]
    df = spark.read.schema("text string").parquet(*files)
    return df.select(_locator(df).alias("locator"), text_or_empty().alias("text"))
