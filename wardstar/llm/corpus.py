"""Table schemas for a corpus directory. All columns are nullable, and ids need not be unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from wardstar.llm.frames import configure_arrow_batch_size
from wardstar.sources.readers import Source, open_source
from wardstar.sources.table import Field, Table


def _define_table(name: str, comment: str, **columns: str) -> Table:
    return Table(
        name, comment, tuple(Field(*column) for column in columns.items()), key_width=0
    )


DOCUMENTS = _define_table(
    "documents",
    "Texts.",
    doc_id="bigint",
    text="string",
    lang="string",
    source="string",
    n_chars="bigint",
)
LABELS = _define_table(
    "labels",
    "Judgements of some documents, 1 for good.",
    doc_id="bigint",
    quality="bigint",
)
PAGES = _define_table(
    "pages",
    "Web pages as they were fetched.",
    page_id="bigint",
    url="string",
    html="string",
)
BENCHMARK = _define_table(
    "benchmark",
    "Evaluation items that must stay out of training.",
    item_id="bigint",
    text="string",
    answer="string",
)


def read(spark: SparkSession, corpus: Source, table: Table) -> DataFrame:
    """Read a corpus table. Also configures the session's Arrow batch size for long texts."""
    configure_arrow_batch_size(spark)
    return open_source(spark, corpus).read(table)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
