"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, written as Parquet and read again, so a
lost executor repeats one stage at most.  The first stage numbers the rows, and all stages tell
documents apart by that number: a doc_id may be null or shared by different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiloom.llm import contamination, packing, quality, repeats, simhash
from sentiloom.llm.jobs import word_tokenizer
from sentiloom.llm.tables import ROW_ID, by_row, numbered, read, stored, without


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, those without text among them."""
    rows = numbered(docs)
    return without(rows, quality.judge(by_row(rows)).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: of those with the smallest doc_id the first.

    Rows without text are near-duplicates of each other.
    """
    rows = numbered(docs)
    return without(rows, simhash.near_duplicates(by_row(rows)).where("doc_id != component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long strings that occur earlier; a document of which only blanks are left goes.

    A character that loses some of its bytes goes as a whole.  A null text becomes empty.
    """
    rows = numbered(docs)
    cut = F.col("n_removed") > 0
    named = by_row(rows.withColumn("given_id", F.col("doc_id")))
    return (repeats.remove_repeats(named, carry=("given_id", ROW_ID, "lang", "source", "n_chars"), whole_characters=True)
            .withColumn("doc_id", F.col("given_id")).withColumn("text", F.col("kept").cast("string"))
            .withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .where(~cut | F.col("text").rlike(r"\S")).select(rows.columns))


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item; those without text hold none."""
    return contamination.clean_documents(docs, read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences.

    Pieces carry their row's number beside the doc_id.  A null or empty text is a single end token,
    and no documents give no sequences.
    """
    return packing.pack(packing.token_pieces(numbered(docs), word_tokenizer(), keys=("doc_id", ROW_ID)), key=ROW_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeats", without_repeats),
    ("benchmark items", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
