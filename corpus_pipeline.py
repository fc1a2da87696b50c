"""Training-text pipeline: from raw documents to token ids in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage
before kept, and returns a DataFrame that is written as Parquet and read again
for the next one. Stages keep the columns of ``docs``, whatever their names;
the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.contamination import benchmark_matches
from cartwheel.llm.frames import stored
from cartwheel.llm.neardups import near_duplicates
from cartwheel.llm.neighbours import fit_neighbours, score_texts
from cartwheel.llm.pieces import encode_pieces
from cartwheel.llm.queries import table, tokenizer
from cartwheel.llm.secrets import redact_secrets
from cartwheel.session import work_folder


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their labelled neighbours find good; without labels all stay."""
    model = fit_neighbours(docs, table(spark, folder, "labels"))
    return score_texts(docs, model, keep_row=True).filter("score >= 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and all texts that are like no other.

    Rows are told apart by a key of their own, so different texts that share an
    id, or have none, are judged apart. Texts without words stay.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), whole.alias("row")), "keyed-documents")
    kept = near_duplicates(rows.select("key", "row.text"), id_col="key").filter("kept").select(F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = benchmark_matches(docs, table(spark, folder, "benchmark"), keep_row=True)
    return found.filter("n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths brought up to date."""
    masked = redact_secrets(docs, work_folder(spark, "secret-ledger"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def to_piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids of every document, and the text they give back."""
    return encode_pieces(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", to_piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
