"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before it kept.  Stages are written as
Parquet in between, so a stage is never computed twice and a lost executor costs no more
than its own tasks.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.byte_pairs import encode_texts, read_vocabulary
from prodlens.llm.jaccard_join import jaccard_components
from prodlens.llm.language_id import UNDETERMINED, language_column
from prodlens.llm.source_mix import mixed_documents
from prodlens.llm.surrogates import replace_personal_data
from prodlens.session import ensure_checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); set ``lang`` to the one found.

    Without any labelled document there is nothing to tell languages by, and all are kept.
    """
    if docs.where("lang is not null and doc_id is not null").isEmpty():
        return docs
    found = docs.withColumn("lang", language_column(docs))
    return found.where(F.col("lang") != UNDETERMINED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Five-word shingles and a similarity of 0.8 make a near copy.  Rows are told apart by id and
    text: of equal rows one stays, while other texts under the same id, or under none, are documents
    of their own.  Texts without words are no copies of anything.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(key.alias("row"), "text")
    groups = jaccard_components(rows, id_col="row").select("row", "component_id")
    ids = docs.select(key.alias("row"), "doc_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.distinct().join(ids, "row").groupBy("component_id").agg(least.alias("row"))
    whole = _rows(docs).withColumn("row", F.xxhash64("doc.doc_id", "doc.text"))
    return whole.join(kept.select("row"), "row").dropDuplicates(["row"]).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put stand-ins for personal data and credentials; the secret comes from PII_SECRET.

    Without one a random secret is drawn, so stand-ins differ from run to run."""
    hidden = replace_personal_data(docs, os.environ.get("PII_SECRET") or secrets.token_hex())
    return hidden.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source by its weight; documents may be taken up to three times, or never."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's token ids, packed as 32-bit integers, and their number."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, vocabulary).withColumn("n_tokens", (F.length("tokens") / 4).cast("long"))


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written below the session's checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
