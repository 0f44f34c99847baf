"""Turn a folder of raw documents into a training mix.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and returns the documents it
keeps, with the same columns; the last one repeats documents as often as the mix takes them.
``run`` applies them all and stores what each step returns in the shared work folder.

Extra columns pass through, whatever their names. An empty table stays empty. Rows that share a
doc_id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.decontaminate import leaked_items
from chainlens.llm.language_id import UNKNOWN, language_of, train_language_model
from chainlens.llm.line_dedup import dedup_lines
from chainlens.llm.mixing import mix_sources
from chainlens.llm.simhash import near_duplicate_groups
from chainlens.llm.text import read_table
from chainlens.session import written

#: How sure the model must be of a document's language: 0 is even odds among all languages it knows,
#: 1 is certainty. Less sure documents are in none of them.
LEAST_CERTAIN = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no known language. The model learns from the
    documents that name their language; if none does, only letters count."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, even = language_of(F.col("text"), model), 1 / len(model.languages)
    least = even + LEAST_CERTAIN * (1 - even) - 1e-6  # the only known language has about 1
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))


def dedup_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents share out of all but one. Null texts become empty ones, and
    ``n_chars`` follows the text."""
    kept = dedup_lines(docs).select("row.*")
    return (kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            if "n_chars" in docs.columns else kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates. Rows without a
    doc_id stay."""
    gone = (near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Rows without a doc_id stay."""
    gone = leaked_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    copies = (mix_sources(docs).groupBy(F.col("doc_id").alias("of"))
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    return (docs.select(F.struct("*").alias("row"))
            .join(copies, F.col("row.doc_id").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", dedup_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
