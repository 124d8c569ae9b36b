"""From raw documents to packed training sequences: filter, deduplicate, mix and pack a corpus in five stages.

Each stage takes the documents that the one before it kept.  ``run`` stores every stage's result in the
shared checkpoint folder, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.llm import bit_fingerprints, line_quality, packing, source_mix, weak_toxicity
from faultcast.llm.jobs import table
from faultcast.llm.texts import run_folder, stored
from faultcast.llm.tokens import tokenizer_file

#: A document goes when its label is likelier bad (or toxic) than not.
EVEN = 0.5

#: Columns that the filtering operators read.
USED = ("doc_id", "text")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns only, and all others in the struct ``others``, where no operator's own column meets them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def brought_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk."""
    model = line_quality.quality_model(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return brought_back(line_quality.scored_texts(set_aside(docs, *USED), model).where(F.col("score") >= EVEN), docs)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = weak_toxicity.toxicity_model(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return brought_back(line_quality.scored_texts(set_aside(docs, *USED), model).where(F.col("score") < EVEN), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return brought_back(bit_fingerprints.one_of_each_group(set_aside(docs, *USED)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents to give sources their target weights, in the order of the mix."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay every document's token ids into training sequences."""
    return packing.packed_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = run_folder(spark, "corpus"), table(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder, f"stage-{n}")
    return docs
