"""Train a quality classifier on a bounded sample of labelled documents, and score each document's full text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.batches import map_texts
from chartloom.llm.frames import sanitize_text
from chartloom.llm.subword_model import SubwordModel, SubwordSettings, fit_subword_model
from chartloom.sources.storage import materialize

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 16 << 20
KEEP_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Fit a model on at most ``sample_rows`` labelled full texts, totalling at most ``sample_bytes``.

    Rows are sampled by a hash of the id, so the sample does not depend on partitioning. Labels other than 0 and 1, null
    labels, null ids and labels without a document are ignored. Rows are deduplicated by id and label, keeping the text
    that sorts last. Texts larger than a quarter of ``sample_bytes`` are excluded rather than truncated. If the sample
    is empty, every score is 0.5.
    """
    texts_df = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("doc_id"),
        F.col(label_column).cast("long").alias("label"),
    )
    sample_order = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "label"]
    sampled_labels_df = (
        labels_df.where("label IN (0, 1)")
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sample_order)
        .limit(sample_rows)
    )
    # Each broadcast below has at most sample_rows rows, and the running total reads only their sizes, not their texts.
    sampled_docs_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .withColumn("bytes", F.octet_length("text"))
        .where(F.col("bytes") <= sample_bytes // 4)
    )
    running_bytes = (
        F.sum(F.col("bytes") + 1)
        .over(Window.orderBy(*sample_order))
        .alias("bytes_so_far")
    )
    in_budget_df = sampled_docs_df.select("doc_id", "label", running_bytes).where(
        F.col("bytes_so_far") <= sample_bytes
    )
    sample = (
        sampled_docs_df.join(F.broadcast(in_budget_df), ["doc_id", "label"])
        .toArrow()
        .sort_by("bytes_so_far")
    )
    return fit_subword_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), 2, settings
    )


def quality_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability of label 1, based only on the full text. Null and blank texts score as one empty word."""
    return map_texts(
        text, lambda texts: pa.array(model.probabilities(texts)[:, 1]), "double"
    )


def drop_low_quality(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = KEEP_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows whose quality score is at least ``threshold``."""
    return docs.where(quality_score(text_column, model) >= threshold)
