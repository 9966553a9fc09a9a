"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motelake.llm.batches import to_utf8_bytes
from motelake.operators.joins import sized_lookup

MIN_SAMPLE_SIZE = 32


def sample_texts_by_label(
    labelled_df: DataFrame, bytes_per_label: int, seed: int = 0
) -> dict[object, list[bytes]]:
    """Sample distinct texts for each ``label`` in seeded random order, up to ``bytes_per_label`` bytes of UTF-8.

    The text that crosses the limit is truncated. Texts larger than a tenth of the limit are ordered last to keep the
    sample diverse. Rows with a null label or null or empty text are dropped. The result is independent of partitioning.

    The first pass computes each label's size. The second samples about twice the limit, which bounds the data shuffled
    and sorted regardless of the label's size.
    """
    candidates = labelled_df.filter(
        F.col("label").isNotNull() & (F.col("text") != "")
    ).select(
        "label",
        F.col("text").cast("binary").alias("text"),
        F.octet_length("text").alias("bytes"),
        (F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5).alias("draw"),
    )
    fraction = F.greatest(
        2 * bytes_per_label / F.sum("bytes"),
        MIN_SAMPLE_SIZE / F.count("*"),
        F.min("draw"),
    )
    label_fractions = sized_lookup(
        candidates.groupBy("label").agg(fraction.alias("share"))
    )
    label_window = Window.partitionBy("label").orderBy(
        F.col("bytes") > bytes_per_label / 10, "draw"
    )
    sample = (
        candidates.join(label_fractions, "label")
        .filter(F.col("draw") <= F.col("share"))
        .distinct()
        .withColumn("before", F.sum("bytes").over(label_window) - F.col("bytes"))
        .filter(F.col("before") < bytes_per_label)
        .select(
            "label",
            "before",
            F.substr("text", F.lit(1), bytes_per_label - F.col("before")).alias("text"),
        )
        .toArrow()
        .sort_by("before")
    )
    texts_by_label = defaultdict(list)
    for label, text in zip(sample["label"].to_pylist(), to_utf8_bytes(sample["text"])):
        texts_by_label[label].append(text)
    return dict(sorted(texts_by_label.items()))
