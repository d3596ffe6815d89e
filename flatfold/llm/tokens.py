"""Token ids of texts under a public byte-level vocabulary, and what context lengths cost.

The vocabulary is read from a folder of public tokenizer files, by default the one that
``TOKENIZER_DIR`` names in every Python process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatfold.llm.bpe import vocabulary
from flatfold.llm.storage import stored
from flatfold.llm.textbytes import slices


def length_histogram(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """(n_tokens, n_docs): how many documents encode to each length. Null and empty texts have length 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(tokenizer_folder)
        for batch in batches:
            found = [np.diff(own.encode(data, offsets)[1]) for _, data, offsets in slices(batch.column(0))]
            lengths, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(lengths), pa.array(counts.astype(np.int64))], names=["n_tokens", "n_docs"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame, block: int = 1024) -> DataFrame:
    """What a context limit of ``n_tokens`` means for the corpus, for every length that occurs.

    Returns n_tokens and n_docs of the histogram, and
    - docs_within, tokens_within: documents no longer than the limit, and their tokens;
    - docs_over: documents that the limit would cut;
    - tokens_kept: tokens left when every document is cut at the limit;
    - quantile: share of documents no longer than the limit, so the smallest length with a
      quantile of at least q is the exact q-quantile.
    Between two lengths, tokens_kept grows by docs_over for each token, so the rows answer every
    limit. An empty histogram gives no rows.

    Sums run within blocks of lengths and over one row per block, so no task sorts all lengths.
    """
    rows = histogram.withColumns({"block": F.floor(F.col("n_tokens") / block), "tokens": F.col("n_tokens") * F.col("n_docs")})
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("block_docs").over(Window.partitionBy()).alias("docs_all"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(starts, "block").withColumns(
        {
            "docs_within": F.col("docs_before") + F.sum("n_docs").over(upto),
            "tokens_within": F.col("tokens_before") + F.sum("tokens").over(upto),
        }
    )
    over = F.col("docs_all") - F.col("docs_within")
    return summed.select(
        "n_tokens", "n_docs", "docs_within", "tokens_within", over.alias("docs_over"),
        (F.col("tokens_within") + over * F.col("n_tokens")).alias("tokens_kept"),
        (F.col("docs_within") / F.col("docs_all")).alias("quantile"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token totals, quantiles and truncated totals of the documents for every context limit."""
    histogram = length_histogram(spark.read.parquet(f"{folder}/documents.parquet"))
    # Stored, since the limits read it twice and the texts should be encoded once.
    return context_limits(stored(histogram, "token-lengths"))
