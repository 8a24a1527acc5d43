"""Documents packed into full training sequences in which sources keep their shares.

Sources are served by deficit round-robin. In every round each source may send its
share of one sequence's tokens, and what it does not use is carried on. Documents that
are long for their source's share are cut into pieces, so that they take several rounds
and leave room for the other sources in each sequence. A piece is sent in the first round
by which its source may have sent all tokens up to the piece's end. That round follows
from a running total, so all pieces get their places at once, and deficits carry over
sequences and partitions alike. The pieces in order of their rounds make one stream of
tokens, cut every ``length`` tokens: only the last sequence can be short.

By default a source's share is its share of all tokens, so all sources last to the
end. A source that is exhausted leaves its place to the others. A null source is a
source like any other; a null or empty text is the end token alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.tokens import default_tokenizer, encoder
from fareway.llm.words import slices
from fareway.operators.ordering import running_total
from fareway.session import scratch_path


#: No document is cut into pieces of fewer tokens than this, but for its last.
LEAST_PIECE = 256


def tokenized(docs: DataFrame, end: int, tokenizer: str) -> DataFrame:
    """(row, doc_id, source, size, ids) with each text's ids and ``end`` as little-endian 32-bit integers."""
    def encode(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder(tokenizer).encode(part["text"])
                ids = np.insert(ids, first[1:], end).astype("<u4")
                first = first + np.arange(len(first))
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer((first * 4).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.record_batch([part["row"], part["doc_id"], part["source"], pa.array(np.diff(first)), data.cast(pa.binary())],
                                      ["row", "doc_id", "source", "size", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(encode, "row long, doc_id long, source string, size long, ids binary")


def placed(sizes: DataFrame, length: int, shares: dict[str | None, float] | None) -> DataFrame:
    """(row, start, size, at): where each piece of a document starts in the stream, from (row, source, size)."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    share = F.col("total")
    if shares:
        share = F.lit(0.0)
        for source, part in shares.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(part))).otherwise(share)
    weighted = sources.withColumn("share", share.cast("double"))
    whole = weighted.agg(F.sum("share").alias("whole"))
    quantum = weighted.join(F.broadcast(whole)).select(F.col("source").alias("of"), (F.col("share") / F.col("whole") * length).alias("quantum"))
    cut = F.greatest(F.ceil(F.col("quantum") / 2), F.lit(LEAST_PIECE)).cast("long")
    pieces = (sizes.join(quantum, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .select("row", "source", "quantum", F.col("size").alias("whole"), cut.alias("cut"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, cut)).alias("start"))
              .select("row", "source", "quantum", "start", F.least("cut", F.col("whole") - F.col("start")).alias("size")))
    queued = running_total(pieces, [F.col("source").asc_nulls_first(), F.col("row"), F.col("start")], ["source", "row", "start"], "size", "sent")
    starts = queued.groupBy(F.col("source").alias("of")).agg((F.min(F.col("sent") - F.col("size"))).alias("before"))
    rounds = (queued.join(starts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .select("row", "source", "start", "size", F.when(F.col("quantum") > 0, F.ceil((F.col("sent") - F.col("before")) / F.col("quantum")))
                      .otherwise(F.lit((1 << 62))).alias("round")))
    order = [F.col("round"), F.col("source").asc_nulls_first(), F.col("row"), F.col("start")]
    return (running_total(rounds, order, ["round", "source", "row", "start"], "size", "until")
            .select("row", "start", "size", (F.col("until") - F.col("size")).alias("at")))


def pack(docs: DataFrame, length: int = 4096, end: int = 2, shares: dict[str | None, float] | None = None,
         tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document of ``docs`` (doc_id, source, text).

    Gives doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids. ``shares`` names the wanted part of
    each source; sources it leaves out come last.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "packing")
    tokenized(docs, end, tokenizer or default_tokenizer()).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    at = placed(tokens.select("row", "source", "size"), length, shares)
    places = at.groupBy("row").agg(F.collect_list(F.struct("start", "size", "at")).alias("places"))
    piece = tokens.join(places, "row").select("doc_id", F.col("size").alias("doc_tokens"), "ids", F.inline("places"))
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length)
    begin = F.greatest(F.col("sequence_id") * length, F.col("at"))
    stop = F.least((F.col("sequence_id") + 1) * length, F.col("at") + F.col("size"))
    start = F.col("start") + begin - F.col("at")
    return (piece.select("*", F.explode(F.sequence(first, last)).alias("sequence_id"))
            .select("doc_id", start.alias("start"), (stop - begin).alias("length"), "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"),
                    F.substring("ids", (start * 4 + 1).cast("int"), ((stop - begin) * 4).cast("int")).alias("ids")))
