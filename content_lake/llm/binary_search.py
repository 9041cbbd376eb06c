"""Exact nearest neighbours of 64-bit binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from content_lake.llm.staging import written
from content_lake.sources.tables import read_table

SEGMENTS, SEGMENT_BITS = 4, 16
BLOCK_CODES = 1 << 17  # codes indexed together
BATCH_QUERIES = 1 << 12  # queries that meet a block together
_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
BALLS = [_VALUES[np.bitwise_count(_VALUES) == r].astype(np.int64) for r in range(SEGMENT_BITS + 1)]  # flips by radius


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector of up to 64 numbers: bit i is set if number i is above 0."""
    bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(vector, bit), F.lit(0).cast("long"), lambda code, b: code.bitwiseOR(b))


class MultiIndex:
    """Codes filed by the value of each of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes, self.orders, self.starts = ids, codes, [], []
        for s in range(SEGMENTS):
            value = self.segment(codes, s)
            order = np.argsort(value, kind="stable")
            self.orders.append(order)
            self.starts.append(np.searchsorted(value[order], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def segment(code, s: int):
        return (code >> np.uint64(s * SEGMENT_BITS)) & np.uint64((1 << SEGMENT_BITS) - 1)

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by id.

        After radius r, every code nearer than SEGMENTS * (r + 1) has been fetched, since it
        is within r bits of the query in some segment. The search ends once the k-th verified
        distance is below that.
        """
        seen = np.zeros(len(self.codes), bool)
        for radius, flips in enumerate(BALLS):
            for s in range(SEGMENTS):
                values = int(self.segment(query, s)) ^ flips
                first = self.starts[s][values]
                count = self.starts[s][values + 1] - first
                place = np.cumsum(count)
                seen[self.orders[s][np.repeat(first - place + count, count) + np.arange(place[-1])]] = True
            found = np.flatnonzero(seen)
            if len(found) < min(k, len(self.codes)):
                continue
            distance = np.bitwise_count(self.codes[found] ^ query)
            best = np.lexsort((self.ids[found], distance))[:k]
            if len(found) == len(self.codes) or distance[best[-1]] < SEGMENTS * (radius + 1):
                break
        return self.ids[found[best]], distance[best]


def packed_rows(rows: DataFrame, group: str) -> DataFrame:
    """One row per group with its ids and codes as bytes; groups are of bounded size."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({group: [part[group].iloc[0]], "ids": [part["id"].to_numpy("<i8").tobytes()], "codes": [part["code"].to_numpy("<i8").tobytes()]})

    return rows.groupBy(group).applyInPandas(pack, f"{group} long, ids binary, codes binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest of all ``codes`` (id, code) for every row of ``queries`` (id, code).

    Codes are dealt into blocks by hash of their id, and queries into batches; every block
    meets every batch once and gives its own k best, which are merged per query. Ties in
    distance go to the smaller id. Returns query_id, rank from 1, neighbour_id, distance.
    Rows with a null id or code are left out.
    """
    codes, queries = written(codes.dropna(), "codes"), written(queries.dropna().distinct(), "code_queries")
    blocks, batches = -(-codes.count() // BLOCK_CODES), -(-queries.count() // BATCH_QUERIES)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n)))
    filed = packed_rows(codes.withColumn("block", dealt(blocks)), "block").withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, batches - 1)).cast("long"))))
    asked = packed_rows(queries.withColumn("batch", dealt(batches)), "batch").withColumnsRenamed({"ids": "query_ids", "codes": "query_codes"})

    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pairs:
            for pair in frame.itertuples():
                index = MultiIndex(np.frombuffer(pair.ids, "<i8"), np.frombuffer(pair.codes, "<u8"))
                for query, code in zip(np.frombuffer(pair.query_ids, "<i8"), np.frombuffer(pair.query_codes, "<u8")):
                    ids, distance = index.nearest(code, k)
                    yield pd.DataFrame({"query_id": query, "neighbour_id": ids, "distance": distance})

    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        filed.join(asked, "batch")
        .select("ids", "codes", "query_ids", "query_codes")
        .mapInPandas(search, "query_id long, neighbour_id long, distance int")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", "distance")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes, among all embeddings, of every embedding whose id is divisible by 100."""
    codes = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 100 == 0))
