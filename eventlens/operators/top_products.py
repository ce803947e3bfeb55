"""The products with the largest dot product for each user, without scoring them all.

No product scores more than the length of its vector times that of the user's.
So products are taken longest first, and a user is finished when the next
product could not reach the user's last place any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import global_row_number
from eventlens.session import materialize

# So many products go to all tasks at a time; with 100 factors each they take 50 MB.
BLOCK_PRODUCTS = 65_536
CHUNK_PRODUCTS = 256
BATCH_USERS = 1_024
# Room for rounding in the lengths.
MARGIN = 1 + 1e-9

_STATE = "user_id long, factors array<double>, ids array<long>, scores array<double>, scored long, open boolean"


def _rank(users: np.ndarray, ids: np.ndarray, scores: np.ndarray, products, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Improve each user's places by a block of products: (ids, scores, products scored, still open)."""
    numbers, factors, lengths, next_length = products
    reach = np.sqrt((users ** 2).sum(axis=1)) * MARGIN
    scored = np.zeros(len(users), np.int64)
    at = np.arange(len(users))
    for i in range(0, len(numbers), CHUNK_PRODUCTS):
        at = at[reach[at] * lengths[i] >= np.maximum(scores[at, -1], np.nextafter(0, 1))]
        if not len(at):
            break
        part = factors[i:i + CHUNK_PRODUCTS]
        new = np.zeros((len(at), len(part)))
        for d in range(factors.shape[1]):  # in this order, as a sum over the factors of a single pair would be
            new += users[at, d, None] * part[:, d]
        scored[at] += len(part)
        all_scores = np.hstack([scores[at], np.where(new > 0, new, -np.inf)])
        all_ids = np.hstack([ids[at], np.broadcast_to(numbers[i:i + CHUNK_PRODUCTS], new.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[at], ids[at] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return ids, scores, scored, reach * next_length >= np.maximum(scores[:, -1], np.nextafter(0, 1))


def _block(products, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, BATCH_USERS):
                batch = whole.slice(i, BATCH_USERS)
                matrix = lambda name: batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1).copy()
                users = matrix("factors")
                ids, scores, scored, still = _rank(users, matrix("ids"), matrix("scores"), products.value, k)
                lists = lambda values: pa.ListArray.from_arrays(np.arange(0, values.size + 1, k, dtype=np.int32), values.ravel())
                yield pa.record_batch([batch.column("user_id"), batch.column("factors"), lists(ids), lists(scores),
                                       pa.array(scored + batch.column("scored").to_numpy()), pa.array(still)],
                                      ["user_id", "factors", "ids", "scores", "scored", "open"])

    return run


def top_products(users: DataFrame, products: DataFrame, k: int = 10, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each user's ``k`` products with the largest dot product above 0, exactly:
    ``user_id``, ``rank``, ``product_id``, ``score``; ties go to the smaller
    product id. ``scored`` is the number of products tried for the user.

    ``users`` and ``products`` have an id and ``factors``, all of one length.
    """
    spark = users.sparkSession
    doubles = F.col("factors").cast("array<double>")
    length = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x))
    ranked = materialize(global_row_number(products.select("product_id", doubles.alias("factors"), length.alias("_length")),
                                           [F.desc("_length"), F.col("product_id")], "_place"))
    firsts = {r["_place"]: r["_length"] for r in ranked.where((F.col("_place") - 1) % block == 0).select("_place", "_length").collect()}
    left = users.select("user_id", doubles.alias("factors"), F.array_repeat(F.lit(0).cast("long"), k).alias("ids"),
                        F.array_repeat(F.lit(float("-inf")), k).alias("scores"), F.lit(0).cast("long").alias("scored"), F.lit(True).alias("open"))
    done = []
    for start in sorted(firsts):
        rows = ranked.where(F.col("_place").between(start, start + block - 1)).orderBy("_place").collect()
        part = spark.sparkContext.broadcast((np.array([r.product_id for r in rows]), np.array([r.factors for r in rows]),
                                             np.array([r._length for r in rows]), firsts.get(start + block, 0.0)))
        state = materialize(left.mapInArrow(_block(part, k), _STATE))
        done.append(state.where("NOT open"))
        left = state.where("open")
        if left.isEmpty():
            break
    found = left
    for finished in done:
        found = found.unionByName(finished)
    return found.select("user_id", "scored", F.posexplode(F.arrays_zip("ids", "scores")).alias("_place", "_best")) \
        .where(F.col("_best.scores") > 0) \
        .select("user_id", (F.col("_place") + 1).cast("int").alias("rank"), F.col("_best.ids").alias("product_id"), F.col("_best.scores").alias("score"), "scored")
