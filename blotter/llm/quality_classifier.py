"""Train a document quality classifier from labels and use it to score a corpus."""

from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, pmod, struct

from blotter.llm.labels import sample_training_data
from blotter.llm.rows import add_struct_fields, make_row_udf, text_of
from blotter.llm.subword_model import SubwordModel, SubwordConfig
from blotter.storage.scratch import staging_scope

SHARD_ROWS = 1000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 6000,
    subwords: SubwordConfig = SubwordConfig(),
    dimensions: int = 8,
    merges: int = 2,
    steps_per_merge: int = 5000,
    learning_rate: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> SubwordModel:
    """Fit subword embeddings on the full text of at most ``max_training_rows`` labelled documents.

    The sample is hashed into shards of about a thousand texts. Executors run stochastic gradient
    descent on one shard each, and their models are averaged ``merges`` times (iterative parameter
    mixing). The model depends only on the sampled texts and labels, not on their partitioning.

    Null and conflicting labels are ignored, and texts are deduplicated. With no labels, the
    model scores every text 0.5.
    """
    model = SubwordModel.untrained(subwords, dimensions, seed)
    lr_schedule = np.linspace(
        learning_rate, 0, merges * steps_per_merge, endpoint=False
    )
    with staging_scope():
        sample = sample_training_data(
            docs, labels, label_column, max_training_rows, id_column, text_column
        )
        if num_shards := -(-sample.count() // SHARD_ROWS):
            sharded = sample.withColumn("shard", pmod(F.hash("text"), lit(num_shards)))
            for i, learning_rates in enumerate(np.split(lr_schedule, merges)):
                model = _train_and_average_shards(
                    sharded.repartitionById(num_shards, "shard"),
                    model,
                    learning_rates,
                    seed + i,
                )
    return model


def score_quality(
    docs: DataFrame, model: SubwordModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, using only each document's full text.

    Null texts are scored as empty, and identical texts get the same score. Empty input gives empty
    output, and an existing ``score`` column is overwritten. Broadcasts one weight per hash bucket
    and requires no shuffle.
    """
    broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(
        model.bucket_log_odds()
    )
    subwords = model.subwords

    def make_scorer():
        log_odds = broadcast_log_odds.value
        return lambda text: float(
            log_odds.take(subwords.buckets(text)).mean(dtype=np.float64)
        )

    log_odds = make_row_udf(make_scorer, "double")(text_of(text_column))
    return add_struct_fields(docs, struct((1 / (1 + exp(-log_odds))).alias("score")))


def _train_and_average_shards(
    shards: DataFrame, model: SubwordModel, learning_rates: np.ndarray, seed: int
) -> SubwordModel:
    broadcast_weights = shards.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )
    subwords = model.subwords

    def train_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by(
            [("text", "ascending"), ("label", "ascending")]
        ).to_pydict()
        replica = SubwordModel(subwords, *deepcopy(broadcast_weights.value))
        replica.descend(ordered["text"], ordered["label"], learning_rates, seed)
        layers = {
            "embeddings": [replica.embeddings.tobytes()],
            "output": [replica.output.tobytes()],
        }
        return pa.table({"shard": shard["shard"][:1], **layers})

    trained = shards.groupBy("shard").applyInArrow(
        train_shard, "shard int, embeddings binary, output binary"
    )
    results = trained.toArrow().sort_by("shard")
    broadcast_weights.unpersist()

    def average_layer(layer: str, template: np.ndarray) -> np.ndarray:
        total = sum(
            np.frombuffer(value.as_buffer(), template.dtype) for value in results[layer]
        )
        return (total / len(results)).reshape(template.shape)

    return SubwordModel(
        subwords,
        average_layer("embeddings", model.embeddings),
        average_layer("output", model.output),
    )
