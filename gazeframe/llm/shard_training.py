"""Distributed training of the window network, with results that are independent of input partitioning.

Documents are assigned to fixed-size shards by a hash of their id and text. In each round, every shard of that
round trains a copy of the current network and optimiser state on all its words, in an order determined by the
hashes. The results are averaged by tree aggregation, so only the final average is collected to the driver. The
first round has a single shard, so that later shards start from a shared embedding space. Each subsequent round
has several times as many shards, so even a large corpus needs few rounds.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import iter_slices
from gazeframe.llm.repeats import deduplicate_by_key
from gazeframe.llm.window_network import AdagradTrainer, Network, init_network
from gazeframe.llm.words import ALPHANUMERIC, split_words
from gazeframe.operators.groups import measure
from gazeframe.sources.scratch import new_scratch_path

_FAN_IN = 8
_RESULT_SCHEMA = "shard long, weight long, learner binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Subwords are hashed to ``n_pieces`` embeddings of size ``width``, which must be even. The context window
    covers ``reach`` words on each side. A shard holds about ``shard_bytes`` of text, and the number of shards
    grows by a factor of ``growth`` per round. Tasks keep the counts of at most ``max_held_words`` words in
    memory and get the rest through a join, which bounds memory use without affecting the scores.
    """

    n_hidden: int = 16
    width: int = 12
    n_pieces: int = 1 << 17
    reach: int = 2
    n_epochs: int = 1
    learning_rate: float = 0.15
    shard_bytes: int = 10_000_000
    growth: int = 6
    seed: int = 0
    max_held_words: int = 500_000

    def __post_init__(self) -> None:
        if self.width % 2 or self.reach < 1 or self.growth < 2:
            raise ValueError(
                "width must be even, reach at least 1 and growth at least 2"
            )

    def rounds(self, n_shards: int) -> list[range]:
        """Return the range of shard ids for each training round."""
        boundaries = [0]
        while boundaries[-1] < n_shards:
            boundaries.append(min(boundaries[-1] * self.growth + 1, n_shards))
        return [range(*bounds) for bounds in pairwise(boundaries)]


def _materialize_rounds(
    texts: DataFrame, config: TrainingConfig
) -> list[tuple[DataFrame, int]]:
    """Return each round's documents, with a zero-based ``shard`` column, and its shard count.

    The documents are written partitioned by round, so each round reads only its own partition.
    """
    keyed = texts.select(F.xxhash64("id", "text").alias("key"), "text")
    counts = keyed.groupBy("key").agg(
        F.count("*").alias("load"), F.max(F.octet_length("text") + 1).alias("size")
    )
    counts = measure(counts, total="coalesce(sum(size), 0)")
    rounds = config.rounds(math.ceil(counts.facts["total"] / config.shard_bytes))
    if not rounds:
        return []
    shard = F.pmod("key", F.lit(rounds[-1].stop))
    round_id = sum(
        ((shard >= shards.start).cast("int") for shards in rounds[1:]), F.lit(0)
    )
    assigned = deduplicate_by_key(keyed, counts.df, "key", [F.col("text")]).withColumn(
        "round", round_id
    )
    spark = texts.sparkSession
    path = new_scratch_path(texts.sparkSession)
    assigned.write.partitionBy("round").parquet(path)
    stored = spark.read.schema(assigned.schema).parquet(path)
    return [
        (
            stored.filter(F.col("round") == i).select(
                "key", "text", (shard - shards.start).alias("shard")
            ),
            len(shards),
        )
        for i, shards in enumerate(rounds)
    ]


def _serialize_shard_result(shard: int, weight: int, state: np.ndarray) -> pa.Table:
    """Serialize a flattened trainer state as a single row for the next level of the tree aggregation."""
    return pa.table(
        {
            "shard": [shard],
            "weight": [weight],
            "learner": [state.astype(np.float32).tobytes()],
        }
    )


def _train_shard(
    start: AdagradTrainer, rate: float, seed: int, shard: pa.Table
) -> pa.Table:
    trainer = start.filled_from(start.flattened())
    texts = shard.sort_by("key")["text"].combine_chunks()
    token_batches = (
        split_words(texts[rows], ALPHANUMERIC) for rows in iter_slices(texts)
    )
    encoded = np.hstack([trainer.network.spell_texts(batch) for batch in token_batches])
    trainer.learn(encoded, rate, seed)
    return _serialize_shard_result(
        shard["shard"][0].as_py(), encoded.shape[1], trainer.flattened()
    )


def _average_shard_results(results: pa.Table) -> pa.Table:
    shards = results["shard"].to_numpy()
    weights = results["weight"].to_numpy()
    average = 0.0
    for i in np.argsort(shards):
        average += (
            weights[i]
            / weights.sum()
            * np.frombuffer(results["learner"][i].as_buffer(), np.float32)
        )
    return _serialize_shard_result(
        int(shards[0]) // _FAN_IN, int(weights.sum()), average
    )


def _apply_per_shard_group(
    df: DataFrame, n_groups: int, group_size: int, func: Callable
) -> DataFrame:
    """Apply ``func`` to each group of ``group_size`` consecutive shards.

    Groups are partitioned by id, because hash partitioning would put several of them in the same task.
    """
    df = df.withColumn("task", F.expr(f"int(shard div {group_size})")).repartitionById(
        n_groups, "task"
    )
    return df.groupBy("task").applyInArrow(lambda group: func(group), _RESULT_SCHEMA)


def _train_round(
    trainer: AdagradTrainer, documents: DataFrame, n_shards: int, rate: float, seed: int
) -> AdagradTrainer:
    results = _apply_per_shard_group(
        documents, n_shards, 1, partial(_train_shard, trainer, rate, seed)
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _FAN_IN)
        results = _apply_per_shard_group(
            results, n_shards, _FAN_IN, _average_shard_results
        )
    averaged = results.collect()
    return (
        trainer.filled_from(np.frombuffer(averaged[0].learner, np.float32))
        if averaged
        else trainer
    )


def train_network(texts: DataFrame, config: TrainingConfig) -> Network:
    """Train the network by masking and predicting every word in ``texts``.

    The input must have ``id`` and ``text`` columns, and is deduplicated on the pair.
    """
    network = init_network(
        config.n_pieces, config.width, config.n_hidden, config.reach, config.seed
    )
    trainer = AdagradTrainer.starting_from(network)
    for step, (documents, n_shards) in enumerate(
        _materialize_rounds(texts, config) * config.n_epochs
    ):
        trainer = _train_round(
            trainer, documents, n_shards, config.learning_rate, config.seed + step
        )
    return trainer.network
