"""Fit one topic model per document group, for many groups within the same Spark jobs.

Documents are shuffled once into blocks of bounded size, then joined to their group's vocabulary.

* Most groups fit in one block and are trained entirely within a task, with many groups per task.
* Larger groups are split across blocks. Each iteration joins the models to the blocks and then
  sums the per-block updates, for all large groups at once.

Initial weights depend only on the seed and group, and mini-batch sampling only on the seed and document,
so both paths produce the same model regardless of the input partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.skew import lookup
from crowdtopics.operators.topics.blocks import BlockTrainer
from crowdtopics.operators.topics.model import TERMS_PER_TOPIC
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources.scratch import measure, stage, stage_with_metrics

# Maximum tokens in a group fitted by a single task. At this size, fit time roughly equals the splitting overhead.
TOKENS_PER_BLOCK = 1_000_000
_BLOCKS_PER_TASK = 4
# Split groups use smaller blocks to reduce task skew, since every iteration waits for the slowest task.
_SPLIT_BLOCKS_PER_BLOCK = 6
_ITERATIONS_PER_STAGE = 5


def fit_per_group(
    documents: DataFrame,
    vocabularies: DataFrame,
    group_col: str,
    key: str,
    settings: LdaSettings,
    terms_per_topic: int = TERMS_PER_TOPIC,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Fit a model for each ``group_col`` value that has a vocabulary. ``key`` is the document ID column.

    Returns one row per group with ``vocabulary_size`` and a ``topics`` array in topic order. Each element holds
    the topic's top ``terms``, their ``weights`` as probabilities, and its ``share`` of the total model weight.
    """
    documents = documents.where(F.size("tokens") > 0).select(
        F.col(group_col).alias("group"), F.xxhash64(key).alias("key"), "tokens"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("term_index", "term")))["term"]
    lexicons = vocabularies.groupBy(F.col(group_col).alias("group")).agg(
        sorted_terms.alias("lexicon")
    )
    trainer = BlockTrainer(
        settings, terms_per_topic, documents.schema["group"].dataType.simpleString()
    )

    n_tokens = F.col("n_tokens")
    group_sizes, small_group_metrics = measure(
        documents.groupBy("group").agg(F.sum(F.size("tokens")).alias("n_tokens")),
        n_tokens=F.zeroifnull(F.sum(F.when(n_tokens <= block_tokens, n_tokens))),
    )
    n_blocks = F.ceil(_SPLIT_BLOCKS_PER_BLOCK * n_tokens / block_tokens).alias(
        "n_blocks"
    )
    large_groups, large_group_metrics = stage_with_metrics(
        group_sizes.where(n_tokens > block_tokens).select("group", n_blocks),
        "large-groups",
        n_blocks=F.sum("n_blocks"),
    )
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores,
        math.ceil(
            small_group_metrics.get["n_tokens"] / (block_tokens * _BLOCKS_PER_TASK)
        ),
    )

    if large_group_metrics["n_blocks"]:
        lexicons = stage(lexicons, "lexicons")
        small_group_models = _fit_whole_groups(
            lookup(documents, large_groups, ["group"], "left_anti"),
            lexicons,
            trainer,
            n_partitions,
        )
        n_partitions = max(
            n_cores,
            math.ceil(large_group_metrics["n_blocks"] / _SPLIT_BLOCKS_PER_BLOCK),
        )
        large_group_models = _fit_split_groups(
            lookup(documents, large_groups, ["group"]),
            lexicons.join(large_groups, "group"),
            trainer,
            n_partitions,
        )
        models = small_group_models.unionByName(large_group_models)
    else:
        models = _fit_whole_groups(documents, lexicons, trainer, n_partitions)
    return models.withColumnRenamed("group", group_col)


def _fit_whole_groups(
    documents: DataFrame, lexicons: DataFrame, trainer: BlockTrainer, n_partitions: int
) -> DataFrame:
    blocks = _pack_documents(documents.repartition(n_partitions, "group")).withColumn(
        "n_blocks", F.lit(1)
    )
    inputs = blocks.join(
        lexicons.repartition(n_partitions, "group").hint("merge"), "group"
    )
    return inputs.mapInArrow(trainer.fit_whole_groups, trainer.ranked_schema)


def _fit_split_groups(
    documents: DataFrame, lexicons: DataFrame, trainer: BlockTrainer, n_partitions: int
) -> DataFrame:
    """Fit large groups by partitioning blocks round-robin, replicating models per partition and summing updates.

    Blocks stay cached in their partitions and form the probe side of a hash join with the models, so no
    iteration shuffles or sorts them. If an executor is lost, its partitions are recomputed from the staged table.
    """
    block_id = F.pmod("key", "n_blocks")

    def partition_by_block(df: DataFrame) -> DataFrame:
        partition_id = F.pmod(
            F.hash("group") + F.col("block"), F.lit(n_partitions)
        ).cast("int")
        return df.withColumn("task", partition_id).repartitionById(n_partitions, "task")

    def join_group_data(blocks: DataFrame, group_data: DataFrame) -> DataFrame:
        first_block_ids = F.explode(
            F.sequence(F.lit(0), F.least("n_blocks", F.lit(n_partitions)) - 1)
        )
        replicated = partition_by_block(
            group_data.withColumn("block", first_block_ids)
        ).drop("block", "n_blocks")
        return blocks.join(replicated.hint("shuffle_hash"), ["group", "task"])

    token_blocks = join_group_data(
        _pack_documents(
            partition_by_block(documents.withColumn("block", block_id)),
            "n_blocks",
            "task",
            "block",
        ),
        lexicons,
    )
    blocks = inputs = partition_by_block(
        stage(token_blocks.mapInArrow(trainer.count, trainer.counted_schema), "blocks")
    ).persist()

    summed_weights = vector_to_array(Summarizer.sum(array_to_vector("weights"))).alias(
        "weights"
    )
    try:
        # Materialize the cache first; until then, the planner cannot rely on its partitioning.
        blocks.count()
        for iteration in range(1, trainer.settings.n_iterations + 1):
            partial_weights = inputs.withColumn(
                "iteration", F.lit(iteration)
            ).mapInArrow(trainer.step, trainer.step_schema)
            models = partial_weights.groupBy("group", "n_blocks").agg(summed_weights)
            if (
                iteration % _ITERATIONS_PER_STAGE == 0
                or iteration == trainer.settings.n_iterations
            ):
                models = stage(models, "group-models")
            inputs = join_group_data(blocks, models)
    finally:
        blocks.unpersist()
    return models.join(lexicons.drop("n_blocks"), "group").mapInArrow(
        trainer.rank, trainer.ranked_schema
    )


def _pack_documents(documents: DataFrame, *block_cols: str) -> DataFrame:
    """Collect documents into one row per group, or per block if ``block_cols`` are given."""
    blocks = documents.groupBy("group", *block_cols).agg(
        F.collect_list(F.struct("key", "tokens")).alias("documents")
    )
    return blocks.withColumn("group_hash", F.xxhash64("group"))
