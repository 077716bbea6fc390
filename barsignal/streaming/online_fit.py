"""Train a model incrementally on a stream of labelled examples."""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from barsignal.folders import materialize
from barsignal.functions.sql import project
from barsignal.operators.examples import numbered_columns, filter_training_examples
from barsignal.operators.scoring import LogisticModel
from barsignal.small_tables import create_small_df
from barsignal.sources.keyed_table import KeyedTable, Partitioning
from barsignal.sources.tables import SCHEMAS
from barsignal.streaming.base import UpsertJob
from barsignal.training.likelihood import MaxLikelihood, Prior
from barsignal.training.passes import Objective, train

# IDs increase over time, so a micro-batch touches few ID ranges. The modulo bounds the number of partitions.
_BY_ID_RANGE = Partitioning("example_id", f"pmod(example_id DIV {1 << 26}, 1024)")


class OnlineTraining(UpsertJob):
    """Updates a saved model with each micro-batch of labelled examples, deduplicated by ``example_id``.

    Earlier examples are never reread. They are summarised by the Hessian of their loss, which acts as
    the prior precision of the coefficients when the next batch is fitted (an online Laplace
    approximation). The model therefore stays close to a full-batch fit, regardless of batch
    boundaries, and needs no learning rate.

    The result is one saved model, usable with ``predict_with_saved_models``, with additional columns:
    ``n_batches`` and ``n_examples`` trained on so far; ``loss_before`` and ``loss_after``, the examples'
    mean log loss just before and just after training on their batch; and ``curvature``, the Hessian.

    Args:
        start: The initial model.
        prior_precision: The precision of the initial prior, which regularises the coefficients towards ``start``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: LogisticModel = LogisticModel.untrained(),
        prior_precision: float = 1.0,
        model_id: int = 1,
        model_name: str = "online",
    ):
        super().__init__(spark, folder)
        metrics_ddl = (
            "n_batches bigint, n_examples bigint, loss_before double, loss_after double"
        )
        schema = (
            f"{SCHEMAS['saved_models']}, {metrics_ddl}, curvature array<array<double>>"
        )
        self.model = KeyedTable(spark, f"{folder}/model", schema, ["model_id"])
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen",
            "example_id bigint",
            ["example_id"],
            partitioning=_BY_ID_RANGE,
        )
        self._features = numbered_columns("x", len(start.weights))
        curvature = (prior_precision * np.eye(len(start.weights) + 1)).tolist()
        values = (
            model_id,
            model_name,
            start.weights,
            start.bias,
            start.threshold,
            0,
            0,
            0.0,
            0.0,
            curvature,
        )
        self._start = Row(*self.model.schema.names)(*values)

    def result(self) -> DataFrame:
        return self.model.read()

    def _messages(self, examples: DataFrame) -> DataFrame:
        return project(examples, "example_id", "symbol", "buy_label", "features")

    def _absorb(self, examples: DataFrame, batch_id: int) -> None:
        valid_df = project(
            filter_training_examples(examples, len(self._features)),
            "example_id",
            "buy_label",
            *self._features,
        )
        if batch_id > 0:
            seen_ids_df = self.seen.read(
                batch_id - 1, within=project(examples, "example_id")
            )
            valid_df = valid_df.join(seen_ids_df, "example_id", "anti")
        new_examples_df = materialize(valid_df, "online-batch")
        self.seen.write_changes(batch_id, new_examples_df)

        previous = self.model.read(as_of=batch_id - 1).first() or self._start
        prior = Prior(
            np.array([*previous.weights, previous.bias]), np.array(previous.curvature)
        )
        trainer = MaxLikelihood(Objective(self._features), fit_bias=True, prior=prior)
        train(new_examples_df, [trainer])
        if not trainer.n_rows:
            return

        n_examples = previous.n_examples + trainer.n_rows
        updated = previous.asDict() | {
            "weights": trainer.model.weights,
            "bias": trainer.model.bias,
            "n_batches": previous.n_batches + 1,
            "n_examples": n_examples,
            "loss_before": (
                previous.n_examples * previous.loss_before
                + trainer.n_rows * trainer.start_loss
            )
            / n_examples,
            "loss_after": (
                previous.n_examples * previous.loss_after
                + trainer.n_rows * trainer.loss
            )
            / n_examples,
            "curvature": trainer.posterior.curvature.tolist(),
        }
        self.model.write_snapshot(
            batch_id, create_small_df(self.spark, [updated.values()], self.model.schema)
        )
