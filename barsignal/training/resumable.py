"""Gradient descent with periodic checkpoints, so that another process can resume training."""

from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from barsignal.small_tables import create_small_df
from barsignal.sources.keyed_table import KeyedTable
from barsignal.training.descent import GradientDescent, initial_state
from barsignal.training.epochs import DescentSettings, DescentState
from barsignal.training.passes import Objective, train

_SCHEMA = (
    "weights array<double>, bias double, next_rate double, epochs_run int, last_cost double, "
    "n_ties int, n_halvings int, settings string"
)


class ResumableDescent:
    """A training run that checkpoints its state to a directory. Partially written checkpoints are never read.

    Resuming gives the same result as an uninterrupted run, provided the examples are the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        settings: DescentSettings = DescentSettings(),
        objective: Objective = Objective(),
        save_every: int = 100,
    ):
        if save_every < 1:
            raise ValueError(f"save_every must be at least 1, not {save_every}")
        self.settings = settings
        self.objective = objective
        self.save_every = save_every
        self.states = KeyedTable(spark, checkpoint_dir, _SCHEMA, keys=[])
        self._fingerprint = repr([astuple(settings), astuple(objective)])

    def run(self, examples: DataFrame, stop_after: int | None = None) -> DescentState:
        """Resume from the latest checkpoint until training finishes or reaches ``stop_after`` total epochs."""
        stop_after = self.settings.max_epochs if stop_after is None else stop_after
        state = self._load()
        while state.epochs_run < stop_after and not state.is_finished(self.settings):
            checkpoint_epoch = min(state.epochs_run + self.save_every, stop_after)
            trainer = GradientDescent(
                self.settings, self.objective, state, checkpoint_epoch
            )
            train(examples, [trainer])
            if not trainer.n_rows:
                break
            state = trainer.state
            self._save(state)
        return state

    def _save(self, state: DescentState) -> None:
        (*weights, bias), *progress = state
        checkpoint_df = create_small_df(
            self.states.spark,
            [(weights, bias, *progress, self._fingerprint)],
            self.states.schema,
        )
        self.states.write_snapshot(state.epochs_run, checkpoint_df)

    def _load(self) -> DescentState:
        checkpoint = self.states.read().first()
        if checkpoint is None:
            return initial_state(self.settings, len(self.objective.features))
        weights, bias, *progress, fingerprint = checkpoint
        if fingerprint != self._fingerprint:
            raise ValueError(
                f"{self.states.path} holds a run with other settings: {fingerprint}"
            )
        return DescentState(np.array([*weights, bias]), *progress)
