"""Lake layers computed on the fly from the input tables, for reports that do not need a persisted lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from assaylake.entities import ENTITIES, TRANSACTION, Entity
from assaylake.operators import validation
from assaylake.plans.gold import gold_dataset, build_gold_table, read_gold
from assaylake.plans.silver import write_silver
from assaylake.session import run_in_parallel
from assaylake.sources.lake import Lake
from assaylake.sources.tables import InputTables


class Layers(InputTables):
    """Exposes each layer as a lazy plan, so Spark can prune the columns a downstream report does not use."""

    def all_bronze(
        self, entities: Sequence[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.bronze(entity) for entity in entities}

    def typed(self, entity: Entity) -> DataFrame:
        return validation.cast_to_schema(self.bronze(entity), entity)

    def sound(self, entity: Entity) -> DataFrame:
        return validation.filter_valid_rows(self.typed(entity), entity)

    def classified(self, entity: Entity) -> DataFrame:
        return validation.classify(self.typed(entity), entity)

    def silver(self, entity: Entity) -> DataFrame:
        return validation.select_silver_rows(self.typed(entity), entity)

    def gold(self, entity: Entity) -> DataFrame:
        """Read the published gold table if the folder is a lake that has one; otherwise derive it from bronze."""
        lake = Lake(self.spark, self.folder)
        if lake.is_written(gold_dataset(entity)):
            return read_gold(lake, entity)
        return build_gold_table(self.silver(entity), entity)

    def facts(self) -> DataFrame:
        return self.gold(TRANSACTION)

    def lake_with_silver(self, entities: Sequence[Entity]) -> Lake:
        """Create a scratch lake with the given entities' silver tables, for jobs that read from silver."""
        lake = Lake.scratch(self.spark)
        run_in_parallel(
            self.spark,
            [
                partial(write_silver, lake, entity, self.silver(entity))
                for entity in entities
            ],
        )
        return lake
