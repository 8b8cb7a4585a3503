"""Build a project's models in dependency order and run their data tests."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, Row

from tablewright.cluster import run_in_parallel
from tablewright.operators.checks import (
    FAILED_TESTS,
    Check,
    Relationship,
    Singular,
    Suite,
    TraceableCheck,
    flag_rows,
    run_checks,
)
from tablewright.operators.snapshots import SnapshotRule
from tablewright.operators.upsert import MergeRule
from tablewright.plans.incremental import run_incremental
from tablewright.plans.seed import load_seed_file
from tablewright.plans.snapshot import run_snapshot
from tablewright.sqltext import Names, literal, validate_choice, quote
from tablewright.tables import KeyedTable, Warehouse
from tablewright.tables.warehouse import referenced_relations

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunContext:
    """Context shared by all models in a build."""

    warehouse: Warehouse
    started_at: datetime
    full_refresh: bool = False


@dataclass(frozen=True)
class Model(ABC):
    """Base class for a relation in a project.

    Attributes:
        needs: Names of the upstream models that this model reads.
        after: Names of additional models or rules that must pass before this model is built.
        settings: Extra keyword arguments for its ``KeyedTable``, such as a layout or a contract.
    """

    name: str
    needs: Sequence[str] = field(default=(), kw_only=True)
    after: Sequence[str] = field(default=(), kw_only=True)
    checks: Sequence[Check] = field(default=(), kw_only=True)
    settings: Mapping[str, object] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def store(self, context: RunContext) -> None:
        """Create or update the relation."""

    @property
    def inputs(self) -> list[str]:
        """Names of the models that must be built before this one."""
        return [*self.needs, *self.after]

    @property
    def parents(self) -> list[str]:
        """Names of the models that must be built before this one's relationship tests run."""
        return [
            check.to
            for check in self.checks
            if _references_parent_by_name(check) and check.to != self.name
        ]

    def rows_under_test(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.name)


@dataclass(frozen=True)
class QueryModel(Model):
    """A model defined by a query over other models.

    Attributes:
        query: Spark SQL in which ``{{name}}`` references another model, or a function that takes
            one DataFrame per model in ``needs``, in that order.
    """

    query: str | Callable[..., DataFrame]

    @property
    def inputs(self) -> list[str]:
        refs = referenced_relations(self.query) if isinstance(self.query, str) else []
        return super().inputs + refs

    def _rows(self, warehouse: Warehouse, *leading_args: DataFrame | None) -> DataFrame:
        if isinstance(self.query, str):
            return warehouse.sql(self.query)
        return self.query(*leading_args, *map(warehouse.read, self.needs))


@dataclass(frozen=True)
class Source(Model):
    """Externally managed Parquet, ORC or JSON files, exposed as a view for models and tests."""

    path: str
    file_format: str = "parquet"

    def store(self, context: RunContext) -> None:
        file_relation = f"{quote(self.file_format)}.{quote(self.path)}"
        context.warehouse.create_view(self.name, f"SELECT * FROM {file_relation}")


@dataclass(frozen=True)
class SeedFile(Model):
    """A table loaded from CSV. Column types are inferred unless declared."""

    path: str
    key: Names | None = None
    column_types: Mapping[str, object] | None = None

    def store(self, context: RunContext) -> None:
        args = (self.name, self.path, self.key, self.column_types)
        load_seed_file(context.warehouse, *args, **self.settings)


@dataclass(frozen=True)
class View(QueryModel):
    """A SQL query stored as a view."""

    query: str

    def store(self, context: RunContext) -> None:
        context.warehouse.create_view(self.name, self.query)


@dataclass(frozen=True)
class Table(QueryModel):
    """A keyed table that is overwritten on every build."""

    key: Names
    rule: MergeRule | None = None

    def store(self, context: RunContext) -> None:
        table = KeyedTable(context.warehouse, self.name, self.key, **self.settings)
        _apply_ttl(table.write(self._rows(context.warehouse), self.rule), context)


@dataclass(frozen=True)
class Incremental(QueryModel):
    """A keyed table that is updated incrementally with upserts.

    A callable ``query`` receives the existing rows, or None, as its first argument.

    Attributes:
        later: SQL to use instead of ``query`` on incremental runs. It may reference the model
            itself to identify new rows.
    """

    key: Names
    rule: MergeRule = MergeRule()
    staging: str = "view"
    later: str | None = None

    @property
    def inputs(self) -> list[str]:
        refs = referenced_relations(self.later or "")
        return super().inputs + [name for name in refs if name != self.name]

    def store(self, context: RunContext) -> None:
        table = KeyedTable(context.warehouse, self.name, self.key, **self.settings)

        def build_query(existing_df: DataFrame | None) -> DataFrame:
            if self.later and existing_df is not None:
                return context.warehouse.sql(self.later)
            return self._rows(context.warehouse, existing_df)

        run_incremental(
            table,
            build_query,
            self.rule,
            staging=self.staging,
            full_refresh=context.full_refresh,
        )
        _apply_ttl(table, context)


@dataclass(frozen=True)
class Snapshot(QueryModel):
    """An SCD Type 2 history of a query's rows. It is preserved on a full refresh."""

    rule: SnapshotRule

    def store(self, context: RunContext) -> None:
        table = KeyedTable(
            context.warehouse, self.name, [self.rule.columns.id], **self.settings
        )
        source_df = self._rows(context.warehouse)
        _apply_ttl(
            run_snapshot(table, source_df, self.rule, context.started_at), context
        )


@dataclass(frozen=True)
class Rule(QueryModel):
    """A data test over any number of models, defined by a query that returns the failing rows.

    It is not materialized. In a gated build, a failure skips the models that list it in ``after``.
    """

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "checks", [Singular(self.name, lambda failures_df: failures_df)]
        )

    def store(self, context: RunContext) -> None:
        """Do nothing, since rules are not materialized."""

    def rows_under_test(self, warehouse: Warehouse) -> DataFrame:
        return self._rows(warehouse)


@dataclass(frozen=True)
class BuildResult:
    """The model outcomes and test results of a build.

    Attributes:
        outcomes: Each model's status: ``passed``, ``failed`` (built, but a test failed) or
            ``skipped``.
        verdicts: One result row per executed test, as returned by ``run_checks``.
    """

    warehouse: Warehouse
    models: Sequence[Model]
    outcomes: Mapping[str, str]
    verdicts: Sequence[Row]

    def summary(self, model_names: Iterable[str] | None = None) -> DataFrame:
        """Return each model's outcome, row count and number of rows that fail a test."""
        selected_names = set(self.outcomes if model_names is None else model_names)
        summaries = (
            self._summarize(model)
            for model in self.models
            if model.name in selected_names
        )
        return reduce(DataFrame.union, summaries)

    def _summarize(self, model: Model) -> DataFrame:
        outcome = self.outcomes[model.name]
        label_exprs = [
            f"{literal(model.name)} AS relation_name",
            f"{literal(outcome)} AS outcome",
        ]
        if outcome == "skipped":
            null_metric_exprs = [
                "bigint(NULL) AS row_count",
                "bigint(NULL) AS bad_rows",
            ]
            return self.warehouse.spark.sql(
                f"SELECT {', '.join(label_exprs + null_metric_exprs)}"
            )
        failed_check_keys = {
            (r.model_name, r.column_name, r.test_name)
            for r in self.verdicts
            if r.failures
        }
        suite = _build_suite(self.warehouse, model)
        traceable_checks = [
            check for check in suite.checks if isinstance(check, TraceableCheck)
        ]
        failed_checks = [
            check
            for check in traceable_checks
            if (model.name, check.column, check.name) in failed_check_keys
        ]
        return flag_rows(suite.rows, failed_checks).selectExpr(
            *label_exprs,
            "count(*) AS row_count",
            f"count_if(size({FAILED_TESTS}) > 0) AS bad_rows",
        )


def build(
    warehouse: Warehouse,
    models: Sequence[Model],
    *,
    tests: str = "report",
    run_at: datetime | None = None,
    full_refresh: bool = False,
) -> BuildResult:
    """Build and test the models, each of which must be listed after its dependencies.

    Independent models are built in parallel. Every step is idempotent, so an interrupted build can
    simply be rerun.

    Args:
        tests: ``report`` runs all tests at the end and logs the failures. ``gate`` tests each model
            before its downstream models are built and skips them if it fails, leaving their data
            from earlier builds in place. ``skip`` runs no tests.
    """
    validate_choice(tests, ("report", "gate", "skip"), "tests")
    context = RunContext(warehouse, run_at or datetime.now(timezone.utc), full_refresh)
    outcomes = {model.name: "skipped" for model in models}
    test_results, untested_models = [], []
    layers = _topological_layers(models)
    for layer in layers:
        ready_models = []
        for model in layer:
            inputs_passed = all(outcomes[name] == "passed" for name in model.inputs)
            if inputs_passed and all(
                outcomes[name] != "skipped" for name in model.parents
            ):
                outcomes[model.name] = "passed"
                ready_models.append(model)
        run_in_parallel(
            warehouse.spark, [partial(model.store, context) for model in ready_models]
        )

        untested_models += [
            model for model in ready_models if model.checks and tests != "skip"
        ]
        if untested_models and (tests == "gate" or layer is layers[-1]):
            test_results += check_models(warehouse, untested_models).collect()
            outcomes |= {
                result.model_name: "failed"
                for result in test_results
                if result.failures
            }
            untested_models = []
    for result in test_results:
        level = logging.WARNING if result.failures else logging.INFO
        test_target = ".".join(filter(None, result[:2]))
        log.log(level, "%s: %s found %d failure(s): %s", test_target, *result[2:])
    return BuildResult(warehouse, models, outcomes, test_results)


def check_models(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Run the models' tests on existing data and return the results, without building anything."""
    return run_checks(
        _build_suite(warehouse, model) for model in models if model.checks
    )


def _topological_layers(models: Sequence[Model]) -> list[list[Model]]:
    depths: dict[str, int] = {}
    for model in models:
        missing_deps = [
            name for name in (*model.inputs, *model.parents) if name not in depths
        ]
        if missing_deps or model.name in depths:
            raise ValueError(
                f"list {model.name} once, and after the models it needs: {missing_deps}"
            )
        min_depths = [depths[name] + 1 for name in model.inputs] + [
            depths[n] for n in model.parents
        ]
        depths[model.name] = max(min_depths, default=0)
    levels = sorted(set(depths.values()))
    return [
        [model for model in models if depths[model.name] == level] for level in levels
    ]


def _build_suite(warehouse: Warehouse, model: Model) -> Suite:
    checks = [
        (
            replace(check, to=warehouse.read(check.to))
            if _references_parent_by_name(check)
            else check
        )
        for check in model.checks
    ]
    return Suite(model.name, model.rows_under_test(warehouse), checks)


def _references_parent_by_name(check: Check) -> bool:
    return isinstance(check, Relationship) and isinstance(check.to, str)


def _apply_ttl(table: KeyedTable, context: RunContext) -> None:
    if table.ttl:
        table.expire(context.started_at)
