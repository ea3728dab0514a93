"""Persistent lookup tables that fetch missing keys from a service."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from coursemart.operators.answers import (
    FAILED,
    flatten_holiday_answers,
    flatten_postal_answers,
)
from coursemart.operators.joins import broadcast_if_small
from coursemart.schemas import HOLIDAY_LOOKUP, INT, POSTAL_LOOKUP, STRING, build_schema
from coursemart.session import observe_aggregate
from coursemart.sources.published import LogTable, PublishedTable, empty_table
from coursemart.sources.services import Service

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupSpec:
    """A lookup's schema (key column first) and the function that flattens its service responses."""

    schema: StructType
    flatten: Callable[[DataFrame], DataFrame]


POSTAL_CODES = LookupSpec(POSTAL_LOOKUP, flatten_postal_answers)
HOLIDAY_YEARS = LookupSpec(HOLIDAY_LOOKUP, flatten_holiday_answers)


@dataclass(frozen=True)
class RefreshResult:
    """A lookup's cached entries, the responses for its missing keys, and its ``size`` once saved."""

    known: DataFrame
    was_intact: bool
    answers: DataFrame
    asked: int
    failures: int
    size: int | None = None

    @property
    def new_entries(self) -> DataFrame:
        """The entries built from the responses, excluding failures."""
        return self.answers.where(col("outcome") != FAILED).select(*self.known.columns)

    @property
    def entries(self) -> DataFrame:
        """The cached and new entries. After saving, they are read back from storage."""
        return self.known.union(self.new_entries) if self.size is None else self.known

    @property
    def added(self) -> DataFrame:
        """The keys added to the lookup."""
        return self.new_entries.select(self.known.columns[0])

    @property
    def failed(self) -> DataFrame:
        """The keys that could not be resolved, with a broadcast hint if the set is small."""
        keys = self.answers.where(col("outcome") == FAILED).select(
            self.known.columns[0]
        )
        return broadcast_if_small(keys, self.failures)


class Lookup:
    """A lookup table in ``folder``, seeded with ``initial``. Entries never change or expire."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: LookupSpec,
        service: Service,
        initial: DataFrame | None = None,
    ):
        self.key = spec.schema.names[0]
        self._kind = spec
        self._service = service
        if initial is not None:
            initial = initial.select(
                *(col(f.name).cast(f.dataType) for f in spec.schema)
            )
        response_schema = build_schema(
            spec.schema[:1], build_schema(outcome=STRING, requests=INT), spec.schema
        )
        self._entries = LogTable(spark, f"{folder}/entries", spec.schema, initial)
        self._answers = PublishedTable(spark, f"{folder}/answers", response_schema)

    def entries(self) -> DataFrame:
        """Return the stored entries. A corrupt lookup reads as empty, as it can be refetched."""
        return self._known(self._entries.is_intact())

    def ask(self, keys: DataFrame) -> DataFrame:
        """Query the service for the distinct ``keys``, cached or not, and store the responses.

        Returns the stored copy, so evaluating the result sends no further requests.
        """
        self._ask(keys, earlier_rounds=0)
        return self._answers.read()

    def resolve(self, required_df: DataFrame, earlier_rounds: int = 0) -> RefreshResult:
        """Fetch the uncached keys in ``required_df`` as `ask` does, without modifying the lookup.

        ``earlier_rounds`` tells the service how many times these keys have already failed.
        """
        is_intact = self._entries.is_intact()
        cached_df = self._known(is_intact)
        missing_df = (
            required_df.select(self.key)
            .dropna()
            .distinct()
            .join(cached_df, self.key, "left_anti")
        )
        key_count, failure_count = self._ask(missing_df, earlier_rounds)
        return RefreshResult(
            cached_df, is_intact, self._answers.read(), key_count, failure_count
        )

    def save(self, result: RefreshResult) -> RefreshResult:
        """Store the new entries from the last `resolve`. Stored entries are not rewritten."""
        if not (result.was_intact and self._entries.locations()):
            self._entries.replace(result.entries)
        elif result.asked > result.failures:
            self._entries.append(result.new_entries)
        return replace(
            result, known=self._entries.read(), size=self._entries.stored_rows()
        )

    def refresh(self, required_df: DataFrame, earlier_rounds: int = 0) -> RefreshResult:
        """Run `resolve`, then `save`. Failed keys are left for a later run."""
        return self.save(self.resolve(required_df, earlier_rounds))

    def add(self, entries_df: DataFrame) -> int:
        """Insert entries with new keys, bypassing the service, and return the lookup's size."""
        return self._entries.replace(self._extended(entries_df))

    @staticmethod
    def add_together(
        entries_by_lookup: Mapping["Lookup", DataFrame], folder: str
    ) -> None:
        """Add entries to several lookups atomically; see `PublishedTable.replace_together`."""
        dfs_by_table = {
            lookup._entries: lookup._extended(df)
            for lookup, df in entries_by_lookup.items()
        }
        PublishedTable.replace_together(dfs_by_table, folder)

    def _known(self, is_intact: bool) -> DataFrame:
        if is_intact:
            return self._entries.read()
        log.warning(
            "The lookup at %s is corrupt and is treated as empty", self._entries.path
        )
        return empty_table(self._entries.spark, self._kind.schema)

    def _extended(self, df: DataFrame) -> DataFrame:
        cached_df = self.entries()
        return cached_df.union(
            df.join(cached_df, self.key, "left_anti").select(*cached_df.columns)
        )

    def _ask(self, keys: DataFrame, earlier_rounds: int) -> tuple[int, int]:
        responses_df = self._kind.flatten(
            self._service.answer(keys.select(self.key), earlier_rounds)
        )
        responses_df, get_failure_count = observe_aggregate(
            responses_df, count_if(col("outcome") == FAILED)
        )
        key_count = self._answers.replace(responses_df)
        if failure_count := key_count and get_failure_count():
            log.warning(
                "%d of %d keys failed; see %s",
                failure_count,
                key_count,
                self._answers.path,
            )
        return key_count, failure_count
