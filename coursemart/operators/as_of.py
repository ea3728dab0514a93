"""Point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coursemart.operators.sequences import Sequences
from coursemart.session import materialize_as_parquet


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state: Column,
) -> DataFrame:
    """Add to each event its key's state as of the event time (``known``) and its ``final`` state.

    ``state`` is a struct over ``observations``, ordered by its first field. ``known`` is the
    maximum state observed at or before the event's ``time_col``, and ``final`` is the overall
    maximum. Each input must have a ``seq`` column that is unique within that input.

    Both inputs are unioned into one timeline per key, so this processes n + m rows, not n * m.
    """
    states_df = observations.select(*keys, time_col, "seq", state.alias("_state"))
    timeline_df = states_df.unionByName(events, allowMissingColumns=True).withColumn(
        "_is_event", col("_state").isNull()
    )
    return (
        Sequences.of_stored(
            materialize_as_parquet(timeline_df), keys, [time_col, "_is_event", "seq"]
        )
        .with_running_max("known", col("_state"))
        .with_overall("final", F.max("_state"))
        .rows()
        .where("_is_event")
        .drop("_state", "_is_event")
    )
