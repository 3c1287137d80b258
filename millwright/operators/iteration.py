"""Iterate many independent groups in parallel until each converges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.operators.unions import union_by_name
from millwright.scratch import materialize


def iterate_until_converged(
    state_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame], max_steps: int
) -> DataFrame:
    """Apply ``step_fn`` to the rows of ``state_df`` where ``settled`` is false, until none remain.

    Each state is materialized to shared storage to truncate lineage, so a lost executor costs at most one step.
    """
    converged_dfs = []
    for _ in range(max_steps + 1):
        materialized_df = materialize(state_df, "iteration")
        converged_dfs.append(materialized_df.where(col("settled")))
        unconverged_df = materialized_df.where(~col("settled"))
        if unconverged_df.isEmpty():
            return union_by_name(converged_dfs).drop("settled")
        state_df = step_fn(unconverged_df)
    raise RuntimeError(f"Some groups have not settled after {max_steps} steps")
