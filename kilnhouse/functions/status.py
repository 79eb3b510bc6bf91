"""Order statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order lifecycle statuses, in sequence. Sources also send other values; string matching is exact.
STATUSES = ("created", "in progress", "delivery", "done")
*OPEN_STATUSES, DONE = STATUSES


def is_done(status_col: str = "order_status") -> Column:
    """Return true for a completed order and false otherwise, including for a null status."""
    return F.expr(f"{status_col} <=> '{DONE}'")


def status_to_stage(status_col: str = "order_status") -> Column:
    """Map a status to its 1-based position in `STATUSES`, or 0 if it is null or unknown."""
    return F.coalesce(
        F.array_position(F.lit(list(STATUSES)), F.col(status_col)), F.lit(0)
    ).cast("int")


def stage_to_status(stage: Column) -> Column:
    """Map a 1-based position in `STATUSES` to its status, or null for 0."""
    return F.get(F.lit(list(STATUSES)), stage - 1)


def status_counts() -> dict[str, Column]:
    """Build aggregates that count orders by status. Null statuses are excluded; unknown ones count as not done."""
    conditions = {name.replace(" ", "_"): f"= '{name}'" for name in STATUSES} | {
        "not_done": f"!= '{DONE}'"
    }
    return {
        f"count_order_{name}": F.expr(f"count_if(order_status {cond})")
        for name, cond in conditions.items()
    }
