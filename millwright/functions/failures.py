"""Machine tool failure modes and the physical rules that predict them."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from millwright.functions.numbers import finite

# Tool wear, heat dissipation, power, overstrain and random failure, in order of precedence.
FAILURE_MODES = ("TWF", "HDF", "PWF", "OSF", "RNF")


def first_failure_code(flags: Mapping[str, Column]) -> Column:
    """Return the first failure code whose flag is true, or null if there is none."""
    return coalesce(*[when(flag, code) for code, flag in flags.items()])


def power_watts() -> Column:
    """Compute a cycle's mechanical power in watts, or null if torque or speed is missing."""
    return finite("torque_nm") * finite("rotational_speed_rpm") * 2 * math.pi / 60


@dataclass(frozen=True)
class FailureRules:
    """Thresholds for the four physical rules. Each rule evaluates to null (unknown) if an input is missing."""

    worn_minutes: tuple[float, float] = (200, 240)
    min_cooling_kelvin: float = 8.6
    min_cooling_rpm: float = 1380
    safe_watts: tuple[float, float] = (3500, 9000)
    max_strain: Mapping[str, float] = field(
        default_factory=lambda: {"L": 11_000, "M": 12_000, "H": 13_000}
    )

    def tool_wear(self) -> Column:
        """Check whether tool wear is within the range where tools fail."""
        return finite("tool_wear_min").between(*self.worn_minutes)

    def heat_dissipation(self) -> Column:
        """Check whether the process-to-air temperature difference and spindle speed are both too low for cooling."""
        temp_diff = finite("process_temperature_k") - finite("air_temperature_k")
        speed = finite("rotational_speed_rpm")
        is_overheating = (temp_diff < self.min_cooling_kelvin) & (
            speed < self.min_cooling_rpm
        )
        return when(temp_diff.isNotNull() & speed.isNotNull(), is_overheating)

    def power(self) -> Column:
        """Check whether the cycle's power is outside the safe range."""
        return ~power_watts().between(*self.safe_watts)

    def overstrain(self) -> Column:
        """Check whether wear times torque exceeds the product type's limit; null for unknown types."""
        limits = [
            when(col("product_type") == type_code, limit)
            for type_code, limit in self.max_strain.items()
        ]
        return finite("tool_wear_min") * finite("torque_nm") > coalesce(*limits)

    def by_code(self) -> dict[str, Column]:
        """Return all four rules, keyed by the failure code they predict."""
        return {
            "TWF": self.tool_wear(),
            "HDF": self.heat_dissipation(),
            "PWF": self.power(),
            "OSF": self.overstrain(),
        }


STANDARD_RULES = FailureRules()
