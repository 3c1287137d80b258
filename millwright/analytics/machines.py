"""Machine tool failure modes: rule-based predictions compared with recorded failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from millwright.feeds.machines import recorded_modes
from millwright.functions.columns import is_true, alias_columns
from millwright.functions.failures import STANDARD_RULES, FailureRules, power_watts
from millwright.functions.numbers import to_flag
from millwright.sources.inputs import read_input


def evaluate_rules(
    cycles: DataFrame, rules: FailureRules = STANDARD_RULES
) -> DataFrame:
    """Return each cycle's power and a boolean flag per failure rule."""
    flags = {f"{code.lower()}_rule": rule for code, rule in rules.by_code().items()}
    return cycles.select(
        "line_no", power_watts().alias("power_w"), *alias_columns(flags)
    )


def compute_rule_metrics(
    cycles: DataFrame, rules: FailureRules = STANDARD_RULES
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the recorded flag."""
    predicted = rules.by_code()
    actual = recorded_modes()
    pairs = {
        code: struct(rule.alias("rule"), actual[code].alias("flag"))
        for code, rule in predicted.items()
    }

    def build_confusion_matrix(code: str) -> Column:
        rule = col(code)["rule"]
        flag = col(code)["flag"]
        conditions = {
            "hits": rule & flag,
            "false_alarms": rule & ~flag,
            "misses": ~rule & flag,
            "clear": ~rule & ~flag,
            "undecided": rule.isNull() | flag.isNull(),
        }
        return _build_counts_struct(code, conditions)

    true_positives = col("hits")
    return _aggregate_by_code(
        cycles.select(*alias_columns(pairs)),
        [build_confusion_matrix(code) for code in predicted],
    ).withColumns(
        {
            "rule_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "rule_recall": try_divide(true_positives, true_positives + col("misses")),
        }
    )


def count_failure_modes(cycles: DataFrame) -> DataFrame:
    """Count cycles per recorded failure mode, plus 'ANY' and 'NONE', broken down by the overall failure flag."""
    mode_flags = {code: is_true(flag) for code, flag in recorded_modes().items()}
    flags_df = cycles.select(
        *alias_columns(mode_flags), to_flag("machine_failure").alias("target")
    )
    flags_df = flags_df.withColumn(
        "modes", sum(col(code).cast("int") for code in mode_flags)
    )
    mode_count = col("modes")
    target = col("target")

    def build_mode_counts(code: str, predicate: Column) -> Column:
        conditions = {
            "occurrences": predicate,
            "sole_mode": predicate & (mode_count == 1),
            "target_set": predicate & target,
            "target_clear": predicate & ~target,
            "target_missing": predicate & target.isNull(),
        }
        return _build_counts_struct(code, conditions)

    predicates = {
        **{code: col(code) for code in mode_flags},
        "ANY": mode_count > 0,
        "NONE": mode_count == 0,
    }
    return _aggregate_by_code(
        flags_df,
        [build_mode_counts(code, predicate) for code, predicate in predicates.items()],
    )


def _build_counts_struct(code: str, conditions: dict[str, Column]) -> Column:
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return struct(lit(code).alias("failure_code"), *alias_columns(counts))


def _aggregate_by_code(df: DataFrame, count_structs: list[Column]) -> DataFrame:
    """Return one row per failure code, using a global aggregation so that every code appears even for empty input."""
    return df.agg(array(*count_structs).alias("codes")).select(inline("codes"))


def failure_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each machine cycle using the rules for tool wear, heat dissipation, power and overstrain."""
    return evaluate_rules(read_input(spark, data_dir, "machine_cycles"))


def failure_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each physical rule matches the recorded failures."""
    return compute_rule_metrics(read_input(spark, data_dir, "machine_cycles"))


def failure_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded failure modes, and the cycles in which they contradict the overall failure flag."""
    return count_failure_modes(read_input(spark, data_dir, "machine_cycles"))
