"""Named row-level validation rules. As with a lakehouse CHECK constraint, a null result fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_if, when

from crewledger.functions.text import empty_to_null

Rules = Mapping[str, Column]


class RuleViolation(ValueError):
    """Raised when rows violate enforced rules; ``counts`` holds the failing row count per rule."""

    def __init__(self, subject: str, counts: Mapping[str, int]):
        self.counts = dict(counts)
        details = ", ".join(
            f"{rule} ({row_count} rows)" for rule, row_count in counts.items()
        )
        super().__init__(f"{subject} breaks {details}")


def satisfies_rule(rule: Column) -> Column:
    """Return true if the row satisfies the rule and false otherwise, never null."""
    return rule.eqNullSafe(True)


def broken_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if there are none."""
    names = (when(~satisfies_rule(rule), name) for name, rule in rules.items())
    return empty_to_null(concat_ws(",", *names))


def enforce_rules(df: DataFrame, rules: Rules, subject: str) -> None:
    """Check all rules in one pass and raise ``RuleViolation`` if any row violates one."""
    counts_df = df.agg(
        *(count_if(~satisfies_rule(rule)).alias(name) for name, rule in rules.items())
    )
    violations = {
        name: count for name, count in counts_df.first().asDict().items() if count
    }
    if violations:
        raise RuleViolation(subject, violations)
