"""Silver: row-level data-quality scoring.

Rules are data: a small table of ``rule_code, label, category, condition,
rule_order`` where ``condition`` is a SQL boolean over lower-cased flight
columns. Scoring turns all of them into one projection, so each row is read
once and every rule it breaks is recorded in ``rejection_reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between labels in rejection_reason.
REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    code: str
    label: str
    category: str
    condition: str
    order: int


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Read the rule table (a fixed, small configuration table) in rule order."""
    rows = rules_df.select("rule_code", "label", "category", "condition", "rule_order").collect()
    return sorted((Rule(r.rule_code, r.label, r.category, r.condition, r.rule_order) for r in rows),
                  key=lambda r: (r.order, r.code))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, values untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def rejection_reason(rules: list[Rule]) -> Column:
    """Labels of the rules whose condition is TRUE, in order, or NULL.

    A condition that evaluates to NULL does not fire.
    """
    fired = [F.when(F.expr(r.condition), F.lit(r.label)) for r in rules]
    if not fired:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *fired), F.lit(""))


def score_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Lower-case the columns and add ``rejection_reason`` in one pass."""
    return lowercase_columns(df).withColumn("rejection_reason", rejection_reason(rules))


def clean_rows(scored: DataFrame) -> DataFrame:
    """Rows that break no rule; the reason column is kept (always NULL)."""
    return scored.where(F.col("rejection_reason").isNull())


def rejected_rows(scored: DataFrame) -> DataFrame:
    """Rows that break at least one rule, with their reasons."""
    return scored.where(F.col("rejection_reason").isNotNull())


def rule_pieces(rejected: DataFrame, *keep: str) -> DataFrame:
    """One row per rule label in each rejected row's reason.

    The reason is split at '|' and each piece trimmed; the rule code is the
    first four characters of the piece.
    """
    piece = F.explode(F.split(F.col("rejection_reason"), r"\|")).alias("piece")
    return (rejected.select(*keep, piece)
            .select(*keep, F.trim("piece").alias("rule"))
            .withColumn("code", F.substring("rule", 1, 4)))


def rules_frame(spark, rules: list[Rule]) -> DataFrame:
    """The rules as a small DataFrame (code, label, category, order)."""
    return spark.createDataFrame(
        [(r.code, r.label, r.category, r.order) for r in rules],
        "rule_code string, label string, category string, rule_order int")
