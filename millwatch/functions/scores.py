"""Rule-based maintenance scoring: a wear score per reading and a failure risk per machine."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Wear: vibration thresholds for worn and severely worn machines, and the score for each level.
WORN_VIBRATION = 3.0
SEVERE_VIBRATION = 4.2
NORMAL_SCORE = 0.05
WORN_SCORE = 0.85
SEVERE_SCORE = 0.98

# Risk: at-risk thresholds, predictions for at-risk and normal machines, and the maintenance threshold.
RISKY_VIBRATION = 4.0
RISKY_TEMPERATURE = 85.0
RISKY_HOURS = 8.5
RISKY_PROBABILITY = 0.94
NORMAL_HOURS = 240.0
NORMAL_PROBABILITY = 0.02
ACTION_PROBABILITY = 0.5


def wear_score(with_severe_level: bool = False) -> Column:
    """Compute a reading's wear score from its `metric_name` and `value`.

    The hourly scores table only distinguishes normal and worn readings. `with_severe_level` adds a severe level.
    """
    severe_clause = (
        f"WHEN value > {SEVERE_VIBRATION}D THEN {SEVERE_SCORE}D"
        if with_severe_level
        else ""
    )
    score_sql = f"CASE {severe_clause} WHEN value > {WORN_VIBRATION}D THEN {WORN_SCORE}D ELSE {NORMAL_SCORE}D END"
    return expr(f"if(metric_name = 'vibration', {score_sql}, {NORMAL_SCORE}D)")


def is_at_risk(
    vibration: str = "vibration", temperature: str = "temperature"
) -> Column:
    return expr(
        f"{vibration} > {RISKY_VIBRATION}D OR {temperature} > {RISKY_TEMPERATURE}D"
    )


def recommended_action(probability: Column) -> Column:
    return when(probability > ACTION_PROBABILITY, "SCHEDULE_MAINTENANCE").otherwise(
        "OPERATE_NORMAL"
    )


def build_risk_columns() -> dict[str, Column]:
    """Build the time-to-failure, risk and action columns from `vibration` and `temperature`, keyed by column name."""
    probability = when(is_at_risk(), RISKY_PROBABILITY).otherwise(NORMAL_PROBABILITY)
    return {
        "time_to_failure_hours": when(is_at_risk(), RISKY_HOURS).otherwise(
            NORMAL_HOURS
        ),
        "risk_probability": probability,
        "action": recommended_action(probability),
    }
