"""The explainable 0-100 lead score and its text explanation.

Both are row-level expressions over the features; the terms are added in a fixed
order in double precision so that rounding to one decimal is reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta import config
from prospecta.functions import in_states, plain_decimals, round_half_even


def score_expression(w: config.ScoreWeights = config.ScoreWeights()) -> Column:
    """Lead score from filled capital, rounded age, site kind, contact and state flags."""
    capital = F.least(F.greatest(F.col("capital_social"), F.lit(0.0)), F.lit(w.capital_cap))
    capital_term = F.lit(w.capital) * (F.log1p(capital) / F.lit(math.log1p(w.capital_cap)))
    age = F.least(F.greatest(F.coalesce(F.col("idade_anos"), F.lit(0.0)), F.lit(0.0)), F.lit(w.age_cap))
    age_term = F.lit(w.age) * (age / F.lit(w.age_cap))

    def points(flag: Column, weight: float) -> Column:
        return F.lit(weight) * flag.cast("int")

    total = (
        capital_term
        + age_term
        + points(F.col("eh_matriz"), w.head_office)
        + points(F.col("tem_email_valido"), w.valid_email)
        + points(F.col("tem_telefone_valido"), w.valid_phone)
        + points(F.col("email_dominio_proprio"), w.corporate_email)
        + points(in_states(F.col("uf"), w.top_states), w.top_state)
        + points(in_states(F.col("uf"), w.bonus_states), w.bonus_state)
    )
    return round_half_even(total, 1)


def explanation_expression() -> Column:
    """Short text of the positive signals behind the score, joined by ' | '."""
    capital = F.col("capital_social")
    age = F.col("idade_anos")
    parts = [
        F.when(
            capital >= F.lit(1e6),
            F.concat(
                F.lit("Capital R$"), plain_decimals(capital / F.lit(1e6), 1), F.lit("M"),
                F.when(capital >= F.lit(1e7), F.lit(" ✓")).otherwise(F.lit("")),
            ),
        ),
        F.when(F.col("eh_matriz"), F.lit("Matriz ✓")),
        F.when(age >= F.lit(5.0), F.concat(plain_decimals(age, 0), F.lit(" anos ✓"))),
        F.when(F.col("email_dominio_proprio"), F.lit("Email corporativo ✓")).when(
            F.col("tem_email_valido"), F.lit("Email genérico")
        ),
        F.when(F.col("tem_telefone_valido"), F.lit("Tel ✓")),
        F.when(F.col("uf_top_imobiliario"), F.concat(F.col("uf"), F.lit(" ✓"))),
    ]
    joined = F.concat_ws(" | ", *parts)
    return F.when(joined == F.lit(""), F.lit("Sem sinais positivos")).otherwise(joined)


def with_score(df: DataFrame, weights: config.ScoreWeights = config.ScoreWeights()) -> DataFrame:
    return df.withColumn("lead_score", score_expression(weights))


def with_explanation(df: DataFrame) -> DataFrame:
    return df.withColumn("lead_score_motivos", explanation_expression())
