"""Log-log regression of quoted loan value on income and term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled

# Income and term are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-10


def loan_value_fits(staged: DataFrame, fewest_examples: int = 100) -> DataFrame:
    """Fit OLS of ln(loan_value) on ln(income) and ln(loan_term), per brand and loan type.

    A single aggregation computes each group's means and covariances, from which the coefficients
    are solved in closed form. Coefficients are null when there is no unique solution.
    """
    amount_cols = ("income", "loan_term", "loan_value")
    required_cols = ("quote_ref", "brand", "loan_type", *amount_cols)
    log_income, log_term, log_value = map(F.ln, amount_cols)
    moments = {
        "income_variance": F.var_pop(log_income),
        "term_variance": F.var_pop(log_term),
        "value_variance": F.var_pop(log_value),
        "income_term": F.covar_pop(log_income, log_term),
        "income_value": F.covar_pop(log_income, log_value),
        "term_value": F.covar_pop(log_term, log_value),
    }
    group_stats = (
        staged.where(filled(*required_cols) & (F.least(*amount_cols) > 0))
        .select(*required_cols)
        .distinct()
        .groupBy("brand", "loan_type")
        .agg(
            F.count("*").alias("examples"),
            (
                (F.min(log_income) < F.max(log_income))
                & (F.min(log_term) < F.max(log_term))
            ).alias("both_vary"),
            *(F.avg(F.ln(name)).alias(f"mean_{name}") for name in amount_cols),
            *(moment.alias(name) for name, moment in moments.items()),
        )
        .where(F.col("examples") >= fewest_examples)
    )

    (
        income_var,
        term_var,
        value_var,
        income_term_cov,
        income_value_cov,
        term_value_cov,
    ) = map(F.col, moments)
    mean_income, mean_term, mean_value = (F.col(f"mean_{name}") for name in amount_cols)
    determinant = income_var * term_var - income_term_cov * income_term_cov
    is_full_rank = F.col("both_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * income_var * term_var
    )
    divisor = F.when(is_full_rank, determinant)
    weights = {
        "income_weight": (
            income_value_cov * term_var - term_value_cov * income_term_cov
        )
        / divisor,
        "term_weight": (
            term_value_cov * income_var - income_value_cov * income_term_cov
        )
        / divisor,
    }
    income_weight, term_weight = map(F.col, weights)
    residual_var = (
        value_var - income_weight * income_value_cov - term_weight * term_value_cov
    )
    return group_stats.withColumns(weights).select(
        "brand",
        "loan_type",
        "examples",
        (mean_value - income_weight * mean_income - term_weight * mean_term).alias(
            "intercept"
        ),
        *weights,
        F.sqrt(F.when(residual_var < 0, 0).otherwise(residual_var)).alias("rmse"),
    )
